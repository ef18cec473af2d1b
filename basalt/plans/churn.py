"""Telecom churn jobs: cleaning, encodings, splits and the keyed subscriber feature table.

Inputs: ``subscribers`` (one row per ``customerID``, label ``Churn``) and
``subscriber_updates``, a change feed of a few feature columns with
``updated_at`` (when the values became true), ``ingested_at`` (arrival) and
``op`` ('upsert' or 'delete').

The *standard churn split* tags a subscriber by the four digits before the
hyphen of its customerID: mod 10 = 0 is test, 1 is validate, the rest train.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basalt.operators import cleaning as C
from basalt.operators import feature_store as FS
from basalt.operators import features as FE
from basalt.operators import splits as S
from basalt.operators.snapshots import VersionedTable
from basalt.session import new_work_dir
from basalt.sources.tables import read_table

KEY = "customerID"
LABEL = "Churn"
YES_NO_FLAGS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
FEED_VALUES = ["tenure", "MonthlyCharges", "Contract", "support_calls"]
# Business rule: contract lengths in order, numbered from 1.
CONTRACT_ORDER = {"Month-to-month": 1, "One year": 2, "Two year": 3}
# Business rules: tenure bins (left-closed) and bands (right-closed).
TENURE_SPLITS = [0.0, 24.0, 48.0, float("inf")]
TENURE_BANDS = [(0, 25, "short"), (25, 50, "mid"), (50, 75, "long")]


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_updates")


def standard_split(key: str = KEY) -> Column:
    """'test' when the four digits before the hyphen mod 10 = 0, 'validate' when 1, else 'train'."""
    digits = F.substring_index(F.col(key), "-", 1).try_cast("bigint")
    r = F.pmod(digits, F.lit(10))
    return F.when(r == 0, F.lit("test")).when(r == 1, F.lit("validate")).otherwise(F.lit("train"))


# --------------------------------------------------------------------------- cleaning

def churn_normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text 'null' becomes NULL in string columns; numeric columns untouched."""
    return C.normalize_nulls(subscribers(spark, data_dir))


def coerce_subscribers(raw: DataFrame) -> DataFrame:
    """Model-ready types: Yes/No and 0/1 flags as booleans, tenure and charges as doubles."""
    df = C.normalize_nulls(raw)
    conv = {c: C.yes_no_to_bool(F.col(c)) for c in YES_NO_FLAGS if c in df.columns}
    conv["SeniorCitizen"] = C.int_flag_to_bool(F.col("SeniorCitizen"))
    conv["tenure"] = F.col("tenure").cast("double")
    conv["TotalCharges"] = C.parse_number(F.col("TotalCharges"))
    return df.select(*[(conv[c].alias(c) if c in conv else F.col(c)) for c in df.columns])


def typed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_subscribers(subscribers(spark, data_dir))


def churn_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with booleans for flags, doubles for numbers and parsed total charges."""
    return typed_subscribers(spark, data_dir)


def churn_drop_rare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop subscribers of the two rarest payment methods if those are small and cheap."""
    kept = C.drop_rare_groups(typed_subscribers(spark, data_dir), "PaymentMethod", "MonthlyCharges",
                              n_smallest=2, max_share=0.2, max_mean=20.0)
    return kept.select(KEY, "PaymentMethod")


def churn_drop_sparse_columns(spark: SparkSession, data_dir: str,
                              max_share: float = 0.6) -> DataFrame:
    """Missing count and share per column; columns at or above 60% missing are dropped."""
    report = C.sparse_column_report(typed_subscribers(spark, data_dir), max_share, keep=(KEY,))
    return report.select("column_name", "missing", "share", "kept")


def churn_drop_sparse_rows(spark: SparkSession, data_dir: str,
                           min_non_null: int | None = None) -> DataFrame:
    """Subscribers holding at least a quarter of their 21 values."""
    typed = typed_subscribers(spark, data_dir)
    threshold = round(len(typed.columns) / 4) if min_non_null is None else min_non_null
    counted = typed.withColumn("non_null", C.non_null_count(typed.columns).cast("int"))
    return counted.where(F.col("non_null") >= threshold).select(KEY, "non_null")


def churn_fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULLs: numbers 0, flags false, text 'No'."""
    return C.fill_by_type(typed_subscribers(spark, data_dir), number=0.0, flag=False, text="No")


def churn_impute_mode(spark: SparkSession, data_dir: str,
                      columns: tuple[str, ...] = ("gender", "InternetService", "Contract",
                                                  "PaymentMethod")) -> DataFrame:
    """Fill NULL categories with the most frequent training value (ties: smallest text)."""
    typed = typed_subscribers(spark, data_dir)
    train = typed.where(standard_split() == "train")
    modes = train.agg(*[F.mode(c, deterministic=True).alias(c) for c in columns]).first()
    filled = typed.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in columns})
    return filled.select(KEY, *columns)


# --------------------------------------------------------------------------- encodings

def churn_tenure_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-closed tenure bins at 0, 24, 48 and infinity; NULL or negative tenure: NULL."""
    return subscribers(spark, data_dir).select(
        KEY, "tenure", FE.bucketize(F.col("tenure"), TENURE_SPLITS).alias("tenure_bucket"))


def churn_tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed bands short (0-25), mid (25-50], long (50-75], otherwise invalid."""
    return subscribers(spark, data_dir).select(
        KEY, "tenure", FE.band_label(F.col("tenure"), TENURE_BANDS).alias("tenure_group"))


def churn_contract_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract length as its rank: month-to-month 1, one year 2, two year 3."""
    return subscribers(spark, data_dir).select(
        KEY, "Contract", FE.ordinal_map(F.col("Contract"), CONTRACT_ORDER).alias("Contract_ord"))


def churn_one_hot(spark: SparkSession, data_dir: str, column: str = "PaymentMethod") -> DataFrame:
    """Index payment methods by training frequency; indicator arrays drop the last slot."""
    df = subscribers(spark, data_dir)
    labels = FE.fit_frequency_index(df.where(standard_split() == "train"), column)
    idx = FE.apply_index(F.col(column), labels)
    return df.select(KEY, column, idx.alias("payment_index"),
                     FE.one_hot_array(idx, len(labels)).alias("payment_onehot"))


def churn_scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """tenure and MonthlyCharges divided by their training interquartile range."""
    typed = typed_subscribers(spark, data_dir)
    iqr = FE.fit_iqr(typed.where(standard_split() == "train"), ["tenure", "MonthlyCharges"])
    return typed.select(KEY, FE.scale_by(F.col("tenure"), iqr["tenure"]).alias("tenure_scaled"),
                        FE.scale_by(F.col("MonthlyCharges"), iqr["MonthlyCharges"])
                        .alias("MonthlyCharges_scaled"))


def churn_scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """tenure, MonthlyCharges and TotalCharges divided by their training standard deviation."""
    cols = ["tenure", "MonthlyCharges", "TotalCharges"]
    typed = typed_subscribers(spark, data_dir)
    sd = FE.fit_stddev(typed.where(standard_split() == "train"), cols)
    return typed.select(KEY, *[FE.scale_by(F.col(c), sd[c]).alias(f"{c}_std") for c in cols])


# --------------------------------------------------------------------------- splits

def churn_split_column(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Tag train/validate/test at 80/10/10 from a seeded hash of customerID."""
    tagged = S.tag_random(subscribers(spark, data_dir), KEY, ["train", "validate", "test"],
                          [0.8, 0.1, 0.1], seed=seed, name="custom_split")
    return tagged.select(KEY, "custom_split")


def churn_split_stratified(spark: SparkSession, data_dir: str, seed: int = 42,
                           train_fraction: float = 0.8) -> DataFrame:
    """80/20 split with exactly round(0.8 n) training rows in each churn class."""
    tagged = S.tag_stratified(subscribers(spark, data_dir).select(KEY, LABEL), LABEL, KEY,
                              train_fraction=train_fraction, seed=seed, name="split")
    return tagged.select(KEY, LABEL, "split")


def churn_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn class shares inside each split of the standard split against the whole table."""
    df = subscribers(spark, data_dir).select(standard_split().alias("split"), LABEL)
    return S.class_balance(df, "split", LABEL)


def churn_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of subscribers and its update feed that differ in presence or type."""
    left = {f.name: f.dataType.simpleString() for f in subscribers(spark, data_dir).schema.fields}
    right = {f.name: f.dataType.simpleString() for f in updates(spark, data_dir).schema.fields}
    rows = [(name, left.get(name), right.get(name))
            for name in dict.fromkeys(list(left) + list(right))
            if left.get(name) != right.get(name)]
    return spark.createDataFrame(rows, "field string, left_type string, right_type string")


# --------------------------------------------------------------------------- feature table

def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscribers without the label: the feature table's content."""
    return typed_subscribers(spark, data_dir).drop(LABEL)


def latest_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Newest feed row per key (deletes kept): by updated_at, then ingested_at, then values."""
    feed = updates(spark, data_dir)
    if as_of is not None:
        feed = feed.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp_ntz"))
    order = ["updated_at", "ingested_at", "op", *FEED_VALUES]
    return FS.latest_rows(feed, KEY, order, ["updated_at", "op", *FEED_VALUES])


def churn_feature_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feature values per subscriber from the feed; keys last deleted are left out."""
    latest = latest_feed(spark, data_dir)
    return latest.where(F.col("op") != "delete").select(KEY, "updated_at", *FEED_VALUES)


def churn_feature_asof(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Feed values in force at ``as_of`` for every subscriber (none, or deleted: NULL)."""
    picked = latest_feed(spark, data_dir, as_of=as_of).where(F.col("op") != "delete")
    subs = subscribers(spark, data_dir).select(KEY)
    joined = subs.join(picked, KEY, "left")
    return joined.select(KEY, F.lit(as_of).cast("timestamp_ntz").alias("as_of"),
                         F.col("updated_at").alias("feature_updated_at"), *FEED_VALUES)


def merged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows after upserting the latest feed values (deletes remove keys)."""
    batch = latest_feed(spark, data_dir)
    FS.check_keys(batch, [KEY])
    return FS.merge_features(feature_rows(spark, data_dir), batch, KEY,
                             deleted=F.col("op") == "delete", supplied=FEED_VALUES)


def overwritten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows replaced by the latest feed values; columns the feed lacks are NULL."""
    new_rows = churn_feature_latest(spark, data_dir).drop("updated_at")
    return FS.overwrite_features(feature_rows(spark, data_dir), new_rows)


def write_feature_versions(spark: SparkSession, data_dir: str,
                           path: str | None = None) -> VersionedTable:
    """Versions 0 (create), 1 (merge) and 2 (overwrite) of the subscriber feature table."""
    table = VersionedTable(spark, path or new_work_dir(spark, "subscriber_features"))
    FS.save_feature_table(table, feature_rows(spark, data_dir), [KEY], "CREATE")
    FS.save_feature_table(table, merged_features(spark, data_dir), [KEY], "MERGE")
    FS.save_feature_table(table, overwritten_features(spark, data_dir), [KEY], "OVERWRITE")
    return table


def churn_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Create the keyed feature table (keys checked) and write it as version 0."""
    table = VersionedTable(spark, path or new_work_dir(spark, "subscriber_features"))
    version = FS.save_feature_table(table, feature_rows(spark, data_dir), [KEY], "CREATE")
    return table.read(version)


def churn_feature_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Upsert the latest feed values by key into the table and write the next version."""
    table = VersionedTable(spark, path or new_work_dir(spark, "subscriber_features"))
    FS.save_feature_table(table, feature_rows(spark, data_dir), [KEY], "CREATE")
    version = FS.save_feature_table(table, merged_features(spark, data_dir), [KEY], "MERGE")
    return table.read(version)


def churn_feature_overwrite(spark: SparkSession, data_dir: str,
                            path: str | None = None) -> DataFrame:
    """Replace the table's rows with the latest feed values and write the next version."""
    table = VersionedTable(spark, path or new_work_dir(spark, "subscriber_features"))
    FS.save_feature_table(table, feature_rows(spark, data_dir), [KEY], "CREATE")
    version = FS.save_feature_table(table, overwritten_features(spark, data_dir), [KEY],
                                    "OVERWRITE")
    return table.read(version)


def churn_feature_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated subscriber keys, and feed keys with no subscriber row."""
    return FS.key_problems(subscribers(spark, data_dir), updates(spark, data_dir), KEY)


def churn_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated or deleted between the created and the merged table."""
    table = write_feature_versions(spark, data_dir)
    return FS.changed_keys(table.read(0), table.read(1), KEY)


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled subscribers with their merged features looked up by key; key excluded."""
    labels = subscribers(spark, data_dir).select(KEY, LABEL)
    return FS.training_set(labels, merged_features(spark, data_dir), KEY, exclude=[KEY])


def feed_states(feed: DataFrame) -> DataFrame:
    """One feed row per subscriber and time: the last one ingested, then the largest."""
    values = ["op", *FEED_VALUES]
    return (feed.groupBy(KEY, "updated_at").agg(F.max(F.struct("ingested_at", *values)).alias("_row"))
            .select(KEY, "updated_at", *[f"_row.{c}" for c in values]))


def churn_training_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels with the feed values in force when each label was observed.

    Later changes never reach a row, so the training rows hold only what was
    known at their time.  Without values in force at that time they are NULL.
    """
    observed = read_table(spark, data_dir, "churn_observations").where("observed_at IS NOT NULL")
    labels = subscribers(spark, data_dir).select(KEY, LABEL).join(observed.select(KEY, "observed_at"), KEY)
    found = FS.asof_join(labels, feed_states(updates(spark, data_dir)), KEY, "observed_at", "updated_at",
                         ["op", *FEED_VALUES])
    in_force = F.col("op") != "delete"
    return found.select(KEY, "observed_at", LABEL, F.when(in_force, F.col("updated_at")).alias("feature_updated_at"),
                        *[F.when(in_force, F.col(c)).alias(c) for c in FEED_VALUES])


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a subscriber's feed values stayed the same, to look up any past moment."""
    in_order = Window.partitionBy(KEY).orderBy("updated_at")
    state = F.struct(*FEED_VALUES)
    before, op_before = F.lag(state).over(in_order), F.lag("op").over(in_order)
    states = feed_states(updates(spark, data_dir)).withColumns({"_before": before, "_op_before": op_before})
    same = (F.col("_op_before") == "upsert") & state.eqNullSafe(F.col("_before"))
    changes = states.where((F.col("op") == "delete") | ~F.coalesce(same, F.lit(False)))
    return (changes.withColumn("valid_to", F.lead("updated_at").over(in_order)).where(F.col("op") == "upsert")
            .select(KEY, F.col("updated_at").alias("valid_from"), "valid_to", *FEED_VALUES))


def churn_snapshot_read(spark: SparkSession, data_dir: str, version: int | None = None,
                        timestamp: dt.datetime | None = None) -> DataFrame:
    """The feature table as of a version or a time (default: latest)."""
    table = write_feature_versions(spark, data_dir)
    rec = table.resolve(version, timestamp)
    return table.read(rec["version"]).select(
        F.lit(rec["version"]).cast("bigint").alias("version"), KEY, "tenure",
        "MonthlyCharges", "Contract")


def churn_snapshot_history(spark: SparkSession, data_dir: str,
                           retention_hours: float = 168.0) -> DataFrame:
    """Version history (operation, rows, commit time) after expiring old versions."""
    table = write_feature_versions(spark, data_dir)
    table.expire(retention_hours)
    return table.history()


def churn_snapshot_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of each version as support_calls is added by merge and tenure dropped."""
    table = VersionedTable(spark, new_work_dir(spark, "subscriber_features_evolving"))
    FS.save_feature_table(table, feature_rows(spark, data_dir), [KEY], "CREATE")
    v1 = FS.save_feature_table(table, merged_features(spark, data_dir), [KEY], "MERGE")
    FS.save_feature_table(table, table.read(v1).drop("tenure"), [KEY], "DROP COLUMNS")
    rows = []
    for rec in table.versions():
        schema = table.schema_of(rec["version"])
        rows += [(rec["version"], i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "version bigint, position int, column_name string, data_type string")


def churn_feature_on_demand(spark: SparkSession, data_dir: str,
                            lookup_key: str = KEY) -> DataFrame:
    """Average monthly charge (total / tenure) computed at lookup time by a SQL function."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION m_charges_avrg(total DOUBLE, tenure DOUBLE)
        RETURNS DOUBLE
        RETURN CASE WHEN tenure = 0 THEN NULL ELSE total / tenure END
    """)
    features = feature_rows(spark, data_dir)
    if lookup_key not in features.columns:
        raise FS.KeyError_(f"lookup key {lookup_key!r} is not a column of the feature table")
    keys = subscribers(spark, data_dir).select(F.col(KEY).alias(lookup_key))
    looked_up = keys.join(features, lookup_key, "left")
    return looked_up.select(F.col(lookup_key).alias(KEY),
                            F.expr("m_charges_avrg(TotalCharges, tenure)").alias("m_charges_avrg"))


# --------------------------------------------------------------------------- baseline metrics

def churn_baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of always predicting the training majority churn class on test rows."""
    from basalt.operators.metrics import binary_metrics_long

    df = subscribers(spark, data_dir).withColumn("_split", standard_split())
    counts = (df.where(F.col("_split") == "train").where(F.col(LABEL).isin("Yes", "No"))
                .groupBy(LABEL).count().collect())
    by = {r[LABEL]: r["count"] for r in counts}
    majority = "Yes" if by.get("Yes", 0) > by.get("No", 0) else "No"
    test = df.where((F.col("_split") == "test") & F.col(LABEL).isin("Yes", "No"))
    scored = test.select((F.col(LABEL) == "Yes").cast("int").alias("label"),
                         F.lit(1 if majority == "Yes" else 0).alias("prediction"))
    return binary_metrics_long(scored, "label", "prediction")


# --------------------------------------------------------------------------- equivalent SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, each
# table registered as a view under its own name), used by the tests.

_SUBSCRIBER_COLUMNS = [
    ("customerID", "s"), ("gender", "s"), ("SeniorCitizen", "i"), ("Partner", "s"),
    ("Dependents", "s"), ("tenure", "i"), ("PhoneService", "s"), ("MultipleLines", "s"),
    ("InternetService", "s"), ("OnlineSecurity", "s"), ("OnlineBackup", "s"),
    ("DeviceProtection", "s"), ("TechSupport", "s"), ("StreamingTV", "s"),
    ("StreamingMovies", "s"), ("Contract", "s"), ("PaperlessBilling", "s"),
    ("PaymentMethod", "s"), ("MonthlyCharges", "d"), ("TotalCharges", "s"), ("Churn", "s"),
]

CHURN_NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, 'null') AS {c}" if t == "s" else c for c, t in _SUBSCRIBER_COLUMNS
) + " FROM subscribers"


def _typed_expr(c: str) -> str:
    if c in YES_NO_FLAGS:
        return f"CASE {c} WHEN 'Yes' THEN true WHEN 'No' THEN false END AS {c}"
    if c == "SeniorCitizen":
        return "CASE SeniorCitizen WHEN 1 THEN true WHEN 0 THEN false END AS SeniorCitizen"
    if c == "tenure":
        return "CAST(tenure AS DOUBLE) AS tenure"
    if c == "TotalCharges":
        return "TRY_CAST(trim(TotalCharges) AS DOUBLE) AS TotalCharges"
    return c


CHURN_COERCE_TYPES_SQL = ("SELECT " + ", ".join(_typed_expr(c) for c, _ in _SUBSCRIBER_COLUMNS)
                          + f" FROM ({CHURN_NORMALIZE_NULLS_SQL})")

_SPLIT_SQL = ("CASE CAST(split_part(customerID, '-', 1) AS BIGINT) % 10 "
              "WHEN 0 THEN 'test' WHEN 1 THEN 'validate' ELSE 'train' END")
_HASH_SQL = ("CAST(('0x' || substr(md5('42:' || customerID), 1, 8)) AS BIGINT) "
             "/ CAST(4294967296 AS DOUBLE)")

CHURN_DROP_RARE_GROUPS_SQL = f"""
WITH t AS ({CHURN_COERCE_TYPES_SQL}),
g AS (SELECT PaymentMethod, count(*) AS cnt, avg(MonthlyCharges) AS m FROM t
      WHERE PaymentMethod IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY cnt, PaymentMethod) AS rk FROM g),
x AS (SELECT PaymentMethod FROM r
      WHERE rk <= 2 AND cnt / (SELECT count(*) FROM t) < 0.2 AND m < 20)
SELECT customerID, PaymentMethod FROM t
WHERE PaymentMethod IS NULL OR PaymentMethod NOT IN (SELECT PaymentMethod FROM x)
"""

CHURN_DROP_SPARSE_COLUMNS_SQL = f"""
WITH t AS ({CHURN_COERCE_TYPES_SQL}), n AS (SELECT count(*) AS n FROM t),
m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing FROM t"
    for c, _ in _SUBSCRIBER_COLUMNS)})
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing / n AS share,
       (missing / n < 0.6 OR column_name = 'customerID') AS kept
FROM m CROSS JOIN n
"""

CHURN_DROP_SPARSE_ROWS_SQL = f"""
WITH t AS ({CHURN_COERCE_TYPES_SQL}),
c AS (SELECT customerID, CAST({" + ".join(
    f"CAST({c} IS NOT NULL AS INTEGER)" for c, _ in _SUBSCRIBER_COLUMNS)} AS INTEGER) AS non_null
      FROM t)
SELECT customerID, non_null FROM c WHERE non_null >= 5
"""


def _fill_expr(c: str) -> str:
    if c in ("tenure", "MonthlyCharges", "TotalCharges"):
        return f"coalesce({c}, 0.0) AS {c}"
    if c in YES_NO_FLAGS or c == "SeniorCitizen":
        return f"coalesce({c}, false) AS {c}"
    return f"coalesce({c}, 'No') AS {c}"


CHURN_FILL_CONSTANT_SQL = ("SELECT " + ", ".join(_fill_expr(c) for c, _ in _SUBSCRIBER_COLUMNS)
                           + f" FROM ({CHURN_COERCE_TYPES_SQL})")

CHURN_IMPUTE_MODE_SQL = f"""
WITH t AS (SELECT *, {_SPLIT_SQL} AS split FROM ({CHURN_COERCE_TYPES_SQL})),
{", ".join(
    f"m_{c} AS (SELECT {c} AS v FROM t WHERE split = 'train' AND {c} IS NOT NULL "
    f"GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)"
    for c in ("gender", "InternetService", "Contract", "PaymentMethod"))}
SELECT customerID, {", ".join(
    f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}"
    for c in ("gender", "InternetService", "Contract", "PaymentMethod"))}
FROM t
"""

CHURN_TENURE_BUCKETS_SQL = """
SELECT customerID, tenure,
       CASE WHEN tenure >= 0 AND tenure < 24 THEN CAST(0 AS DOUBLE)
            WHEN tenure >= 24 AND tenure < 48 THEN CAST(1 AS DOUBLE)
            WHEN tenure >= 48 THEN CAST(2 AS DOUBLE) END AS tenure_bucket
FROM subscribers
"""

CHURN_TENURE_BANDS_SQL = """
SELECT customerID, tenure,
       CASE WHEN tenure >= 0 AND tenure <= 25 THEN 'short'
            WHEN tenure > 25 AND tenure <= 50 THEN 'mid'
            WHEN tenure > 50 AND tenure <= 75 THEN 'long'
            ELSE 'invalid' END AS tenure_group
FROM subscribers
"""

CHURN_CONTRACT_ORDINAL_SQL = """
SELECT customerID, Contract,
       CAST(CASE Contract WHEN 'Month-to-month' THEN 1 WHEN 'One year' THEN 2
                          WHEN 'Two year' THEN 3 END AS INTEGER) AS Contract_ord
FROM subscribers
"""

CHURN_ONE_HOT_SQL = f"""
WITH s AS (SELECT *, {_SPLIT_SQL} AS split FROM subscribers),
l AS (SELECT PaymentMethod, row_number() OVER (ORDER BY count(*) DESC, PaymentMethod) - 1 AS idx
      FROM s WHERE split = 'train' AND PaymentMethod IS NOT NULL GROUP BY 1),
k AS (SELECT count(*) AS k FROM l),
j AS (SELECT s.customerID, s.PaymentMethod, coalesce(l.idx, k.k) AS idx, k.k
      FROM s LEFT JOIN l ON s.PaymentMethod = l.PaymentMethod CROSS JOIN k)
SELECT customerID, PaymentMethod, CAST(idx AS DOUBLE) AS payment_index,
       [CASE WHEN i = idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END FOR i IN range(k)]
         AS payment_onehot
FROM j
"""

CHURN_SCALE_ROBUST_SQL = f"""
WITH t AS (SELECT *, {_SPLIT_SQL} AS split FROM ({CHURN_COERCE_TYPES_SQL})),
qt AS (SELECT min(v) FILTER (WHERE cd >= 0.25) AS q1, min(v) FILTER (WHERE cd >= 0.75) AS q3
       FROM (SELECT tenure AS v, cume_dist() OVER (ORDER BY tenure) AS cd FROM t
             WHERE split = 'train' AND tenure IS NOT NULL)),
qm AS (SELECT min(v) FILTER (WHERE cd >= 0.25) AS q1, min(v) FILTER (WHERE cd >= 0.75) AS q3
       FROM (SELECT MonthlyCharges AS v, cume_dist() OVER (ORDER BY MonthlyCharges) AS cd FROM t
             WHERE split = 'train' AND MonthlyCharges IS NOT NULL))
SELECT customerID,
       CASE WHEN tenure IS NULL THEN NULL WHEN qt.q3 - qt.q1 = 0 OR qt.q1 IS NULL THEN 0.0
            ELSE tenure / (qt.q3 - qt.q1) END AS tenure_scaled,
       CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN qm.q3 - qm.q1 = 0 OR qm.q1 IS NULL THEN 0.0
            ELSE MonthlyCharges / (qm.q3 - qm.q1) END AS MonthlyCharges_scaled
FROM t CROSS JOIN qt CROSS JOIN qm
"""

CHURN_SCALE_STANDARD_SQL = f"""
WITH t AS (SELECT *, {_SPLIT_SQL} AS split FROM ({CHURN_COERCE_TYPES_SQL})),
sd AS (SELECT stddev_samp(tenure) AS st, stddev_samp(MonthlyCharges) AS sm,
              stddev_samp(TotalCharges) AS sc FROM t WHERE split = 'train')
SELECT customerID,
  CASE WHEN tenure IS NULL THEN NULL WHEN st IS NULL OR st = 0 THEN 0.0 ELSE tenure / st END
    AS tenure_std,
  CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN sm IS NULL OR sm = 0 THEN 0.0
       ELSE MonthlyCharges / sm END AS MonthlyCharges_std,
  CASE WHEN TotalCharges IS NULL THEN NULL WHEN sc IS NULL OR sc = 0 THEN 0.0
       ELSE TotalCharges / sc END AS TotalCharges_std
FROM t CROSS JOIN sd
"""

CHURN_SPLIT_COLUMN_SQL = f"""
SELECT customerID,
       CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validate' ELSE 'test' END AS custom_split
FROM (SELECT customerID, {_HASH_SQL} AS u FROM subscribers)
"""

CHURN_SPLIT_STRATIFIED_SQL = f"""
WITH s AS (SELECT customerID, Churn, {_HASH_SQL} AS u FROM subscribers),
r AS (SELECT *, row_number() OVER (PARTITION BY Churn ORDER BY u, customerID) AS rn,
             count(*) OVER (PARTITION BY Churn) AS n FROM s)
SELECT customerID, Churn,
       CASE WHEN rn <= floor(0.8 * n + 0.5) THEN 'train' ELSE 'test' END AS split
FROM r
"""

CHURN_SPLIT_BALANCE_SQL = f"""
WITH s AS (SELECT {_SPLIT_SQL} AS split, Churn FROM subscribers),
c AS (SELECT split, Churn, count(*) AS count FROM s GROUP BY split, Churn),
st AS (SELECT split, count(*) AS sn FROM s GROUP BY split),
ct AS (SELECT Churn, count(*) AS cn FROM s GROUP BY Churn),
n AS (SELECT count(*) AS n FROM s)
SELECT c.split, c.Churn, c.count, c.count / st.sn AS share, ct.cn / n.n AS overall_share,
       c.count / st.sn - ct.cn / n.n AS diff
FROM c JOIN st ON c.split = st.split JOIN ct ON c.Churn IS NOT DISTINCT FROM ct.Churn
CROSS JOIN n
"""

_LATEST_FEED_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY updated_at DESC,
         ingested_at DESC, op DESC NULLS LAST, tenure DESC NULLS LAST,
         MonthlyCharges DESC NULLS LAST, Contract DESC NULLS LAST,
         support_calls DESC NULLS LAST) AS rn
  FROM subscriber_updates {where}) WHERE rn = 1
"""

CHURN_FEATURE_LATEST_SQL = f"""
SELECT customerID, updated_at, tenure, MonthlyCharges, Contract, support_calls
FROM ({_LATEST_FEED_SQL.format(where="")}) WHERE op <> 'delete'
"""

CHURN_FEATURE_ASOF_SQL = f"""
WITH l AS ({_LATEST_FEED_SQL.format(
    where="WHERE updated_at <= TIMESTAMP '2023-01-01 00:00:00'")}),
k AS (SELECT * FROM l WHERE op <> 'delete')
SELECT s.customerID, TIMESTAMP '2023-01-01 00:00:00' AS as_of, k.updated_at AS feature_updated_at,
       k.tenure, k.MonthlyCharges, k.Contract, k.support_calls
FROM subscribers s LEFT JOIN k ON s.customerID = k.customerID
"""

CHURN_FEATURE_KEY_CHECK_SQL = """
SELECT 'null_key' AS problem, CAST(NULL AS VARCHAR) AS customerID, count(*) AS rows
FROM subscribers WHERE customerID IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_key', customerID, count(*) FROM subscribers WHERE customerID IS NOT NULL
GROUP BY customerID HAVING count(*) > 1
UNION ALL
SELECT 'unknown_lookup_key', u.customerID, count(*) FROM subscriber_updates u
WHERE u.customerID IS NOT NULL
  AND u.customerID NOT IN (SELECT customerID FROM subscribers WHERE customerID IS NOT NULL)
GROUP BY u.customerID
"""

_FEATURE_COLUMNS = [c for c, _ in _SUBSCRIBER_COLUMNS if c != "Churn"]

CHURN_FEATURE_TABLE_SQL = f"SELECT * EXCLUDE (Churn) FROM ({CHURN_COERCE_TYPES_SQL})"


def _merged_expr(c: str) -> str:
    if c == "customerID":
        return "coalesce(o.customerID, b.customerID) AS customerID"
    if c == "tenure":
        return "CASE WHEN b.customerID IS NOT NULL THEN CAST(b.tenure AS DOUBLE) ELSE o.tenure END AS tenure"
    if c in ("MonthlyCharges", "Contract"):
        return f"CASE WHEN b.customerID IS NOT NULL THEN b.{c} ELSE o.{c} END AS {c}"
    return f"o.{c} AS {c}"


CHURN_FEATURE_MERGE_SQL = f"""
WITH o AS ({CHURN_FEATURE_TABLE_SQL}),
b AS ({_LATEST_FEED_SQL.format(where="")})
SELECT {", ".join(_merged_expr(c) for c in _FEATURE_COLUMNS)}, b.support_calls AS support_calls
FROM o FULL OUTER JOIN b ON o.customerID = b.customerID
WHERE b.op IS DISTINCT FROM 'delete'
"""

_OLD_TYPES = {"SeniorCitizen": "BOOLEAN", "Partner": "BOOLEAN", "Dependents": "BOOLEAN",
              "PhoneService": "BOOLEAN", "PaperlessBilling": "BOOLEAN", "TotalCharges": "DOUBLE"}


def _overwrite_expr(c: str) -> str:
    if c == "tenure":
        return "CAST(l.tenure AS DOUBLE) AS tenure"
    if c in ("customerID", "MonthlyCharges", "Contract"):
        return f"l.{c} AS {c}"
    return f"CAST(NULL AS {_OLD_TYPES.get(c, 'VARCHAR')}) AS {c}"


CHURN_FEATURE_OVERWRITE_SQL = f"""
SELECT {", ".join(_overwrite_expr(c) for c in _FEATURE_COLUMNS)}, l.support_calls
FROM ({CHURN_FEATURE_LATEST_SQL}) l
"""

CHURN_FEATURE_CHANGES_SQL = f"""
WITH o AS ({CHURN_FEATURE_TABLE_SQL}), n AS ({CHURN_FEATURE_MERGE_SQL})
SELECT coalesce(o.customerID, n.customerID) AS customerID,
       CASE WHEN o.customerID IS NULL THEN 'insert' WHEN n.customerID IS NULL THEN 'delete'
            ELSE 'update' END AS change_type
FROM o FULL OUTER JOIN n ON o.customerID = n.customerID
WHERE o.customerID IS NULL OR n.customerID IS NULL
   OR n.support_calls IS NOT NULL
   OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _FEATURE_COLUMNS if c != "customerID")}
"""

CHURN_TRAINING_SET_SQL = f"""
SELECT s.Churn, {", ".join(f"m.{c}" for c in _FEATURE_COLUMNS if c != "customerID")},
       m.support_calls
FROM subscribers s LEFT JOIN ({CHURN_FEATURE_MERGE_SQL}) m ON s.customerID = m.customerID
"""

CHURN_SNAPSHOT_READ_SQL = f"""
SELECT CAST(2 AS BIGINT) AS version, customerID, CAST(tenure AS DOUBLE) AS tenure,
       MonthlyCharges, Contract
FROM ({CHURN_FEATURE_LATEST_SQL})
"""

CHURN_FEATURE_ON_DEMAND_SQL = f"""
SELECT customerID, CASE WHEN tenure = 0 THEN NULL ELSE TotalCharges / tenure END AS m_charges_avrg
FROM ({CHURN_COERCE_TYPES_SQL})
"""

CHURN_BASELINE_EVAL_SQL = f"""
WITH s AS (SELECT Churn, {_SPLIT_SQL} AS split FROM subscribers),
maj AS (SELECT CASE WHEN count_if(Churn = 'Yes') > count_if(Churn = 'No') THEN 'Yes'
                    ELSE 'No' END AS m FROM s WHERE split = 'train'),
t AS (SELECT Churn = 'Yes' AS y, (SELECT m FROM maj) = 'Yes' AS p FROM s
      WHERE split = 'test' AND Churn IN ('Yes', 'No')),
c AS (SELECT count_if(y AND p) AS tp, count_if(NOT y AND p) AS fp,
             count_if(NOT y AND NOT p) AS tn, count_if(y AND NOT p) AS fn FROM t),
m AS (SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT 'accuracy' AS metric, CAST(accuracy AS DOUBLE) AS value FROM m
UNION ALL SELECT 'precision', CAST(precision AS DOUBLE) FROM m
UNION ALL SELECT 'recall', CAST(recall AS DOUBLE) FROM m
UNION ALL SELECT 'f1', CAST(CASE WHEN precision + recall > 0
                  THEN 2 * precision * recall / (precision + recall) END AS DOUBLE) FROM m
UNION ALL SELECT 'tp', CAST(tp AS DOUBLE) FROM m
UNION ALL SELECT 'fp', CAST(fp AS DOUBLE) FROM m
UNION ALL SELECT 'tn', CAST(tn AS DOUBLE) FROM m
UNION ALL SELECT 'fn', CAST(fn AS DOUBLE) FROM m
"""

_FEED_STATES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID, updated_at ORDER BY ingested_at DESC, op DESC NULLS LAST,
    tenure DESC NULLS LAST, MonthlyCharges DESC NULLS LAST, Contract DESC NULLS LAST, support_calls DESC NULLS LAST) AS k
  FROM subscriber_updates) WHERE k = 1
"""

CHURN_TRAINING_ASOF_SQL = f"""
WITH f AS ({_FEED_STATES_SQL}),
l AS (SELECT s.customerID, o.observed_at, s.Churn FROM subscribers s JOIN churn_observations o
        ON o.customerID = s.customerID WHERE o.observed_at IS NOT NULL),
p AS (SELECT l.*, f.updated_at, f.op, f.tenure, f.MonthlyCharges, f.Contract, f.support_calls,
             row_number() OVER (PARTITION BY l.customerID ORDER BY f.updated_at DESC NULLS LAST) AS r
      FROM l LEFT JOIN f ON f.customerID = l.customerID AND f.updated_at <= l.observed_at)
SELECT customerID, observed_at, Churn, CASE WHEN op = 'upsert' THEN updated_at END AS feature_updated_at,
       CASE WHEN op = 'upsert' THEN tenure END AS tenure,
       CASE WHEN op = 'upsert' THEN MonthlyCharges END AS MonthlyCharges,
       CASE WHEN op = 'upsert' THEN Contract END AS Contract,
       CASE WHEN op = 'upsert' THEN support_calls END AS support_calls
FROM p WHERE r = 1
"""

SUBSCRIBER_HISTORY_SQL = f"""
WITH f AS (SELECT customerID, updated_at, op, tenure, MonthlyCharges, Contract, support_calls,
                  concat_ws('|', op, coalesce(CAST(tenure AS VARCHAR), '-'), coalesce(CAST(MonthlyCharges AS VARCHAR), '-'),
                            coalesce('=' || Contract, '-'), coalesce(CAST(support_calls AS VARCHAR), '-')) AS state
           FROM ({_FEED_STATES_SQL})),
c AS (SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY customerID ORDER BY updated_at) AS before FROM f)
      WHERE op = 'delete' OR before IS NULL OR before <> state),
e AS (SELECT *, lead(updated_at) OVER (PARTITION BY customerID ORDER BY updated_at) AS valid_to FROM c)
SELECT customerID, updated_at AS valid_from, valid_to, tenure, MonthlyCharges, Contract, support_calls
FROM e WHERE op = 'upsert'
"""
