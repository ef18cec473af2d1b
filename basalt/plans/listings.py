"""Rental-listing jobs: cleansing, profiling, encodings, splits and price baselines.

Input: ``listings``, a raw export with ``price`` as text like '$1,200.00',
repeated rows (same id, identical), NULLs and outliers.  Most jobs work on the
*cleaned listings* (see ``clean_listings``).  The *standard listings split*
puts rows with ``id mod 5 = 0`` in test and the rest in train, so copies of
a listing always land on the same side.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basalt.functions.keys import unit_hash
from basalt.functions.stats import lower_quantile
from basalt.operators import profiling as P
from basalt.operators.cleaning import missing_flags, parse_currency
from basalt.operators.metrics import regression_metrics
from basalt.operators.near_places import nearest_places
from basalt.operators.ranks import exact_quantiles
from basalt.operators.snapshots import VersionedTable
from basalt.session import new_work_dir
from basalt.sources.sinks import write_parquet
from basalt.sources.tables import read_table

if TYPE_CHECKING:
    from pyspark.pandas import DataFrame as PandasOnSparkFrame

REVIEW_COLUMNS = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                  "review_scores_checkin", "review_scores_communication",
                  "review_scores_location", "review_scores_value"]
IMPUTED_COLUMNS = ["bedrooms", "bathrooms", "beds", *REVIEW_COLUMNS]
# Business rules: price above zero, at most a year of minimum nights, 150 for "expensive".
MAX_MINIMUM_NIGHTS = 365
EXPENSIVE_PRICE = 150


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def is_test(id_col: str = "id") -> Column:
    """Standard listings split: test when id mod 5 = 0."""
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def clean(raw: DataFrame) -> DataFrame:
    """Numeric price, bad rows dropped, missing flags, then median imputation.

    Keeps rows with price > 0 and minimum_nights <= 365 (a NULL in either
    drops the row).  For bedrooms, bathrooms, beds and the review scores a
    ``<c>_na`` flag marks NULLs, which are then replaced by the column's
    lower median over the kept rows (one aggregate for all columns, whose
    different values are few: room counts, and scores up to 100).
    """
    priced = raw.withColumn("price", parse_currency(F.col("price")))
    kept = priced.where((F.col("price") > 0) & (F.col("minimum_nights") <= MAX_MINIMUM_NIGHTS))
    flagged = missing_flags(kept, IMPUTED_COLUMNS)
    medians = kept.agg(*[lower_quantile(c, 0.5).alias(c) for c in IMPUTED_COLUMNS]).first()
    filled = flagged.withColumns({
        c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in IMPUTED_COLUMNS})
    return filled


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned modelling table (computed, not stored)."""
    return clean(raw_listings(spark, data_dir))


def listings_cleanse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw export and write it as Parquet for the model jobs.

    With a given ``out_dir`` the new table takes the place of the one written before.
    """
    table = VersionedTable(spark, out_dir or new_work_dir(spark, "listings_clean"))
    table.write(clean_listings(spark, data_dir), "REPLACE")
    return table.read()


# --------------------------------------------------------------------------- profiling

def listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, counts, distinct values, min, max, mean and stddev."""
    return P.profile(raw_listings(spark, data_dir))


def listings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of every double column of the cleaned table."""
    df = clean_listings(spark, data_dir)
    return P.numeric_summary(df, P.numeric_columns(df, only_double=True))


def listings_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and sentinel-text counts per raw column with the share of rows."""
    return P.missing_report(raw_listings(spark, data_dir))


def listings_value_counts(spark: SparkSession, data_dir: str, column: str = "room_type") -> DataFrame:
    """Frequency and percentage of each value of one raw column."""
    return P.value_counts(raw_listings(spark, data_dir), column)


def listings_price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of cleaned prices."""
    return P.equal_width_histogram(clean_listings(spark, data_dir), "price", bins)


def correlation_columns(df: DataFrame) -> list[str]:
    return [c for c in P.numeric_columns(df, only_double=True)
            if c != "id" and not c.endswith("_na")]


def listings_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of double columns of the cleaned table."""
    df = clean_listings(spark, data_dir)
    return P.correlation_matrix(df, correlation_columns(df))


def listings_geo_density(spark: SparkSession, data_dir: str, cell_degrees: float = 0.01,
                         price_scale: float = 600.0) -> DataFrame:
    """Listings and price-weighted density on a grid of 0.01-degree cells."""
    per_degree = round(1 / cell_degrees)
    df = clean_listings(spark, data_dir)
    return (df.groupBy(F.floor(F.col("latitude") * per_degree).alias("lat_cell"),
                       F.floor(F.col("longitude") * per_degree).alias("lon_cell"))
              .agg(F.count(F.lit(1)).alias("listings"),
                   F.sum(F.col("price") / F.lit(price_scale)).alias("weight")))


def listings_reviews_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw listing row and review-score column (NULL scores kept)."""
    df = raw_listings(spark, data_dir)
    return df.unpivot(["id"], REVIEW_COLUMNS, "score_name", "score")


def listings_review_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the seven stored review scores per raw row; NULL if any is NULL."""
    df = raw_listings(spark, data_dir)
    total = sum((F.col(c) for c in REVIEW_COLUMNS[1:]), F.col(REVIEW_COLUMNS[0]))
    return df.select("id", (total / F.lit(float(len(REVIEW_COLUMNS)))).alias("review_mean"))


def listings_room_type_pandas(spark: SparkSession, data_dir: str,
                              column: str = "room_type") -> DataFrame:
    """Value counts of one raw column written in pandas style with the pandas API on Spark.

    The pandas-style calls run as distributed Spark jobs; the result is handed
    back as a Spark DataFrame.
    """
    psdf = raw_listings(spark, data_dir).pandas_api()
    counts = psdf[column].value_counts(dropna=False).reset_index()
    counts.columns = ["value", "count"]
    return counts.to_spark().select(F.col("value").cast("string").alias("value"),
                                    F.col("count").cast("bigint").alias("count"))


# --------------------------------------------------------------------------- labels, encodings, splits

def listings_price_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_class = 1 for cleaned listings priced at 150 or more."""
    df = clean_listings(spark, data_dir)
    return df.select("id", "price", (F.col("price") >= EXPENSIVE_PRICE).cast("int").alias("price_class"))


def neighbourhood_price_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's neighbourhood encoded as the mean training price there."""
    df = clean_listings(spark, data_dir)
    means = (df.where(~is_test()).groupBy("neighbourhood_cleansed")
               .agg(F.avg("price").alias("neighbourhood_price")))
    out = df.join(means, "neighbourhood_cleansed", "left")
    return out.select("id", "neighbourhood_cleansed", "neighbourhood_price")


def listings_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply, price level and superhost share per neighbourhood and room type.

    ``price_rank`` orders the neighbourhoods of one room type by median price, dearest first.
    Analysts can query the result as the temporary view ``listings_market``.
    """
    groups = clean_listings(spark, data_dir).groupBy("neighbourhood_cleansed", "room_type").agg(
        F.count("*").alias("listings"), lower_quantile("price", 0.5).alias("median_price"),
        F.avg("price").alias("mean_price"),
        F.avg((F.col("host_is_superhost") == "t").cast("int")).alias("superhost_share"))
    dearest = Window.partitionBy("room_type").orderBy(F.desc("median_price"))
    report = groups.withColumn("price_rank", F.rank().over(dearest))
    report.createOrReplaceTempView("listings_market")
    return report


def listings_comparables(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listing's price beside the median of its ``k`` nearest comparable listings."""
    return comparables(clean_listings(spark, data_dir), k)


def comparables(listings: DataFrame, k: int = 10) -> DataFrame:
    """One row per listing: its comparables, how far they reach, their median price and the ratio to it.

    Comparable are listings of the same room type for as many guests.  The
    median is the lower one; a listing without comparables has none.
    """
    listings = listings.select("id", "price", "room_type", "accommodates", "latitude", "longitude").dropDuplicates(["id"])
    near = nearest_places(listings, "id", ["room_type", "accommodates"], k, value="price")
    prices = F.array_sort(F.transform("near", lambda x: x["value"]))
    count = F.size("near")
    median = F.get(prices, F.floor((count - 1) / 2).cast("int"))
    return near.select("id", "price", count.alias("comparables"), F.get("near", count - 1)["km"].alias("radius_km"),
                       median.alias("median_price"), (F.col("price") / median).alias("price_ratio"))


def market_by_neighbourhood(report: DataFrame) -> PandasOnSparkFrame:
    """The market report as a pandas-style frame whose rows are labelled by neighbourhood.

    ``frame.loc["Mission"]`` gives all room types of one; every call runs as a Spark job.
    """
    return report.pandas_api(index_col="neighbourhood_cleansed")


def listings_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market report of the neighbourhoods that are dearest for at least one room type.

    Written in pandas style: SQL over the frame finds the leaders, labels look them up.
    """
    import pyspark.pandas as ps

    path = write_parquet(listings_market_report(spark, data_dir), new_work_dir(spark, "market_report"))
    market = market_by_neighbourhood(spark.read.parquet(path))
    # one neighbourhood for each room type, more only if they are equally dear
    leaders = ps.sql("SELECT DISTINCT neighbourhood_cleansed FROM {market} WHERE price_rank = 1",
                     market=market.reset_index())
    found = market.loc[leaders["neighbourhood_cleansed"].to_numpy().tolist()]
    return found.to_spark(index_col="neighbourhood_cleansed")


def numbered_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy``, the id and a running number among equal rows, however rows are partitioned."""
    counted = rows.groupBy(*rows.columns).count()
    return (counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
            .withColumn("copy", F.concat_ws(":", "id", "copy")).drop("count"))


def listings_split_random(spark: SparkSession, data_dir: str, seed: int = 42,
                          train_weight: float = 0.8) -> DataFrame:
    """Seeded 80/20 train/test tags; each copy of a repeated listing is drawn on its own."""
    df = numbered_copies(clean_listings(spark, data_dir).select("id", "price"))
    side = F.when(unit_hash("copy", seed) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))
    return df.select("id", "price", side.alias("split"))


def listings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of raw rows; every copy of a repeated row is drawn on its own."""
    rows = numbered_copies(raw_listings(spark, data_dir))
    return rows.where(unit_hash("copy", seed) < F.lit(fraction)).drop("copy")


# --------------------------------------------------------------------------- baselines

def listings_baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of predicting the training mean or the training (lower) median price."""
    df = clean_listings(spark, data_dir)
    train = df.where(~is_test())
    stats = {"mean": train.agg(F.avg("price")).first()[0], "median": exact_quantiles(train, ["price"], [0.5])["price"][0]}
    test = df.where(is_test())
    rows = []
    for name in ("mean", "median"):
        value = float(stats[name])
        m = regression_metrics(test.withColumn("_p", F.lit(value)), "price", "_p")
        rows.append((name, value, m["rmse"], m["mse"], m["mae"], m["r2"]))
    return spark.createDataFrame(
        rows, "baseline string, prediction double, rmse double, mse double, mae double, r2 double")


def listings_predictive_power(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Held-out score in [0, 1] of each column predicting price through binned medians.

    Every feature is turned into a bin key (equal-width bins over the training
    range for numbers, the value itself for text), the lower median training
    price of each (feature, bin) is the prediction, and the score is
    ``max(0, 1 - MAE / MAE of the overall training median)`` on test rows.
    All features are handled together in long form: one row per (row, feature).
    """
    df = clean_listings(spark, data_dir)
    features = [c for c in df.columns if c not in ("id", "price") and not c.endswith("_na")]
    numeric = set(P.numeric_columns(df))
    train = df.where(~is_test())
    rng = train.agg(*[x for c in features if c in numeric
                      for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()

    def bin_key(c: str) -> Column:
        if c in numeric:
            lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
            if lo is None:
                return F.lit(None).cast("string")
            width = (float(hi) - float(lo)) / bins
            if width == 0:
                return F.when(F.col(c).isNotNull(), F.lit("0"))
            b = F.floor((F.col(c) - F.lit(float(lo))) / F.lit(width))
            # greatest/least skip NULLs, so a NULL value needs its own guard
            return F.when(F.col(c).isNotNull(),
                          F.greatest(F.least(b, F.lit(bins - 1)), F.lit(0)).cast("string"))
        return F.coalesce(F.col(c), F.lit("\u0000<null>"))

    long = df.select("price", is_test().alias("_test"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), bin_key(c).alias("bin")) for c in features])))
    overall = exact_quantiles(train, ["price"], [0.5])["price"][0]
    medians = (long.where(~F.col("_test") & F.col("bin").isNotNull())
                   .groupBy("feature", "bin").agg(lower_quantile("price", 0.5).alias("_median")))
    scored = (long.where(F.col("_test"))
                  .join(medians, ["feature", "bin"], "left")
                  .withColumn("_pred", F.coalesce(F.col("_median"), F.lit(overall))))
    mae = scored.groupBy("feature").agg(
        F.avg(F.abs(F.col("price") - F.col("_pred"))).alias("mae_model"),
        F.avg(F.abs(F.col("price") - F.lit(overall))).alias("mae_base"))
    score = F.when(F.col("mae_base") == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - F.col("mae_model") / F.col("mae_base")))
    return mae.select("feature", score.alias("score"))


# --------------------------------------------------------------------------- equivalent SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, each
# table registered as a view under its own name), used by the tests.

_RAW_COLUMNS = ["id", "host_is_superhost", "cancellation_policy", "instant_bookable",
                "host_total_listings_count", "neighbourhood_cleansed", "latitude", "longitude",
                "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds",
                "bed_type", "minimum_nights", "number_of_reviews", *REVIEW_COLUMNS, "price"]
_TEXT_COLUMNS = ["host_is_superhost", "cancellation_policy", "instant_bookable",
                 "neighbourhood_cleansed", "property_type", "room_type", "bed_type"]
_DOUBLE_COLUMNS = [c for c in _RAW_COLUMNS if c not in _TEXT_COLUMNS and c not in ("id", "price")]


def _lower_median_sql(col: str, source: str) -> str:
    return (f"(SELECT min(v) FROM (SELECT {col} AS v, cume_dist() OVER (ORDER BY {col}) AS cd "
            f"FROM {source} WHERE {col} IS NOT NULL) WHERE cd >= 0.5)")


CLEAN_LISTINGS_SQL = f"""
WITH p AS (SELECT * REPLACE (TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price)
           FROM listings),
k AS (SELECT * FROM p WHERE price > 0 AND minimum_nights <= 365)
SELECT {", ".join(
    f"coalesce({c}, {_lower_median_sql(c, 'k')}) AS {c}" if c in IMPUTED_COLUMNS else c
    for c in _RAW_COLUMNS)},
       {", ".join(f"CAST({c} IS NULL AS DOUBLE) AS {c}_na" for c in IMPUTED_COLUMNS)}
FROM k
"""

LISTINGS_CLEANSE_SQL = CLEAN_LISTINGS_SQL

_CLEAN_DOUBLES = [*_DOUBLE_COLUMNS, "price", *[f"{c}_na" for c in IMPUTED_COLUMNS]]


def _quantile_sql(col: str, q: float) -> str:
    return (f"(SELECT min(v) FROM (SELECT {col} AS v, cume_dist() OVER (ORDER BY {col}) AS cd "
            f"FROM c WHERE {col} IS NOT NULL) WHERE cd >= {q})")


LISTINGS_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL})
{" UNION ALL ".join(
    f"SELECT '{col}' AS column_name, count({col}) AS count, avg({col}) AS mean, "
    f"stddev_samp({col}) AS stddev, min({col}) AS min, {_quantile_sql(col, 0.25)} AS p25, "
    f"{_quantile_sql(col, 0.5)} AS p50, {_quantile_sql(col, 0.75)} AS p75, max({col}) AS max FROM c"
    for col in _CLEAN_DOUBLES)}
"""


def _sentinel_sql(col: str) -> str:
    if col in _TEXT_COLUMNS or col == "price":
        return f"lower(trim({col})) IN ('', 'null', 'none', 'nan', 'n/a')"
    if col == "id":
        return "false"
    return f"isnan({col})"


LISTINGS_MISSING_REPORT_SQL = f"""
WITH m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_sentinel_sql(c)}) AS sentinels, "
    f"count(*) AS n FROM listings" for c in _RAW_COLUMNS)})
SELECT column_name, nulls, sentinels, nulls + sentinels AS missing,
       100.0 * (nulls + sentinels) / n AS missing_pct
FROM m
"""

LISTINGS_VALUE_COUNTS_SQL = """
SELECT room_type AS value, count(*) AS count,
       CAST(100 AS DOUBLE) * count(*) / (SELECT count(*) FROM listings) AS pct
FROM listings GROUP BY room_type
"""

LISTINGS_PRICE_HISTOGRAM_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
r AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 20 AS w FROM c),
b AS (SELECT CAST(least(floor((price - lo) / w), 19) AS INTEGER) AS bin, count(*) AS n
      FROM c CROSS JOIN r GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + g.bin * w + w AS upper,
       coalesce(b.n, 0) AS count
FROM (SELECT range AS bin FROM range(20)) g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
"""

_CORR_COLUMNS = [*_DOUBLE_COLUMNS, "price"]


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        value = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND "
                 f"stddev_samp({a}) FILTER (WHERE {both}) > 0 THEN CAST(1 AS DOUBLE) END")
    else:
        value = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND "
                 f"stddev_samp({a}) FILTER (WHERE {both}) > 0 AND "
                 f"stddev_samp({b}) FILTER (WHERE {both}) > 0 "
                 f"THEN corr({a}, {b}) FILTER (WHERE {both}) END")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM c"


LISTINGS_CORR_MATRIX_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL})
{" UNION ALL ".join(_corr_sql(a, b) for a in _CORR_COLUMNS for b in _CORR_COLUMNS)}
"""

LISTINGS_GEO_DENSITY_SQL = f"""
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS listings, sum(price / 600) AS weight
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY 1, 2
"""

LISTINGS_REVIEWS_LONG_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS score_name, {c} AS score FROM listings" for c in REVIEW_COLUMNS)

LISTINGS_REVIEW_MEAN_SQL = (
    f"SELECT id, ({' + '.join(REVIEW_COLUMNS)}) / 7.0 AS review_mean FROM listings")

LISTINGS_PRICE_FLAG_SQL = f"""
SELECT id, price, CAST(price >= 150 AS INTEGER) AS price_class FROM ({CLEAN_LISTINGS_SQL})
"""

NEIGHBOURHOOD_PRICE_ENCODING_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
m AS (SELECT neighbourhood_cleansed, avg(price) AS neighbourhood_price FROM c
      WHERE id % 5 <> 0 GROUP BY 1)
SELECT c.id, c.neighbourhood_cleansed, m.neighbourhood_price
FROM c LEFT JOIN m ON c.neighbourhood_cleansed = m.neighbourhood_cleansed
"""

LISTINGS_MARKET_REPORT_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
g AS (SELECT neighbourhood_cleansed, room_type, count(*) AS listings, quantile_disc(price, 0.5) AS median_price,
             avg(price) AS mean_price, avg(CAST(host_is_superhost = 't' AS INTEGER)) AS superhost_share
      FROM c GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY room_type ORDER BY median_price DESC) AS INTEGER) AS price_rank FROM g
"""

LISTINGS_MARKET_LEADERS_SQL = f"""
WITH m AS ({LISTINGS_MARKET_REPORT_SQL})
SELECT * FROM m WHERE neighbourhood_cleansed IN (SELECT neighbourhood_cleansed FROM m WHERE price_rank = 1)
"""

LISTINGS_SPLIT_RANDOM_SQL = f"""
SELECT id, price,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR) || ':' || CAST(row_number()
                 OVER (PARTITION BY id, price) AS VARCHAR)), 1, 8)) AS BIGINT)
                 / CAST(4294967296 AS DOUBLE) < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_LISTINGS_SQL})
"""

LISTINGS_BASELINE_EVAL_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
tr AS (SELECT price FROM c WHERE id % 5 <> 0),
te AS (SELECT price FROM c WHERE id % 5 = 0),
p AS (SELECT 'mean' AS baseline, (SELECT avg(price) FROM tr) AS prediction
      UNION ALL SELECT 'median', (SELECT min(v) FROM (SELECT price AS v,
                     cume_dist() OVER (ORDER BY price) AS cd FROM tr) WHERE cd >= 0.5)),
s AS (SELECT p.baseline, p.prediction, avg((te.price - p.prediction) ^ 2) AS mse,
             avg(abs(te.price - p.prediction)) AS mae,
             sum((te.price - p.prediction) ^ 2) AS sse,
             sum((te.price - (SELECT avg(price) FROM te)) ^ 2) AS sst
      FROM p CROSS JOIN te GROUP BY p.baseline, p.prediction)
SELECT baseline, prediction, sqrt(mse) AS rmse, mse, mae, 1 - sse / sst AS r2 FROM s
"""


def _pp_bin_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        return f"coalesce({c}, '<null>')"
    return (f"CAST(CAST(greatest(least(floor(({c} - r.lo_{c}) / nullif((r.hi_{c} - r.lo_{c}) / 10, 0)),"
            f" 9), 0) AS BIGINT) AS VARCHAR)")


def _pp_bin_or_zero_sql(c: str) -> str:
    if c in _TEXT_COLUMNS:
        return _pp_bin_sql(c)
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN r.hi_{c} = r.lo_{c} THEN '0' "
            f"ELSE {_pp_bin_sql(c)} END")


_PP_FEATURES = [c for c in _RAW_COLUMNS if c not in ("id", "price")]

LISTINGS_PREDICTIVE_POWER_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
r AS (SELECT {", ".join(f"min({c}) FILTER (WHERE id % 5 <> 0) AS lo_{c}, "
                        f"max({c}) FILTER (WHERE id % 5 <> 0) AS hi_{c}"
                        for c in _PP_FEATURES if c not in _TEXT_COLUMNS)} FROM c),
l AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_pp_bin_or_zero_sql(c)} AS bin, price, id % 5 = 0 AS test "
    f"FROM c CROSS JOIN r" for c in _PP_FEATURES)}),
m AS (SELECT min(v) AS m FROM (SELECT price AS v, cume_dist() OVER (ORDER BY price) AS cd
      FROM c WHERE id % 5 <> 0) WHERE cd >= 0.5),
bm AS (SELECT feature, bin, min(price) FILTER (WHERE cd >= 0.5) AS med FROM (
         SELECT feature, bin, price, cume_dist() OVER (PARTITION BY feature, bin ORDER BY price) AS cd
         FROM l WHERE NOT test AND bin IS NOT NULL) GROUP BY feature, bin),
s AS (SELECT l.feature, avg(abs(l.price - coalesce(bm.med, m.m))) AS mae_model,
             avg(abs(l.price - m.m)) AS mae_base
      FROM l CROSS JOIN m LEFT JOIN bm ON l.feature = bm.feature AND l.bin = bm.bin
      WHERE l.test GROUP BY l.feature)
SELECT feature, CASE WHEN mae_base = 0 THEN 0.0 ELSE greatest(0.0, 1 - mae_model / mae_base) END
       AS score
FROM s
"""

LISTINGS_ROOM_TYPE_PANDAS_SQL = """
SELECT room_type AS value, count(*) AS count FROM listings GROUP BY room_type
"""
