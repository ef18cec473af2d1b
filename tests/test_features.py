"""Edge cases of cleaning, encoding, splitting and feature-table operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basalt.functions.stats import lower_quantile
from basalt.operators import cleaning as C
from basalt.operators import feature_store as FS
from basalt.operators import features as FE
from basalt.operators import splits as S
from basalt.operators.snapshots import VersionError, VersionedTable


def test_parse_currency(spark):
    df = spark.createDataFrame([("$1,200.00",), ("",), (None,), ("$0.00",)], "p string")
    got = [r[0] for r in df.select(C.parse_currency(F.col("p"))).collect()]
    assert got == [1200.0, None, None, 0.0]


def test_bucketize_and_bands(spark):
    df = spark.createDataFrame([(23,), (24,), (48,), (-1,), (None,)], "t int")
    got = [r[0] for r in df.select(FE.bucketize(F.col("t"), [0.0, 24.0, 48.0, float("inf")])).collect()]
    assert got == [0.0, 1.0, 2.0, None, None]
    df = spark.createDataFrame([(25,), (26,), (76,), (None,), (0,)], "t int")
    bands = [(0, 25, "short"), (25, 50, "mid"), (50, 75, "long")]
    got = [r[0] for r in df.select(FE.band_label(F.col("t"), bands)).collect()]
    assert got == ["short", "mid", "invalid", "invalid", "short"]


def test_lower_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert df.agg(lower_quantile("x", 0.5)).first()[0] == 2.0


def test_normalize_nulls_only_exact_lowercase(spark):
    df = spark.createDataFrame([("null", 1), ("NULL", 2), (" null", 3), ("", 4)], "s string, n int")
    got = [r[0] for r in C.normalize_nulls(df).orderBy("n").collect()]
    assert got == [None, "NULL", " null", ""]


def test_ordinal_map_is_exact(spark):
    df = spark.createDataFrame([("Month-to-month",), ("month-to-month ",), (None,), ("Two year",)], "c string")
    got = [r[0] for r in df.select(FE.ordinal_map(F.col("c"), {"Month-to-month": 1, "One year": 2,
                                                                "Two year": 3})).collect()]
    assert got == [1, None, None, 3]


def test_stratified_split_exact_quota_and_partition_invariance(spark):
    rows = [(f"{i:04d}-AAAAA", "Yes" if i % 3 == 0 else ("No" if i % 7 else None)) for i in range(997)]
    df = spark.createDataFrame(rows, "customerID string, Churn string")
    a = S.tag_stratified(df.repartition(1), "Churn", "customerID", 0.8, 42, resolution_bits=4)
    b = S.tag_stratified(df.repartition(7), "Churn", "customerID", 0.8, 42, resolution_bits=4)
    ta = {r["customerID"]: r["split"] for r in a.collect()}
    tb = {r["customerID"]: r["split"] for r in b.collect()}
    assert ta == tb and len(ta) == 997
    for cls in ("Yes", "No", None):
        members = [k for k, c in rows if c == cls]
        train = sum(1 for k in members if ta[k] == "train")
        assert train == int(0.8 * len(members) + 0.5)


def test_random_tags_do_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    a = S.tag_random(df.repartition(1), "k", ["train", "validate", "test"], [0.8, 0.1, 0.1])
    b = S.tag_random(df.repartition(5), "k", ["train", "validate", "test"], [0.8, 0.1, 0.1])
    assert sorted(a.collect()) == sorted(b.collect())


def test_merge_replaces_with_null_and_adds_columns(spark):
    old = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), ("c", 3.0, "z")],
                                "k string, tenure double, other string")
    batch = spark.createDataFrame([("a", None, 5, "upsert"), ("b", None, None, "delete"),
                                   ("d", 4, 6, "upsert")],
                                  "k string, tenure int, calls int, op string")
    out = FS.merge_features(old, batch, "k", F.col("op") == "delete", ["tenure", "calls"])
    got = {r["k"]: (r["tenure"], r["other"], r["calls"]) for r in out.collect()}
    assert got == {"a": (None, "x", 5), "c": (3.0, "z", None), "d": (4.0, None, 6)}
    assert out.columns == ["k", "tenure", "other", "calls"]


def test_overwrite_keeps_removed_columns_as_null(spark):
    old = spark.createDataFrame([("a", 1.0, "x")], "k string, tenure double, other string")
    new = spark.createDataFrame([("b", 2, 7)], "k string, tenure int, calls int")
    out = FS.overwrite_features(old, new)
    assert out.columns == ["k", "tenure", "other", "calls"]
    assert [tuple(r) for r in out.collect()] == [("b", 2.0, None, 7)]


def test_latest_rows_and_point_in_time(spark):
    t = dt.datetime
    feed = spark.createDataFrame([
        ("a", t(2022, 1, 1), t(2022, 1, 2), "upsert", 1),
        ("a", t(2023, 1, 1), t(2023, 1, 1), "upsert", 2),   # exactly at the lookup time
        ("a", t(2023, 1, 2), t(2022, 12, 1), "upsert", 3),  # arrived early, true later
        ("b", t(2022, 5, 1), t(2022, 5, 1), "delete", None),
    ], "k string, updated_at timestamp_ntz, ingested_at timestamp_ntz, op string, v int")
    asof = feed.where(F.col("updated_at") <= F.lit(t(2023, 1, 1)).cast("timestamp_ntz"))
    got = {r["k"]: (r["op"], r["v"]) for r in
           FS.latest_rows(asof, "k", ["updated_at", "ingested_at", "op", "v"], ["op", "v"]).collect()}
    assert got == {"a": ("upsert", 2), "b": ("delete", None)}


def test_key_checks(spark):
    ok = spark.createDataFrame([("a",), ("b",)], "k string")
    FS.check_keys(ok, ["k"])
    with pytest.raises(FS.KeyError_):
        FS.check_keys(spark.createDataFrame([("a",), ("a",)], "k string"), ["k"])
    with pytest.raises(FS.KeyError_):
        FS.check_keys(spark.createDataFrame([("a",), (None,)], "k string"), ["k"])
    with pytest.raises(FS.KeyError_):
        FS.check_keys(ok, ["missing"])


def test_on_demand_ratio_has_no_division_by_zero(spark, sf001):
    from basalt.plans import churn

    out = churn.churn_feature_on_demand(spark, sf001)
    assert spark.sql("SELECT m_charges_avrg(10.0, 0.0)").first()[0] is None
    assert out.count() == churn.subscribers(spark, sf001).count()
    with pytest.raises(FS.KeyError_):
        churn.churn_feature_on_demand(spark, sf001, lookup_key="no_such_key")


def test_snapshots_versions_time_travel_and_expiry(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    t0 = dt.datetime(2020, 1, 1)
    table.write(spark.createDataFrame([(1,)], "x int"), "CREATE", committed_at=t0)
    table.write(spark.createDataFrame([(1,), (2,)], "x int"), "MERGE",
                committed_at=t0 + dt.timedelta(days=30))
    table.write(spark.createDataFrame([(1, "a")], "x int, y string"), "OVERWRITE")
    assert table.read(1).count() == 2
    assert table.resolve(timestamp=t0 + dt.timedelta(days=1))["version"] == 0
    with pytest.raises(VersionError):
        table.resolve(timestamp=t0 - dt.timedelta(days=1))
    with pytest.raises(VersionError):
        table.read(7)
    with pytest.raises(ValueError):
        table.expire(24)
    assert table.expire(168) == [0, 1]
    with pytest.raises(VersionError):
        table.read(0)
    assert table.read().columns == ["x", "y"]
    hist = [tuple(r) for r in table.history().select("version", "operation", "rows").collect()]
    assert hist == [(2, "OVERWRITE", 1)]


def test_people_dedup_keeps_one_original_row(spark, tmp_path):
    from basalt.plans.people import dedup_people_export

    # invented person records, made up for this test
    text = "\n".join([
        "firstName:middleName:lastName:gender:birthDate:salary:ssn",
        "Ana:María:Pérez-Soto:F:1980-02-03:1000:123-45-6789",
        "ANA:MARÍA:PÉREZ-SOTO:F:1980-02-03:1000:123456789",
        "ana:maría:pérez-soto:F:1980-02-03:1000:123-45-6789",
        "Ana::Pérez-Soto:F:1980-02-03:1000:123-45-6789",
        "Ana:María:Pérez-Soto:F:1980-02-03:1001:123-45-6789",
        "Ana:María:Pérez Soto:F:1980-02-03:1000:123-45-6789",
    ])
    src = tmp_path / "people.txt"
    src.write_text(text + "\n", encoding="utf-8")
    out = dedup_people_export(spark, str(src), str(tmp_path / "out"), files=8)
    rows = out.collect()
    assert len(rows) == 4
    originals = {tuple(line.split(":")) for line in text.splitlines()[1:]}
    for r in rows:
        vals = tuple("" if v is None else str(v) for v in r)
        assert vals in originals
    import glob

    assert len(glob.glob(str(tmp_path / "out" / "*.parquet"))) <= 8


def test_pivot_and_unpivot_round_trip(spark):
    from basalt.operators.profiling import pivot_wide, unpivot_long

    wide = spark.createDataFrame([(1, 2.0, None), (2, None, 5.0)], "id int, a double, b double")
    long = unpivot_long(wide, ["id"], ["a", "b"], "name", "value")
    assert long.count() == 4
    back = pivot_wide(long, ["id"], "name", "value", values=["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in wide.collect())


def test_feature_table_describe_and_drop(spark, sf001, tmp_path):
    from basalt.plans import churn

    path = str(tmp_path / "features")
    churn.churn_feature_table(spark, sf001, path=path)
    table = VersionedTable(spark, path)
    desc = {r["column_name"]: (r["data_type"], r["is_key"]) for r in table.describe().collect()}
    assert desc["customerID"] == ("string", True) and desc["tenure"] == ("double", False)
    assert "Churn" not in desc
    assert table.drop() == [0]
    with pytest.raises(VersionError):
        table.read()


def test_asof_join_takes_the_row_at_the_label_time(spark):
    t = dt.datetime
    feats = spark.createDataFrame([
        ("a", t(2023, 1, 1), 1), ("a", t(2023, 1, 5), 5), ("a", t(2023, 1, 9), 9),
        ("b", t(2023, 2, 1), 7)], "k string, ts timestamp_ntz, v int")
    labels = spark.createDataFrame([
        ("a", t(2023, 1, 5), "x"), ("a", t(2023, 1, 4), "y"), ("a", t(2022, 12, 1), "z"),
        ("b", t(2023, 1, 1), "w"), ("c", t(2023, 1, 1), "u")], "k string, at timestamp_ntz, tag string")
    out = FS.asof_join(labels, feats, "k", "at", "ts", ["v"])
    got = {(r["k"], r["tag"]): r["v"] for r in out.collect()}
    assert got == {("a", "x"): 5, ("a", "y"): 1, ("a", "z"): None, ("b", "w"): None, ("c", "u"): None}
    assert out.count() == labels.count()


def test_snapshot_history_and_evolution(spark, sf001):
    from basalt.plans import churn

    hist = {r["version"]: (r["operation"], r["rows"]) for r in
            churn.churn_snapshot_history(spark, sf001).collect()}
    assert [hist[v][0] for v in (0, 1, 2)] == ["CREATE", "MERGE", "OVERWRITE"]
    assert hist[0][1] == churn.subscribers(spark, sf001).count()
    assert hist[2][1] == churn.churn_feature_latest(spark, sf001).count()
    cols = {}
    for r in churn.churn_snapshot_evolve(spark, sf001).collect():
        cols.setdefault(r["version"], []).append(r["column_name"])
    assert "support_calls" not in cols[0] and "support_calls" in cols[1]
    assert "tenure" in cols[1] and "tenure" not in cols[2]
