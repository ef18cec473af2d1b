"""Physical plans: pruning, broadcasts, skew splits and top-n limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from basalt.plans import purchases
from basalt.sources.tables import read_table


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_read_prunes_partitions_statically(spark, sf001):
    df = purchases.purchases_month_partitions(spark, sf001)
    import re

    plan = df._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*service_month", plan)


def test_quarter_read_prunes_partitions_at_run_time(spark, sf001):
    df = purchases.purchases_quarter_lines(spark, sf001)
    assert "dynamicpruning" in df._jdf.queryExecution().toString().lower()


def test_filtered_dimension_is_broadcast(spark, sf001):
    plan = _final_plan(purchases.daily_quantity_family(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_hot_key_join_is_split_by_adaptive_execution(spark, sf001):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        # several map tasks, so the hot key's shuffle block can be split by map ranges
        lines = read_table(spark, sf001, "purchases").repartition(8)
        products = read_table(spark, sf001, "products")
        joined = (lines.join(products, lines.fk_producto == products.pk_producto)
                       .groupBy("fk_fecha_servicio").agg(F.count(F.lit(1)).alias("n")))
        plan = _final_plan(joined)
        assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_monthly_top_products_limit_rows_early(spark, sf001):
    plan = _final_plan(purchases.top_products_monthly(spark, sf001))
    assert "WindowGroupLimit" in plan
