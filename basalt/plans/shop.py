"""Revenue of a shop in which one item makes up most of the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.session import checkpoint_dir, new_work_dir
from basalt.sources.sinks import write_report
from basalt.sources.tables import read_table

#: Groups over which the sales of one item and day are divided before they are matched with prices.
SHARES = 16


def purchases_daily_revenue_skewed_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales, quantity and revenue per day from sales and a price list.

    Sales are added up by day, item and share before they meet the prices, so
    the bestseller's are summed where they are read and no task joins them all.
    ``<out_dir>/shares`` reports how its sales were shared out.
    """
    checkpoint_dir(spark)
    share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(SHARES)).alias("share")
    sold = (read_table(spark, data_dir, "shop_sales").where("s_item_id IS NOT NULL")
            .groupBy("s_date", "s_item_id", share)
            .agg(F.count("*").alias("lines"), F.sum("s_quantity").alias("quantity")).checkpoint())
    items = sold.groupBy("s_item_id", "share").agg(F.sum("lines").alias("lines"))
    # one row: the item sold most often and the largest of its shares
    best = items.groupBy("s_item_id").agg(F.sum("lines").alias("sales"), F.max("lines").alias("largest_share"),
                                          F.count("*").alias("shares")).orderBy(F.desc("sales"), "s_item_id").limit(1)
    write_report(best, f"{out_dir or new_work_dir(spark, 'shop_revenue')}/shares")
    prices = read_table(spark, data_dir, "shop_items").select(F.col("i_item_id").alias("s_item_id"), "i_price")
    return (sold.join(prices, "s_item_id").groupBy("s_date")
            .agg(F.sum("lines").alias("sales_lines"), F.sum("quantity").alias("total_quantity"),
                 F.sum(F.col("quantity") * F.col("i_price")).alias("total_sales")))


PURCHASES_DAILY_REVENUE_SKEWED_JOIN_SQL = """
SELECT s_date, count(*) AS sales_lines, CAST(sum(s_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(s_quantity * i_price) AS BIGINT) AS total_sales
FROM shop_sales JOIN shop_items ON s_item_id = i_item_id GROUP BY s_date
"""
