"""Consecutive row numbers over a global order, without a single-task window.

``row_number()`` over an un-partitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the order keys, the result is
checkpointed to the shared checkpoint folder (so retries and later reads see
exactly the same partitions), each partition's size is counted (one small
number per partition reaches the driver), and every row gets
``offset(partition) + position within partition``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basalt.session import checkpoint_dir


def sequential_ids(df: DataFrame, order_cols: list[str | Column], name: str,
                   start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols`` (ties must not occur)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return numbered_in_place(df.repartitionByRange(n, *order_cols), order_cols, name, start)


def numbered_in_place(df: DataFrame, order_cols: list[str | Column], name: str, start: int = 1) -> DataFrame:
    """Like ``sequential_ids``, for rows whose partitions already follow the order: they are sorted, not moved."""
    checkpoint_dir(df.sparkSession)
    ordered = df.sortWithinPartitions(*order_cols).checkpoint(eager=True)
    counts = (ordered.groupBy(F.spark_partition_id().alias("pid"))
                     .count().collect())
    sizes = {int(r["pid"]): int(r["count"]) for r in counts}
    offsets, running = {}, start
    for pid in sorted(sizes):
        offsets[pid] = running
        running += sizes[pid]
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for pid, off in offsets.items()
                                for x in (F.lit(pid), F.lit(off).cast("bigint"))])
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ordered.withColumn(name, F.element_at(offset_map, pid) + local)
