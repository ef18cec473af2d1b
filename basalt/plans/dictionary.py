"""Data dictionary of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basalt.session import new_work_dir
from basalt.sources import catalog as K
from basalt.sources.tables import table_path

RAW_TABLES = ("purchases", "products", "listings", "subscribers", "subscriber_updates", "people", "readings",
              "comments", "runs", "model_events")


def catalog_data_dictionary(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Every column of the raw tables with its place, type and the number of rows of its table.

    The tables are registered in a schema that exists only while they are described.
    """
    rows = []
    with K.temporary_schema(spark, new_work_dir(spark, "dictionary")) as schema:
        for name in tables:
            table = f"{schema}.{name}"
            K.create_external_table(spark, table, table_path(data_dir, name))
            n = spark.table(table).count()
            rows += [(name, place, column, kind, n) for place, (column, kind) in enumerate(K.column_types(spark, table), 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, table_rows bigint")
