"""Catalog tables through Spark SQL: schemas, tables from queries, inserts, descriptions, statistics.

Tables are created with an explicit LOCATION so their files live in a folder
the caller chooses (external tables: dropping them keeps the files).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{location}'")


def drop_schema(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")


@contextmanager
def temporary_schema(spark: SparkSession, location: str) -> Iterator[str]:
    """A new schema that is dropped with its tables at the end, also after an error.

    Tables registered in it from existing files keep their files.
    """
    name = f"temporary_{uuid.uuid4().hex[:12]}"
    create_schema(spark, name, location)
    try:
        yield name
    finally:
        drop_schema(spark, name)


def create_table_as(spark: SparkSession, table: str, query: str, location: str,
                    partitioned_by: list[str] | None = None) -> None:
    """CREATE TABLE ... USING parquet [PARTITIONED BY] LOCATION ... AS <query>."""
    parts = f"PARTITIONED BY ({', '.join(partitioned_by)}) " if partitioned_by else ""
    spark.sql(f"CREATE TABLE {table} USING parquet {parts}LOCATION '{location}' AS {query}")


def create_external_table(spark: SparkSession, table: str, location: str) -> None:
    """Register existing Parquet files as a table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")


def insert_into(spark: SparkSession, table: str, query: str, columns: list[str] | None = None) -> None:
    cols = f" ({', '.join(columns)})" if columns else ""
    spark.sql(f"INSERT INTO {table}{cols} {query}")


def insert_overwrite(spark: SparkSession, table: str, query: str) -> None:
    spark.sql(f"INSERT OVERWRITE TABLE {table} {query}")


def describe(spark: SparkSession, table: str, extended: bool = False) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {'EXTENDED ' if extended else ''}{table}")


def column_types(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Columns in stored order with their types; nested types are written out in full."""
    return [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]


def analyze(spark: SparkSession, table: str, columns: bool = True) -> DataFrame:
    """Collect table statistics (and column statistics) and return the extended description."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS"
              + (" FOR ALL COLUMNS" if columns else ""))
    return describe(spark, table, extended=True)
