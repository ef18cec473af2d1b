"""Table readers.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers stay lazy: column pruning and filters written later are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basalt.sources.sinks import CSV_EXPORT


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read the Parquet table ``name`` as a stream of files, new ones included."""
    path = table_path(base_dir, name)
    # as a pattern, the path may be a single file as well as a folder
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]"))


def read_csv(spark: SparkSession, path: str, *, sep: str = ",", header: bool = True,
             schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """Read delimited text; give a schema for production reads (inference costs a pass)."""
    reader = spark.read.option("sep", sep).option("header", header)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: str, malformed: str = "_malformed") -> DataFrame:
    """Read CSV whose quoted texts may run over several lines, without changing a character.

    The column ``malformed`` holds the text of records that don't fit
    ``schema`` and is NULL for all others.
    """
    # no text can equal the mark for NULL, so 'null' and empty text stay what they are
    return (spark.read.schema(f"{schema}, {malformed} string").options(**CSV_EXPORT)
            .option("multiLine", True).option("nullValue", uuid.uuid4().hex)
            .option("columnNameOfCorruptRecord", malformed).csv(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines, nested records included."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType | str | None = None,
                **options) -> DataFrame:
    """Read another file format (json, orc, csv, text, libsvm, ...) with its options."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
