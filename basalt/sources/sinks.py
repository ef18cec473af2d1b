"""Writers: Parquet with a fixed file count, partitioned folders, CSV reports, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def write_parquet(df: DataFrame, path: str, *, files: int | None = None,
                  mode: str = "errorifexists") -> str:
    """Write Parquet; ``files`` fixes the number of output files with one shuffle.

    By default an existing target is an error, so a job never replaces data it
    did not write; pass ``mode="overwrite"`` where replacing is the intent.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      mode: str = "errorifexists") -> str:
    """One folder per value of ``partition_cols``.

    Rows are first gathered by the partition columns so that each task writes
    few folders; adaptive execution divides a large folder among several tasks.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode(mode).partitionBy(*partition_cols).parquet(path))
    return path


def _report_ready(df: DataFrame) -> DataFrame:
    """CSV holds only flat values: arrays become comma-joined text, structs JSON."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            c = F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ","), F.lit("]"))
        elif isinstance(field.dataType, (StructType, MapType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str, *, sort_by: list | None = None) -> str:
    """Export a result as CSV with a header row in each file, for spreadsheet users.

    A sorted report is written in parallel: the files follow each other in order,
    and a small report is a single file.
    """
    out = _report_ready(df)
    if sort_by:
        out = out.orderBy(*sort_by)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


#: Text is quoted where needed, a quote inside it is doubled, and white space at its ends stays.
CSV_EXPORT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv_export(df: DataFrame, path: str) -> str:
    """Export a flat table as CSV from which ``read_csv_export`` restores every value.

    NULL is an empty field and empty text a pair of quotes.
    """
    df.write.mode("errorifexists").options(**CSV_EXPORT).csv(path)
    return path


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists",
                 **options) -> str:
    """Write in another file format (json, orc, csv, text, libsvm, ...) with its options."""
    df.write.mode(mode).format(fmt).options(**options).save(path)
    return path


def run_discarding(df: DataFrame) -> None:
    """Run a plan to completion without storing or returning rows (the ``noop`` sink)."""
    df.write.format("noop").mode("overwrite").save()


def save_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Create, overwrite or append a catalog table (columns matched by name on append)."""
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        df.select(*target_cols).write.mode("append").insertInto(name)
    else:
        df.write.mode(mode).format(fmt).saveAsTable(name)
    return name
