"""Person-record deduplication from a colon-separated export.

Two records are the same person when first, middle and last names agree
ignoring case (NULL equals NULL), the SSN agrees once hyphens are removed,
and gender, birth date and salary agree.  One original record per person is
kept unchanged.  Grouping is a hash aggregate on the normalised key, so a
person with very many copies is reduced map-side like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basalt.sources.sinks import write_parquet

PEOPLE_SCHEMA = ("firstName string, middleName string, lastName string, gender string, "
                 "birthDate date, salary int, ssn string")
# White space stays as it is; NULL has a mark of its own, and empty text is quoted.
EXPORT_FORMAT = {"sep": ":", "header": True, "dateFormat": "yyyy-MM-dd", "nullValue": "\\N",
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
COLUMNS = ["firstName", "middleName", "lastName", "gender", "birthDate", "salary", "ssn"]


def person_key(df: DataFrame) -> list:
    return [F.lower(F.col("firstName")).alias("_f"), F.lower(F.col("middleName")).alias("_m"),
            F.lower(F.col("lastName")).alias("_l"), F.translate(F.col("ssn"), "-", "").alias("_s"),
            F.col("gender").alias("_g"), F.col("birthDate").alias("_b"),
            F.col("salary").alias("_p")]


def dedup_people(df: DataFrame) -> DataFrame:
    """One unchanged record per person (the smallest copy, so the choice is repeatable)."""
    kept = df.groupBy(*person_key(df)).agg(F.min(F.struct(*COLUMNS)).alias("_row"))
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in COLUMNS])


def read_people_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the colon-separated export with its header row and declared types."""
    return (spark.read.schema(PEOPLE_SCHEMA).options(**EXPORT_FORMAT).option("mode", "FAILFAST").csv(path))


def dedup_people_export(spark: SparkSession, export_path: str, out_path: str,
                        files: int = 8) -> DataFrame:
    """Deduplicate the export and write the result as exactly ``files`` Parquet files."""
    people = read_people_export(spark, export_path)
    write_parquet(dedup_people(people), out_path, files=files)
    return spark.read.parquet(out_path)
