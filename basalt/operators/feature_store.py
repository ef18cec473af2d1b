"""Keyed feature tables: key checks, latest values from a change feed, merge, overwrite,
point-in-time lookup, change detection and training-set assembly.

A feature table is a DataFrame with primary-key columns and no label,
stored as versions of a ``VersionedTable``.  The operators are joins and
aggregates on the key (``max_by`` is a partial aggregate, so a key with very
many feed rows is reduced map-side); only the per-row point-in-time join uses
a per-key window, which spills to disk rather than holding a key in memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from basalt.operators.snapshots import VersionedTable


class KeyError_(ValueError):
    """Bad primary keys: NULL, repeated, or naming a column that does not exist."""


def check_keys(df: DataFrame, keys: list[str]) -> None:
    """Fail unless every key column exists, is never NULL and the key is unique; reads ``df`` once."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise KeyError_(f"key columns {missing} are not in the table")
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls, most = df.groupBy(*keys).count().agg(F.bool_or(any_null), F.max("count")).first()
    if nulls:
        raise KeyError_(f"NULL values in key {keys}")
    if (most or 0) > 1:
        raise KeyError_(f"repeated values of key {keys}")


def latest_rows(feed: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL smallest), with ``values``.

    ``max_by`` over structs compares field by field, so ties on the first
    order column fall through to the next; exact repeats collapse naturally.
    """
    packed = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*[F.col(c) for c in order])
    return (feed.groupBy(key)
                .agg(F.max_by(packed, rank).alias("_row"))
                .select(key, *[F.col(f"_row.{c}").alias(c) for c in values]))


def merge_features(old: DataFrame, batch: DataFrame, key: str, deleted: Column,
                   supplied: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``old`` by key.

    * batch rows flagged ``deleted`` remove their key;
    * for an existing key, the ``supplied`` columns take the batch values
      (a NULL replaces the old value); other columns keep theirs;
    * a new key gets the batch values and NULL elsewhere;
    * keys absent from the batch keep their row, new columns NULL.

    The output schema is the old columns followed by new batch columns.
    """
    new_cols = [c for c in supplied if c not in old.columns]
    b = batch.select(F.col(key), deleted.alias("_deleted"),
                     *[F.col(c).alias(f"_b_{c}") for c in supplied], F.lit(True).alias("_in_batch"))
    o = old.withColumn("_in_old", F.lit(True))
    j = o.join(b, key, "full_outer")
    j = j.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for f in old.schema.fields:
        c = f.name
        if c == key:
            out.append(F.col(key))
        elif c in supplied:
            out.append(F.when(in_batch, F.col(f"_b_{c}").cast(f.dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    for c in new_cols:
        out.append(F.when(in_batch, F.col(f"_b_{c}")).alias(c))
    return j.select(*out)


def overwrite_features(old: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace all rows by ``new_rows``; columns only in the old table stay, all NULL.

    Schema: the old columns (with their types) followed by columns new to the table.
    """
    out = []
    for f in old.schema.fields:
        if f.name in new_rows.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    out += [F.col(c) for c in new_rows.columns if c not in old.columns]
    return new_rows.select(*out)


def key_problems(source: DataFrame, lookups: DataFrame, key: str) -> DataFrame:
    """Rows of (problem, key, rows): NULL keys, repeated keys, lookup keys without a row."""
    null_key = (source.where(F.col(key).isNull())
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .where(F.col("rows") > 0)
                      .select(F.lit("null_key").alias("problem"),
                              F.lit(None).cast("string").alias(key), "rows"))
    dup = (source.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                 .select(F.lit("duplicate_key").alias("problem"), key, "rows"))
    unknown = (lookups.where(F.col(key).isNotNull()).groupBy(key)
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
                      .select(F.lit("unknown_lookup_key").alias("problem"), key, "rows"))
    return null_key.unionByName(dup).unionByName(unknown)


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys inserted, deleted or updated between two versions (NULL equals NULL).

    Columns missing from one side count as NULL there.
    """
    cols = [c for c in dict.fromkeys(old.columns + new.columns) if c != key]

    def side(df: DataFrame, tag: str) -> DataFrame:
        present = set(df.columns)
        return df.select(F.col(key), F.lit(True).alias(f"_{tag}"),
                         *[(F.col(c) if c in present else F.lit(None)).alias(f"{tag}_{c}")
                           for c in cols])

    j = side(old, "o").join(side(new, "n"), key, "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in cols], F.lit(False))
    kind = (F.when(F.col("_o").isNull(), F.lit("insert"))
             .when(F.col("_n").isNull(), F.lit("delete"))
             .when(differs, F.lit("update")))
    return j.select(key, kind.alias("change_type")).where(F.col("change_type").isNotNull())


def training_set(labels: DataFrame, features: DataFrame, key: str,
                 exclude: list[str] | None = None) -> DataFrame:
    """Left lookup of features for labelled keys; ``exclude`` columns are dropped.

    Feature keys must be unique (checked), so the lookup never multiplies rows.
    """
    check_keys(features, [key])
    out = labels.join(features, key, "left")
    return out.drop(*(exclude or []))


def save_feature_table(table: VersionedTable, df: DataFrame, keys: list[str],
                       operation: str = "CREATE") -> int:
    """Write ``df`` as the next version with its key recorded.

    The keys are checked on the written rows, so ``df`` is computed once; with
    bad keys the table stays as it was.
    """
    return table.write(df, operation, primary_keys=keys, check=lambda stored: check_keys(stored, keys))


def asof_join(labels: DataFrame, features: DataFrame, key: str, label_time: str,
              feature_time: str, values: list[str]) -> DataFrame:
    """For each label row, the latest feature row of its key at or before the label time.

    Labels and features are unioned into one time-ordered stream per key; a
    running ``last(..., ignorenulls)`` over that stream carries the newest
    feature row (as one struct, so its columns stay together) forward to each
    label.  On equal times the feature row sorts first, so a feature at
    exactly the label time counts.  Later rows never leak backwards.
    Output: the label columns plus ``values`` and ``feature_time`` of the pick
    (NULL when the key has no earlier feature row).  The window is per key and
    spills to disk, so a key with very many rows is slow but not memory-bound;
    when one time applies to every key, filter then ``latest_rows`` instead.
    """
    label_cols = labels.columns
    packed = F.struct(F.col(feature_time).alias("_t"), *[F.col(c) for c in values])
    feats = features.select(
        F.col(key).alias("_k"), F.col(feature_time).alias("_ts"), F.lit(0).alias("_side"),
        packed.alias("_row"), F.lit(None).cast(labels.select(F.struct(*label_cols)).schema[0].dataType)
        .alias("_label"))
    labs = labels.select(
        F.col(key).alias("_k"), F.col(label_time).alias("_ts"), F.lit(1).alias("_side"),
        F.lit(None).cast(_packed_type(features, feature_time, values)).alias("_row"),
        F.struct(*label_cols).alias("_label"))
    stream = feats.unionByName(labs)
    w = (Window.partitionBy("_k").orderBy("_ts", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stream.withColumn("_pick", F.last("_row", ignorenulls=True).over(w))
    out = carried.where(F.col("_side") == 1)
    return out.select(*[F.col(f"_label.{c}").alias(c) for c in label_cols],
                      F.col("_pick._t").alias(feature_time),
                      *[F.col(f"_pick.{c}").alias(c) for c in values])


def _packed_type(features: DataFrame, feature_time: str, values: list[str]):
    return features.select(F.struct(F.col(feature_time).alias("_t"),
                                     *[F.col(c) for c in values])).schema[0].dataType
