"""Nearest places on the earth's surface, exactly and at any distance.

Places lie in cubes around the earth's centre, whose sides double from level to
level.  A place takes the smallest cube that holds enough others; none of those
is farther than the cube's diagonal, so the nearest are all in the cubes of
twice that side around it.  Crowded areas are thus searched in small cubes and
empty ones in large, and neither poles nor the date line need special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from basalt.session import checkpoint_dir

EARTH_KM = 6371.0
#: Cubes of the finest level have sides of about six metres; one of the top level holds the earth.
FINEST = 2.0 ** -20
TOP_LEVEL = 22
CUBE = ["x", "y", "z"]


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in km on a sphere between two points given in degrees (haversine)."""
    half = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
            + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _reach_km(level: Column) -> Column:
    """How far the nearest places can be from one that is searched at ``level``.

    Enough of them share its cube one level below, so none is beyond that
    cube's diagonal; a millimetre is added for rounding.  The top level has no bound.
    """
    half = 3 ** 0.5 * FINEST / 4 * F.pow(F.lit(2.0), level)
    return (F.when(level < TOP_LEVEL, 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), half)) * (1 + 1e-9) + 1e-6)
            .otherwise(float("inf")))


def _finest_cube(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor((axis + 1) / FINEST).alias(name) for name, axis in zip(CUBE, axes)]


def _at_level() -> list[Column]:
    return [F.expr(f"shiftright({c}, level)").alias(c) for c in CUBE]


def _search_levels(places: DataFrame, groups: list[str], least: int) -> DataFrame:
    """The level to search for each finest cube that holds any of ``places``."""
    cubes = places.groupBy(*groups, *CUBE).agg(F.count("*").alias("n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("level")
    nested = cubes.select(*groups, "n", F.struct(*CUBE).alias("cube"), *CUBE, levels).select(
        *groups, "n", "cube", "level", *_at_level())
    full = nested.groupBy(*groups, "level", *CUBE).agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n")
    found = (nested.join(full.hint("merge"), [*groups, "level", *CUBE])
             .groupBy(*groups, "cube").agg(F.min("level").alias("level")))
    level = F.least(F.coalesce("level", F.lit(TOP_LEVEL)) + 1, F.lit(TOP_LEVEL))
    return (cubes.select(*groups, F.struct(*CUBE).alias("cube")).join(found.hint("merge"), [*groups, "cube"], "left")
            .select(*groups, "cube.*", level.alias("level")))


def nearest_places(places: DataFrame, key: str, groups: list[str], k: int, *, value: str,
                   latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Each place with ``near``, the ``k`` nearest others of its group: structs of km, key and value.

    Nearest come first, ties to the smaller key; there are fewer only if the
    group has fewer.  ``key`` must not repeat.  A place without coordinates, or
    with a NULL in ``groups``, has an empty list and is in no other.

    Places at one point share one search, and of those at one point only the
    first ``k + 1`` can be among anyone's nearest, so crowds cost no more.

    All joins are merge joins: both sides grow with the places, and Spark's
    estimates leave out how many rows a place becomes, so that it would
    broadcast tables that no single machine can hold.
    """
    checkpoint_dir(places.sparkSession)
    point = [*groups, latitude, longitude]
    first = Window.partitionBy(*point).orderBy("key")
    offered = (places.select(*point, F.col(key).alias("key"), F.col(value).alias("value"))
               .na.drop(subset=[*point, "key"])
               .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
               .withColumns(dict(zip(CUBE, _finest_cube(F.col(latitude), F.col(longitude))))).checkpoint())
    searches = (offered.where("place = 1").drop("place", "key", "value")
                .join(_search_levels(offered, groups, k + 1).hint("merge"), [*groups, *CUBE]).checkpoint())
    used = sorted(r["level"] for r in searches.select("level").distinct().collect())

    around = [F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)) for c in CUBE]
    asked = searches.select(*point, "level", *_at_level())
    for name, near in zip(CUBE, around):
        asked = asked.withColumn(name, near)
    asked = asked.withColumnsRenamed({latitude: "from_lat", longitude: "from_lon"})
    there = offered.withColumn("level", F.explode(F.array(*map(F.lit, used)).cast("array<int>"))).select(
        *point, "key", "value", "level", *_at_level())
    km = great_circle_km(F.col("from_lat"), F.col("from_lon"), F.col(latitude), F.col(longitude))
    nearest = Window.partitionBy(*groups, "from_lat", "from_lon").orderBy("km", "key")
    found = (asked.join(there.hint("merge"), [*groups, "level", *CUBE])
             .select(*groups, "from_lat", "from_lon", "level", km.alias("km"), "key", "value")
             .where(F.col("km") <= _reach_km(F.col("level")))
             .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
             .groupBy(*groups, F.col("from_lat").alias(latitude), F.col("from_lon").alias(longitude))
             .agg(F.array_sort(F.collect_list(F.struct("km", "key", "value"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["key"] != F.col(key)), 1, k)
    none = F.array().cast(f"array<struct<km:double,key:{dict(places.dtypes)[key]},value:{dict(places.dtypes)[value]}>>")
    return places.join(found.hint("merge"), point, "left").withColumn("near", F.coalesce(others, none))
