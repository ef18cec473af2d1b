"""Mix text sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again up to a
number of passes.  A document's virtual finish time is the number of words its
source has sent by then, divided by the source's target.  Taking documents in
order of finish time, over all sources together, keeps the sources in
proportion at every point, until the budget is spent.

Documents are sent in parts with finish times of their own, and the few parts
at the end of the budget word by word, so that no source is further from its
target than one word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basalt.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
#: Documents whose order is settled by one sort within a task, on average.
CELL_ROWS = 20_000
#: Words that are sent together.
PART_WORDS = 200


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
                   passes: int = 2) -> DataFrame:
    """Words to take from each source: source_key, source_size, target.

    Weights go round the sources in the order of their keys.  No target is above
    ``passes`` times the source's size; what a full source leaves over goes to
    the others by weight.  There is one row for each source, so the windows
    below stay small however many documents there are.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    by_name, everything = Window.orderBy("source_key"), Window.partitionBy()
    fill = Window.orderBy("full_at", "source_key")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sources
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(passes)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        # the level if all sources before this one, in the order in which they fill up, are full
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(budget)
                    - F.sum("cap").over(fill) + F.col("cap"))
        .withColumn("level", F.col("left") / (F.sum("weight").over(everything) - F.sum("weight").over(fill)
                                              + F.col("weight")))
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .select("source_key", "source_size",
                F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def _queued(documents: DataFrame, seed: int) -> DataFrame:
    """row, doc_id, source_key, size, source_size, and sent: words of the source before the row in each pass."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++"))
    sizes = documents.select(
        "doc_id", F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("source_key"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("turn"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    cells = max(1, sizes.count() // CELL_ROWS)
    sizes = sizes.withColumn("cell", F.pmod(F.shiftrightunsigned("turn", 8), F.lit(cells)))
    earlier = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    within = (Window.partitionBy("source_key", "cell").orderBy("turn", "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.groupBy("source_key", "cell").agg(F.sum("size").alias("cell_size"))
               .withColumn("cells_sent", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0))))
    return (sizes.withColumn("sent", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source_key", "cell"])
            .select("row", "doc_id", "source_key", "size", (F.col("sent") + F.col("cells_sent")).alias("sent")))


def _divided(entries: DataFrame, words: int) -> DataFrame:
    """Parts of ``words`` words with the virtual time at which each has been sent."""
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("words") - 1) / words)))
    size = F.least(F.lit(words), F.col("words") - F.col("_i") * words)
    return (entries.withColumn("_i", first)
            .select("row", "pass", "source_key", "target", (F.col("start") + F.col("_i") * words).alias("start"),
                    size.cast("long").alias("words"))
            .withColumn("finish", (F.col("start") + F.col("words")) / F.col("target")))


def _sent_within(parts: DataFrame, budget: int) -> DataFrame:
    """The parts that are sent before the budget is spent, in order of finish time over all sources."""
    ranges = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["finish", "source_key", "start"]
    placed = parts.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # one row for each range of finish times
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (placed.groupBy("_range").agg(F.sum("words").alias("total"))
               .select("_range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier")))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("running", F.sum("words").over(inside)).join(earlier, "_range")
            .where(F.col("earlier") + F.col("running") <= budget).select(*parts.columns))


def _sent(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """Words sent of each row in each pass until the budget, the sum of all targets, is spent."""
    # one row for each source
    sources, budget = targets.agg(F.count("*"), F.sum(F.floor("target"))).first()
    parts = _divided(entries, PART_WORDS)
    if not budget:
        return parts.select("row", "pass", "words").limit(0)
    latest = _sent_within(parts, budget).agg(F.max("finish")).first()[0] or 0.0
    # each source has one part under way, so the last word is sent about this much sooner or later
    spread = sources * PART_WORDS / budget
    low, high = min(latest, 1.0) - spread, min(latest, 1.0) + spread
    whole = parts.where(F.col("finish") <= low)
    left = budget - (whole.agg(F.sum("words")).first()[0] or 0)
    last = parts.where((F.col("finish") > low) & (F.col("start") / F.col("target") <= high))
    return whole.unionByName(_sent_within(_divided(last, 1), left)).select("row", "pass", "words")


def schedule(documents: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
             passes: int = 2, seed: int = 7) -> DataFrame:
    """What the mix takes of every document.

    ``documents`` has doc_id, source and text; other columns are not read.
    Returns doc_id, size (words), source_size, target, taken (words taken over
    all passes) and finishes: for each pass that takes at least half of the
    document, the virtual time at which it has been sent.  Documents under way
    when the budget is spent are taken in part.  NULL sources form one source; NULL and
    empty texts have size 0 and are never taken.  Repeated rows take part one by
    one, also without a doc_id.
    """
    checkpoint_dir(documents.sparkSession)
    queued = _queued(documents, seed).checkpoint()
    targets = source_targets(queued, weights, budget, passes).checkpoint()
    begun = F.col("sent") + F.col("source_size") * F.col("pass")
    entries = (queued.where("size > 0").join(targets, "source_key")
               .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
               .select("row", "pass", "source_key", "target", begun.alias("start"), F.col("size").alias("words")))
    sent = (_sent(entries, targets).groupBy("row", "pass").agg(F.sum("words").alias("words"))
            .groupBy("row").agg(F.sum("words").alias("taken"), F.collect_list(F.struct("pass", "words")).alias("by_pass")))
    finishes = F.transform(
        F.filter("by_pass", lambda p: p["words"] * 2 >= F.col("size")),
        lambda p: (F.col("sent") + F.col("source_size") * p["pass"] + F.col("size")) / F.col("target"))
    return (queued.join(targets, "source_key").join(sent, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce(F.array_sort(finishes), F.array().cast("array<double>")).alias("finishes")))


def mixed_documents(documents: DataFrame, **how) -> DataFrame:
    """The documents of the mix in order of virtual finish time, with the columns of ``documents``.

    A document occurs once for each pass that takes at least half of it.  Rows
    that share a doc_id, or have none, all occur when the first of them does.
    """
    plan = (schedule(documents, **how).where(F.size("finishes") > 0).dropDuplicates(["doc_id"])
            .select("doc_id", F.explode("finishes").alias("finish")))
    # whole rows travel as one column, so their names can't clash with those of the plan
    rows = documents.select(F.col("doc_id").alias("own_id"), F.struct("*").alias("row"))
    return (rows.join(plan, F.col("own_id").eqNullSafe(F.col("doc_id"))).orderBy("finish", "doc_id").select("row.*"))
