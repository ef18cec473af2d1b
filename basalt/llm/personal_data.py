"""Personal data in texts: fixed patterns, and identifiers learned from context.

Addresses, card and phone numbers of a known form are found by pattern and
checked.  They are the seeds of a graph between identifiers and the patterns of
words around them: a pattern that holds almost only known identifiers is
trusted, and what else stands in it is taken as an identifier too.
Scores pass back and forth over the graph a few times.  Everything runs as
built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from basalt.llm.decontamination import with_value
from basalt.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# The possessive forms match the same text as plain ones, in linear time and without recursion.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A token with a digit or an at sign.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: Groups of digits, also in brackets, joined by spaces, dots, hyphens or brackets.
NUMBER_GROUPS = r"(?<![^\x20\x09-\x0D])\(?[0-9]++(?:[\x20().-]{1,3}+[0-9]++)++"
#: Characters on either side in which the words around a match are sought.
REACH = 60
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "ip", match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", count.between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", count.between(9, 15)).otherwise(True))


def _contexts(before: Column, behind: Column) -> Column:
    """Patterns of words around a place, which is written ``_``: one or two in front, two behind, one on each side."""
    def words(text: Column) -> Column:
        return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def patterns(near: Column) -> Column:
        first, second = F.try_element_at(near["front"], F.lit(-1)), F.try_element_at(near["front"], F.lit(-2))
        third, fourth = F.get(near["back"], 0), F.get(near["back"], 1)
        space = F.lit(" ")
        return F.array_compact(F.array(
            F.concat(first, F.lit(" _")), F.concat(second, space, first, F.lit(" _")),
            F.concat(first, F.lit(" _ "), third), F.concat(F.lit("_ "), third, space, fourth)))

    return with_value(F.struct(words(F.right(before, F.lit(REACH))).alias("front"),
                               words(F.left(behind, F.lit(REACH))).alias("back")), patterns)


def _matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches of each pattern with their places in code points, and the patterns of words around them.

    Cutting a text at its matches gives the pieces between them; running totals
    of the lengths of both give the places.  All patterns are sought in one
    pass over the texts.
    """
    def cut(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return F.when(F.col("text").rlike(pattern), with_value(
            F.split("text", pattern, -1), lambda pieces: F.transform(found, lambda match, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("pos"), match.alias("match"), F.length(F.get(pieces, i)).alias("gap"),
                _contexts(F.get(pieces, i), F.get(pieces, i + 1)).alias("contexts")))))

    cuts = F.array_compact(F.array(*[cut(kind, pattern) for kind, pattern in patterns.items()]))
    out = texts.where(F.col("text").rlike("[0-9@]")).select("owner", "version", F.explode(F.flatten(cuts)).alias("m"))
    out = out.select("owner", "version", "m.*").dropDuplicates(["owner", "version", "kind", "pos"])
    so_far = Window.partitionBy("owner", "version", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return out.select("owner", "version", "kind", "match", "contexts", (end - F.length("match")).alias("start"),
                      end.alias("end"))


def learned_identifiers(seeds: DataFrame, tokens: DataFrame, *, rounds: int = 3, least_seeds: int = 20,
                        trust: float = 0.9) -> DataFrame:
    """Identifiers among ``tokens`` that trusted patterns surround: match, kind.

    Both tables have kind, match and contexts, the patterns of words around the
    match; the kind of a token counts for nothing.  A pattern is trusted by the
    mean score of the identifiers in it, if it holds at least ``least_seeds``
    different seeds; an identifier scores as its most trusted pattern.  Seeds
    keep the score 1.
    """
    context = F.explode("contexts").alias("context")
    known = seeds.select(context, "match", "kind", F.lit(1.0).alias("seed")).distinct()
    others = tokens.select(context, "match", F.lit(None).cast("string").alias("kind"), F.lit(0.0).alias("seed")).distinct()
    edges = known.unionByName(others).checkpoint()
    scored = edges.select("match", F.col("seed").alias("score")).distinct()
    for _ in range(rounds):
        trusted = (edges.join(scored, "match").groupBy("context")
                   .agg(F.avg("score").alias("mean"), F.sum("seed").alias("seeds"),
                        F.mode("kind", deterministic=True).alias("taught"))
                   .where(F.col("seeds") >= least_seeds))
        reached = edges.join(trusted, "context").groupBy("match").agg(
            F.greatest(F.max("seed"), F.max("mean")).alias("score"), F.max_by("taught", F.struct("mean", "taught")).alias("taught"))
        kept = edges.groupBy("match").agg(F.max("seed").alias("seed"))
        scores = kept.join(reached, "match", "left").select(
            "match", F.coalesce("score", "seed").alias("score"), "seed", "taught").checkpoint()
        scored = scores.select("match", "score")
    return scores.where((F.col("seed") == 0) & (F.col("score") >= trust)).select("match", F.col("taught").alias("kind"))


def _candidates(found: DataFrame) -> DataFrame:
    """Tokens and groups of digits that may be identifiers.

    Groups count as one number if they have as many digits as a phone number
    and the first of them is not long enough to be one by itself.
    """
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    token = F.col("match").contains("@") | ((digits >= 7) & ~F.col("match").rlike(r"\p{L}"))
    groups = F.col("match").contains(" ") & digits.between(7, 15) & ~F.col("match").rlike(r"^\(?[0-9]{7}")
    return found.where(((F.col("kind") == "token") & token) | ((F.col("kind") == "groups") & groups))


def _outside(spans: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of ``spans`` that overlap none of ``others``."""
    others = others.select(F.col("owner").alias("in_doc"), F.col("version").alias("in_version"),
                           F.col("start").alias("from"), F.col("end").alias("to"))
    return spans.join(others, (F.col("owner") == F.col("in_doc")) & (F.col("version") == F.col("in_version"))
                      & (F.col("start") < F.col("to")) & (F.col("end") > F.col("from")), "left_anti")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (numbers and
    digest of the spans found by fixed pattern), spans (all spans) and n_learned
    (those learned from context).  Spans are written ``kind:start:end`` in code
    points, ordered by start and kind.  NULL and empty texts have none.  Every
    row gives one result, also if its doc_id is NULL or repeated.
    """
    checkpoint_dir(documents.sparkSession)
    # spans depend on the text alone, so rows without an id may share one
    texts = documents.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("owner"), "text", F.xxhash64("text").alias("version"))
    found = _matches(texts, {**PATTERNS, "token": TOKEN, "groups": NUMBER_GROUPS}).checkpoint()
    base = found.where(F.col("kind").isin(*KINDS)).where(_valid(F.col("kind"), F.col("match")))
    free = _outside(_candidates(found), base).checkpoint()
    learned = free.withColumnRenamed("kind", "form").join(learned_identifiers(base, free), "match").checkpoint()
    # a token inside a learned number is a part of it
    groups = learned.where(F.col("form") == "groups")
    learned = groups.unionByName(_outside(learned.where(F.col("form") == "token"), groups))
    spans = (base.withColumn("base", F.lit(True))
             .unionByName(learned.select(*base.columns).withColumn("base", F.lit(False))))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct("start", order.alias("order"), "end", "kind", "base")

    def joined(entries: Column) -> Column:
        return F.array_join(F.transform(entries, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    numbers = [f"n_{kind}" for kind in KINDS] + ["n_learned"]
    per_text = spans.groupBy("owner", "version").agg(
        F.array_sort(F.collect_list(entry)).alias("all"),
        *[F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        F.count_if(~F.col("base")).alias("n_learned"))
    per_text = per_text.select("owner", "version", *numbers,
                               joined(F.filter("all", lambda s: s["base"])).alias("base"), joined(F.col("all")).alias("spans"))
    return texts.drop("text").join(per_text, ["owner", "version"], "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers[:-1]],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce("n_learned", F.lit(0)).cast("long").alias("n_learned"))
