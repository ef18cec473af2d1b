"""Customer jobs over the purchase lines: scores for campaigns, bundles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basalt.operators import baskets as B
from basalt.operators.ranks import long_values, score_cuts
from basalt.plans.purchases import CUSTOMER, DAY, PRODUCT, QTY
from basalt.session import checkpoint_dir
from basalt.sources.tables import read_table

SCORES = 5


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and how much each customer buys.

    A score is the share of customers who do strictly worse, so a fifth of them
    get each score unless many are equal.
    """
    return rfm_scores(read_table(spark, data_dir, "purchases"))


def rfm_scores(lines: DataFrame) -> DataFrame:
    """One row per customer with its last purchase, purchase days, quantity and three scores."""
    checkpoint_dir(lines.sparkSession)
    # one row per customer-day first, so a customer with many lines is spread over tasks
    days = lines.groupBy(CUSTOMER, DAY).agg(F.sum(QTY).alias("_q"))
    customers = days.groupBy(CUSTOMER).agg(
        F.max(DAY).alias("last_purchase"), F.count(DAY).alias("purchase_days"),
        F.coalesce(F.sum("_q"), F.lit(0)).alias("quantity")).checkpoint()
    latest = customers.agg(F.max("last_purchase")).first()[0]
    customers = customers.withColumn("recency_days", F.date_diff(F.lit(latest), "last_purchase"))
    better = {"r_score": -F.col("recency_days"), "f_score": F.col("purchase_days"), "q_score": F.col("quantity")}
    cuts = score_cuts(long_values(customers.select(*[c.alias(name) for name, c in better.items()]), list(better)),
                      SCORES)
    scores = [sum(((value >= F.lit(cut)).cast("int") for cut in cuts.get(name, [])), F.lit(1)).alias(name)
              for name, value in better.items()]
    return customers.select(CUSTOMER, "last_purchase", "recency_days", "purchase_days", "quantity", *scores)


def product_bundles(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sets of any size that at least ``min_support`` of all customers own together.

    ``is_largest`` marks sets that no further product fits into.  Products that
    the catalogue lacks have no name.
    """
    baskets = B.lifetime_baskets(read_table(spark, data_dir, "purchases"), CUSTOMER, PRODUCT)
    sets, n = B.frequent_itemsets_bounded(baskets, min_support, key=CUSTOMER, max_items=None)
    products = read_table(spark, data_dir, "products").select(F.col("pk_producto").alias("item"), "nombre_producto")
    in_order = F.array_sort(F.collect_list(F.struct("place", "nombre_producto")))
    names = (sets.select("items", F.posexplode("items").alias("place", "item")).join(products, "item", "left")
             .groupBy("items").agg(F.transform(in_order, lambda x: x["nombre_producto"]).alias("names")))
    return (B.largest_sets(sets).join(names, "items")
            .select("items", "names", F.col("freq").alias("customers"),
                    (F.col("freq") / F.lit(float(max(n, 1)))).alias("support"), "is_largest"))


def customer_recommendations(spark: SparkSession, data_dir: str, top: int = 5, min_support: float = 0.001,
                             min_confidence: float = 0.4) -> DataFrame:
    """Up to ``top`` products for each customer that owners of its products often own as well.

    A product's score is the highest confidence of a rule from one that the
    customer owns; ``because_of`` names that one.
    """
    baskets = B.lifetime_baskets(read_table(spark, data_dir, "purchases"), CUSTOMER, PRODUCT)
    sets, n = B.frequent_itemsets_bounded(baskets, min_support, key=CUSTOMER)
    products = read_table(spark, data_dir, "products").select("pk_producto", "nombre_producto")
    known = products.select("pk_producto")
    rules = (B.association_rules(sets, n, min_confidence)
             .select(F.col("antecedents")[0].alias("because_of"), F.col("consequents")[0].alias("pk_producto"),
                     "confidence")
             .join(known, "pk_producto", "left_semi")
             .join(known.withColumnRenamed("pk_producto", "because_of"), "because_of", "left_semi"))
    owned = baskets.select(CUSTOMER, F.explode("items").alias("because_of"))
    offers = (owned.join(rules, "because_of")
              .groupBy(CUSTOMER, "pk_producto")
              .agg(F.min(F.struct((-F.col("confidence")).alias("less"), "because_of")).alias("best"))
              .join(owned.withColumnRenamed("because_of", "pk_producto"), [CUSTOMER, "pk_producto"], "left_anti"))
    best_first = Window.partitionBy(CUSTOMER).orderBy("best.less", "pk_producto")
    return (offers.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .join(products, "pk_producto")
            .select(CUSTOMER, "rank", "pk_producto", "nombre_producto", (-F.col("best.less")).alias("score"),
                    "best.because_of"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month."""
    month = (F.year(DAY) * 12 + F.month(DAY) - 1).alias("month")
    # at most one row per customer and month from here on
    active = read_table(spark, data_dir, "purchases").select(CUSTOMER, month).distinct()
    first = F.min("month").over(Window.partitionBy(CUSTOMER))
    counts = (active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count("*").alias("customers")))
    checkpoint_dir(spark)
    counts = counts.checkpoint()
    latest = counts.agg(F.max(F.col("cohort") + F.col("months_since"))).first()[0]
    cohorts = counts.where("months_since = 0").select("cohort", F.col("customers").alias("cohort_size"))
    every = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("cohort"))))
    customers = F.coalesce("customers", F.lit(0))
    return every.join(counts, ["cohort", "months_since"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort"),
        "months_since", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT fk_cliente, year(fk_fecha_servicio) * 12 + month(fk_fecha_servicio) - 1 AS m FROM purchases),
f AS (SELECT fk_cliente, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT s.c, s.n, k.i FROM s, (SELECT unnest(range(0, 2000)) AS i) k WHERE s.c + k.i <= (SELECT max(m) FROM a)),
r AS (SELECT f.c, a.m - f.c AS i, count(*) AS n FROM a JOIN f ON f.fk_cliente = a.fk_cliente GROUP BY 1, 2)
SELECT printf('%04d-%02d', g.c // 12, g.c % 12 + 1) AS cohort, CAST(g.i AS INTEGER) AS months_since, g.n AS cohort_size,
       coalesce(r.n, 0) AS customers, coalesce(r.n, 0) / g.n AS retention
FROM g LEFT JOIN r ON r.c = g.c AND r.i = g.i
"""

CUSTOMER_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT fk_cliente, fk_producto AS item FROM purchases WHERE fk_producto IS NOT NULL),
n AS (SELECT CAST(count(DISTINCT fk_cliente) AS DOUBLE) AS n FROM b),
s AS (SELECT item, count(*) AS freq FROM b GROUP BY item),
p AS (SELECT x.item AS a, y.item AS c, count(*) AS freq
      FROM b x JOIN b y ON x.fk_cliente = y.fk_cliente AND x.item <> y.item GROUP BY 1, 2),
r AS (SELECT p.a, p.c, p.freq / s.freq AS confidence
      FROM p JOIN s ON s.item = p.a, n
      WHERE p.freq / n.n >= 0.001 AND p.freq / s.freq >= 0.4
        AND p.a IN (SELECT pk_producto FROM products) AND p.c IN (SELECT pk_producto FROM products)),
o AS (SELECT b.fk_cliente, r.c, r.confidence, r.a,
             row_number() OVER (PARTITION BY b.fk_cliente, r.c ORDER BY r.confidence DESC, r.a) AS k
      FROM b JOIN r ON b.item = r.a
      WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.fk_cliente = b.fk_cliente AND h.item = r.c)),
t AS (SELECT *, row_number() OVER (PARTITION BY fk_cliente ORDER BY confidence DESC, c) AS rank FROM o WHERE k = 1)
SELECT t.fk_cliente, CAST(t.rank AS INTEGER) AS rank, t.c AS pk_producto, q.nombre_producto,
       t.confidence AS score, t.a AS because_of
FROM t JOIN products q ON q.pk_producto = t.c WHERE t.rank <= 5
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT fk_cliente, max(fk_fecha_servicio) AS last_purchase,
         count(DISTINCT fk_fecha_servicio) AS purchase_days,
         CAST(coalesce(sum(cantidad_producto), 0) AS BIGINT) AS quantity
  FROM purchases GROUP BY fk_cliente),
d AS (SELECT *, CAST((SELECT max(last_purchase) FROM c) - last_purchase AS INTEGER) AS recency_days FROM c),
w AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
             rank() OVER (ORDER BY purchase_days) - 1 AS f,
             rank() OVER (ORDER BY quantity) - 1 AS q FROM d)
SELECT fk_cliente, last_purchase, recency_days, purchase_days, quantity,
       CAST(1 + 5 * r // n AS INTEGER) AS r_score, CAST(1 + 5 * f // n AS INTEGER) AS f_score,
       CAST(1 + 5 * q // n AS INTEGER) AS q_score
FROM w
"""
