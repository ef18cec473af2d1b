"""Purchase-line jobs: baskets, gaps, monthly leaders, daily totals and basket rules.

Inputs are the ``purchases`` lines (customer ``fk_cliente``, service day
``fk_fecha_servicio``, product ``fk_producto``, quantity ``cantidad_producto``,
load time ``fecha_carga``) and the ``products`` dimension keyed by
``pk_producto``.  Lines are dirty: repeated loads, NULL or unknown products,
NULL or negative quantities, one product with a tenth of all lines and one
fleet customer with a large share; every job below reads all lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basalt.operators import baskets as B
from basalt.operators.rowid import sequential_ids
from basalt.session import checkpoint_dir, new_work_dir
from basalt.sources.sinks import write_partitioned, write_parquet, write_report
from basalt.sources.tables import read_table, stream_table
from basalt.streaming.daily_totals import read_daily_totals, update_daily_totals

CUSTOMER, DAY, PRODUCT, QTY = "fk_cliente", "fk_fecha_servicio", "fk_producto", "cantidad_producto"

# Product fields that make up an item's label, in label order.
LABEL_FIELDS = ["unidad_negocio", "marca_negocio", "nombre_producto", "nombre_subproducto",
                "familia_producto"]


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def product_labels(products: DataFrame) -> DataFrame:
    """Item label: the five product fields joined by '|', NULL if any field is NULL."""
    parts = []
    for i, c in enumerate(LABEL_FIELDS):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(c))
    return products.select(F.col("pk_producto").alias("item"), F.concat(*parts).alias("label"))


# --------------------------------------------------------------------------- day level

def daily_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and service day: sorted distinct products, their count and total quantity."""
    return B.daily_baskets(_purchases(spark, data_dir), CUSTOMER, DAY, PRODUCT, QTY)


def purchase_gaps(spark: SparkSession, data_dir: str, gap_days: int = 60) -> DataFrame:
    """Days since the previous purchase day per customer, and whether it is under 60."""
    return B.day_gaps(_purchases(spark, data_dir), CUSTOMER, DAY, gap_days).select(
        CUSTOMER, DAY, "days_since_prev", "within_60")


def top_products_monthly(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """The ``top_n`` products by total quantity in each service month (ties: smaller id)."""
    lines = _purchases(spark, data_dir).where(
        F.col(PRODUCT).isNotNull() & F.col(QTY).isNotNull())
    totals = (lines.groupBy(F.trunc(DAY, "month").alias("month"), PRODUCT)
                   .agg(F.sum(QTY).alias("total_quantity")))
    w = Window.partitionBy("month").orderBy(F.col("total_quantity").desc(), F.col(PRODUCT))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= top_n)
                  .select("month", "rank", PRODUCT, "total_quantity"))


def _daily_matched(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and quantity per day for lines whose product is in ``products``.

    Lines are pre-aggregated to one row per (day, product) before the match,
    so the hot product becomes one row per day and the join input no longer
    grows with line counts.  The product keys are unique, so the match is a
    semi join and cannot multiply rows.
    """
    per_product = (lines.where(F.col(PRODUCT).isNotNull())
                        .groupBy(DAY, PRODUCT)
                        .agg(F.count(F.lit(1)).alias("_lines"), F.sum(QTY).alias("_qty")))
    keys = products.select(F.col("pk_producto").alias(PRODUCT))
    matched = per_product.join(keys, PRODUCT, "left_semi")
    return (matched.groupBy(DAY)
                   .agg(F.sum("_lines").cast("bigint").alias("lines"),
                        F.sum("_qty").cast("bigint").alias("total_quantity")))


def daily_quantity_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service day, lines and quantity of purchases whose product exists."""
    return _daily_matched(_purchases(spark, data_dir), _products(spark, data_dir))


def daily_quantity_family(spark: SparkSession, data_dir: str, family: str = "Filtros") -> DataFrame:
    """Per service day, lines and quantity of purchases of products in one family."""
    products = _products(spark, data_dir).where(F.col("familia_producto") == F.lit(family))
    return _daily_matched(_purchases(spark, data_dir), products)


def purchases_month_partitions(spark: SparkSession, data_dir: str,
                               months: list[str] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Write purchases into one folder per service month, then read back chosen months.

    The read filters on the partition column, so only the chosen months'
    folders are listed and scanned (``PartitionFilters`` in the plan).
    """
    months = months or ["2023-01", "2023-02"]
    path = out_dir or new_work_dir(spark, "purchases_by_month")
    lines = _purchases(spark, data_dir).withColumn(
        "service_month", F.date_format(DAY, "yyyy-MM"))
    write_partitioned(lines, path, ["service_month"])
    back = spark.read.parquet(path).where(F.col("service_month").isin(months))
    return back.select(CUSTOMER, DAY, PRODUCT, QTY, "fecha_carga", "service_month")


def purchases_stream_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines, quantity and last load per service day, kept current while purchases load.

    With a given ``out_dir`` the next run reads only files that came since.
    """
    folder = out_dir or new_work_dir(spark, "purchases_stream_totals")
    update_daily_totals(stream_table(spark, data_dir, "purchases"), folder, day=DAY, quantity=QTY, loaded="fecha_carga")
    return read_daily_totals(spark, folder)


def product_family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based index of each product's family in code-point order (NULL family: NULL)."""
    products = _products(spark, data_dir)
    families = (products.select("familia_producto")
                        .where(F.col("familia_producto").isNotNull()).distinct())
    # distinct values numbered in order are their dense rank; numbering is done by partition offsets
    numbered = (sequential_ids(families, ["familia_producto"], "_idx", start=0)
                .select("familia_producto", F.col("_idx").cast("int").alias("family_index")))
    return (products.join(numbered, "familia_producto", "left")
                    .select("pk_producto", "familia_producto", "family_index"))


def purchases_catalog_daily(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Daily lines and quantity kept as a catalog table: create, append, recompute, analyze.

    A schema and an external table are created from a query over earlier
    days, later days are inserted, the table is then recomputed in place with
    INSERT OVERWRITE (idempotent), and table and column statistics are
    collected for the optimizer.
    """
    from basalt.sources import catalog as K

    root = out_dir or new_work_dir(spark, "purchases_catalog")
    tag = uuid.uuid4().hex[:8]
    schema, view = f"sales_{tag}", f"purchases_{tag}"
    _purchases(spark, data_dir).createOrReplaceTempView(view)
    daily = ("SELECT fk_fecha_servicio, count(*) AS lines, "
             "CAST(sum(cantidad_producto) AS BIGINT) AS total_quantity FROM " + view)
    K.create_schema(spark, schema, f"{root}/schema")
    table = f"{schema}.daily_lines"
    K.create_table_as(spark, table, daily + " WHERE fk_fecha_servicio < DATE '2023-01-01'"
                      " GROUP BY fk_fecha_servicio", f"{root}/daily_lines")
    K.insert_into(spark, table, daily + " WHERE fk_fecha_servicio >= DATE '2023-01-01'"
                  " GROUP BY fk_fecha_servicio", ["fk_fecha_servicio", "lines", "total_quantity"])
    K.insert_overwrite(spark, table, daily + " GROUP BY fk_fecha_servicio")
    K.analyze(spark, table)
    return spark.table(table)


def purchases_quarter_lines(spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 1,
                            out_dir: str | None = None) -> DataFrame:
    """Lines of one calendar quarter, read from month folders through a calendar dimension.

    Purchases are stored one folder per service month and a small calendar
    table (month, year, quarter) is derived from them.  Filtering the
    calendar and joining on the month lets Spark prune the fact folders at
    run time (dynamic partition pruning): only that quarter's folders are read.
    """
    root = out_dir or new_work_dir(spark, "purchases_quarter")
    lines = _purchases(spark, data_dir).withColumn("service_month", F.date_format(DAY, "yyyy-MM"))
    write_partitioned(lines, f"{root}/lines", ["service_month"])
    months = (lines.select("service_month", F.year(DAY).alias("year"),
                           F.quarter(DAY).alias("quarter")).distinct())
    write_parquet(months, f"{root}/calendar", files=1)
    fact = spark.read.parquet(f"{root}/lines")
    calendar = spark.read.parquet(f"{root}/calendar").where(
        (F.col("year") == year) & (F.col("quarter") == quarter))
    joined = fact.join(calendar.select("service_month"), "service_month")
    return joined.select(CUSTOMER, DAY, PRODUCT, QTY, "fecha_carga", "service_month")


# --------------------------------------------------------------------------- baskets

def baskets_windowed(spark: SparkSession, data_dir: str, gap_days: int = 60,
                     span_days: int = 60) -> DataFrame:
    """60-day baskets opened after a quiet gap, numbered 1..n by (customer, opened)."""
    b = B.windowed_baskets(_purchases(spark, data_dir), CUSTOMER, DAY, PRODUCT,
                           gap_days=gap_days, span_days=span_days)
    return b.select("basket_id", CUSTOMER, "opened", "items", "n_items")


def basket_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 60-day baskets as rows of a basket-by-product indicator matrix.

    ``positions`` lists the columns that hold true; columns follow the product
    ids as text.  ``<out_dir>/columns`` says which product each column stands for.
    """
    root = out_dir or new_work_dir(spark, "basket_matrix")
    baskets = B.windowed_baskets(_purchases(spark, data_dir), CUSTOMER, DAY, PRODUCT)
    held = spark.read.parquet(write_parquet(
        baskets.select(CUSTOMER, "opened", F.explode("items").alias(PRODUCT)), f"{root}/held"))
    numbered = sequential_ids(held.select(PRODUCT).distinct(), [F.col(PRODUCT).cast("string")],
                              "position", start=0)
    columns = spark.read.parquet(write_parquet(
        numbered.withColumn("position", F.col("position").cast("int")), f"{root}/columns"))
    rows = held.join(columns, PRODUCT).groupBy(CUSTOMER, "opened").agg(
        F.sort_array(F.collect_list("position")).alias("positions"))
    return rows.withColumn("n_columns", F.lit(columns.count()).cast("int"))


def purchases_validated_load(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Load every distinct line once; lines without a known product go to quarantine.

    Writes ``accepted`` (a folder per service month), ``quarantine`` and
    ``counts`` (lines per status) to a folder of its own below ``out_dir``, so
    that running again gives the same tables and doubles nothing.
    """
    checkpoint_dir(spark)
    root = f"{out_dir}/load-{uuid.uuid4().hex[:12]}" if out_dir else new_work_dir(spark, "purchases_load")
    lines = _purchases(spark, data_dir)
    known = _products(spark, data_dir).select(F.col("pk_producto").alias(PRODUCT)).distinct()
    status = (F.when(F.col(PRODUCT).isNull(), "missing_product")
              .when(F.col("known").isNull(), "unknown_product").otherwise("accepted"))
    loaded = (lines.groupBy(CUSTOMER, DAY, PRODUCT, QTY, "fecha_carga").agg(F.count("*").alias("copies"))
              .join(known.withColumn("known", F.lit(True)), PRODUCT, "left")
              .withColumn("status", status).drop("known").checkpoint())
    write_partitioned(loaded.where("status = 'accepted'")
                      .withColumn("service_month", F.date_format(DAY, "yyyy-MM")),
                      f"{root}/accepted", ["service_month"])
    write_parquet(loaded.where("status <> 'accepted'"), f"{root}/quarantine")
    write_report(loaded.groupBy("status").agg(F.count("*").alias("lines")), f"{root}/counts",
                 sort_by=["status"])
    both = spark.read.parquet(f"{root}/accepted").drop("service_month").unionByName(
        spark.read.parquet(f"{root}/quarantine"))
    return both.select(CUSTOMER, DAY, PRODUCT, QTY, "fecha_carga", "copies", "status")


def _rules_report(spark: SparkSession, rules: DataFrame, products: DataFrame, name: str,
                  out_dir: str | None) -> DataFrame:
    labelled = B.label_rules(rules, product_labels(products))
    root = out_dir or new_work_dir(spark, name)
    table = write_parquet(labelled, f"{root}/rules")
    stored = spark.read.parquet(table)
    write_report(stored, f"{root}/report",
                 sort_by=[F.col("confidence").desc(), F.col("lift").desc(),
                          "antecedents", "consequents"])
    return stored


def basket_rules_windowed(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          min_confidence: float = 0.4, out_dir: str | None = None) -> DataFrame:
    """Association rules among products bought together within 60-day baskets.

    Baskets are numbered and stored first (lineage cut), itemsets of any
    size are mined with FP-growth, rules may have several items on either
    side, and the labelled rules are written as a CSV report.
    """
    root = out_dir or new_work_dir(spark, "basket_rules_windowed")
    baskets = B.windowed_baskets(_purchases(spark, data_dir), CUSTOMER, DAY, PRODUCT)
    stored = spark.read.parquet(write_parquet(baskets, f"{root}/baskets"))
    itemsets, n = B.frequent_itemsets(stored, min_support)
    rules = B.association_rules(itemsets, n, min_confidence)
    return _rules_report(spark, rules, _products(spark, data_dir), "basket_rules_windowed", root)


def basket_support_lifetime(spark: SparkSession, data_dir: str, min_support: float = 0.001,
                            out_dir: str | None = None) -> DataFrame:
    """Share of lifetime customer baskets holding each known product, with its attributes."""
    baskets = B.lifetime_baskets(_purchases(spark, data_dir), CUSTOMER, PRODUCT)
    support, _ = B.item_support(baskets, item_name="pk_producto")
    products = _products(spark, data_dir)
    result = (support.where(F.col("support") >= F.lit(float(min_support)))
                     .join(products, "pk_producto")
                     .select("pk_producto", "support", *LABEL_FIELDS))
    root = out_dir or new_work_dir(spark, "basket_support_lifetime")
    stored = spark.read.parquet(write_parquet(result, f"{root}/support"))
    write_report(stored, f"{root}/report", sort_by=[F.col("support").desc(), "pk_producto"])
    return stored


def basket_rules_lifetime(spark: SparkSession, data_dir: str, min_support: float = 0.001,
                          min_confidence: float = 0.4, max_items: int = 2,
                          out_dir: str | None = None) -> DataFrame:
    """Association rules over lifetime customer baskets, itemsets up to ``max_items``."""
    baskets = B.lifetime_baskets(_purchases(spark, data_dir), CUSTOMER, PRODUCT)
    itemsets, n = B.frequent_itemsets_bounded(baskets, min_support, key=CUSTOMER,
                                              max_items=max_items)
    rules = B.association_rules(itemsets, n, min_confidence)
    return _rules_report(spark, rules, _products(spark, data_dir), "basket_rules_lifetime", out_dir)


# --------------------------------------------------------------------------- equivalent SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, with
# each table registered as a view under its own name); the tests compare the
# jobs above with them.

DAILY_BASKETS_SQL = """
SELECT fk_cliente, fk_fecha_servicio,
       list_sort(list(DISTINCT fk_producto)) AS products,
       CAST(count(DISTINCT fk_producto) AS INTEGER) AS n_products,
       CAST(sum(cantidad_producto) AS BIGINT) AS quantity
FROM purchases WHERE fk_producto IS NOT NULL
GROUP BY fk_cliente, fk_fecha_servicio
"""

PURCHASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT fk_cliente, fk_fecha_servicio FROM purchases),
g AS (SELECT fk_cliente, fk_fecha_servicio,
             CAST(datediff('day', lag(fk_fecha_servicio) OVER (PARTITION BY fk_cliente
                  ORDER BY fk_fecha_servicio), fk_fecha_servicio) AS INTEGER) AS days_since_prev
      FROM d)
SELECT fk_cliente, fk_fecha_servicio, days_since_prev,
       coalesce(days_since_prev < 60, false) AS within_60
FROM g
"""

TOP_PRODUCTS_MONTHLY_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', fk_fecha_servicio) AS DATE) AS month, fk_producto,
         CAST(sum(cantidad_producto) AS BIGINT) AS total_quantity
  FROM purchases WHERE fk_producto IS NOT NULL AND cantidad_producto IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month
                     ORDER BY total_quantity DESC, fk_producto) AS INTEGER) AS rank FROM t)
SELECT month, rank, fk_producto, total_quantity FROM r WHERE rank <= 3
"""

DAILY_QUANTITY_SKEWED_SQL = """
SELECT p.fk_fecha_servicio, count(*) AS lines,
       CAST(sum(p.cantidad_producto) AS BIGINT) AS total_quantity
FROM purchases p JOIN products d ON p.fk_producto = d.pk_producto
GROUP BY p.fk_fecha_servicio
"""

DAILY_QUANTITY_FAMILY_SQL = """
SELECT p.fk_fecha_servicio, count(*) AS lines,
       CAST(sum(p.cantidad_producto) AS BIGINT) AS total_quantity
FROM purchases p JOIN products d ON p.fk_producto = d.pk_producto
WHERE d.familia_producto = 'Filtros'
GROUP BY p.fk_fecha_servicio
"""

PURCHASES_MONTH_PARTITIONS_SQL = """
SELECT fk_cliente, fk_fecha_servicio, fk_producto, cantidad_producto, fecha_carga,
       strftime(fk_fecha_servicio, '%Y-%m') AS service_month
FROM purchases
WHERE strftime(fk_fecha_servicio, '%Y-%m') IN ('2023-01', '2023-02')
"""

PURCHASES_STREAM_TOTALS_SQL = """
SELECT fk_fecha_servicio, count(*) AS lines, CAST(sum(cantidad_producto) AS BIGINT) AS total_quantity,
       max(fecha_carga) AS last_load
FROM (SELECT DISTINCT fk_cliente, fk_fecha_servicio, fk_producto, cantidad_producto, fecha_carga FROM purchases)
GROUP BY fk_fecha_servicio
"""

PRODUCT_FAMILY_INDEX_SQL = """
WITH f AS (
  SELECT familia_producto,
         CAST(dense_rank() OVER (ORDER BY familia_producto) - 1 AS INTEGER) AS family_index
  FROM (SELECT DISTINCT familia_producto FROM products WHERE familia_producto IS NOT NULL))
SELECT p.pk_producto, p.familia_producto, f.family_index
FROM products p LEFT JOIN f ON p.familia_producto = f.familia_producto
"""

BASKETS_WINDOWED_SQL = """
WITH d AS (SELECT fk_cliente, fk_fecha_servicio AS day, count(DISTINCT fk_producto) AS nd
           FROM purchases WHERE fk_producto IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, lag(day) OVER (PARTITION BY fk_cliente ORDER BY day) AS prev FROM d),
o AS (SELECT fk_cliente, day AS opened FROM g
      WHERE prev IS NULL OR datediff('day', prev, day) >= 60),
it AS (SELECT DISTINCT o.fk_cliente, o.opened, p.fk_producto
       FROM o JOIN purchases p ON p.fk_cliente = o.fk_cliente
        AND p.fk_fecha_servicio BETWEEN o.opened AND o.opened + 60
       WHERE p.fk_producto IS NOT NULL),
b AS (SELECT fk_cliente, opened, list_sort(list(fk_producto)) AS items FROM it GROUP BY 1, 2),
c AS (SELECT o.fk_cliente, o.opened, CAST(sum(d.nd) AS INTEGER) AS n_items
      FROM o JOIN d ON d.fk_cliente = o.fk_cliente AND d.day BETWEEN o.opened AND o.opened + 60
      GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY b.fk_cliente, b.opened) AS BIGINT) AS basket_id,
       b.fk_cliente, b.opened, b.items, c.n_items
FROM b JOIN c ON b.fk_cliente = c.fk_cliente AND b.opened = c.opened
"""

BASKET_MATRIX_SQL = f"""
WITH w AS ({BASKETS_WINDOWED_SQL}),
e AS (SELECT fk_cliente, opened, unnest(items) AS item FROM w),
v AS (SELECT item, CAST(row_number() OVER (ORDER BY CAST(item AS VARCHAR)) - 1 AS INTEGER) AS position
      FROM (SELECT DISTINCT item FROM e))
SELECT e.fk_cliente, e.opened, list_sort(list(v.position)) AS positions,
       (SELECT CAST(count(*) AS INTEGER) FROM v) AS n_columns
FROM e JOIN v ON e.item = v.item GROUP BY 1, 2
"""

PURCHASES_VALIDATED_LOAD_SQL = """
SELECT fk_cliente, fk_fecha_servicio, fk_producto, cantidad_producto, fecha_carga, count(*) AS copies,
       CASE WHEN fk_producto IS NULL THEN 'missing_product'
            WHEN fk_producto IN (SELECT pk_producto FROM products WHERE pk_producto IS NOT NULL) THEN 'accepted'
            ELSE 'unknown_product' END AS status
FROM purchases GROUP BY 1, 2, 3, 4, 5
"""

BASKET_SUPPORT_LIFETIME_SQL = """
WITH b AS (SELECT DISTINCT fk_cliente, fk_producto FROM purchases WHERE fk_producto IS NOT NULL),
n AS (SELECT CAST(count(DISTINCT fk_cliente) AS DOUBLE) AS n FROM b),
s AS (SELECT fk_producto AS pk_producto, count(*) / (SELECT n FROM n) AS support
      FROM b GROUP BY 1)
SELECT s.pk_producto, s.support, p.unidad_negocio, p.marca_negocio, p.nombre_producto,
       p.nombre_subproducto, p.familia_producto
FROM s JOIN products p ON p.pk_producto = s.pk_producto
WHERE s.support >= 0.001
"""

BASKET_RULES_LIFETIME_SQL = """
WITH b AS (SELECT DISTINCT fk_cliente, fk_producto AS item FROM purchases
           WHERE fk_producto IS NOT NULL),
n AS (SELECT CAST(count(DISTINCT fk_cliente) AS DOUBLE) AS n FROM b),
s1 AS (SELECT item, count(*) AS freq FROM b GROUP BY item
       HAVING count(*) / (SELECT n FROM n) >= 0.001),
bf AS (SELECT b.* FROM b JOIN s1 ON b.item = s1.item),
s2 AS (SELECT x.item AS a, y.item AS c, count(*) AS freq
       FROM bf x JOIN bf y ON x.fk_cliente = y.fk_cliente AND x.item < y.item
       GROUP BY 1, 2 HAVING count(*) / (SELECT n FROM n) >= 0.001),
r AS (
  SELECT [s2.a] AS antecedents, [s2.c] AS consequents, s2.freq / n.n AS support,
         s2.freq / sa.freq AS confidence, (s2.freq / sa.freq) / (sc.freq / n.n) AS lift
  FROM s2 JOIN s1 sa ON sa.item = s2.a JOIN s1 sc ON sc.item = s2.c CROSS JOIN n
  UNION ALL
  SELECT [s2.c], [s2.a], s2.freq / n.n, s2.freq / sc.freq, (s2.freq / sc.freq) / (sa.freq / n.n)
  FROM s2 JOIN s1 sa ON sa.item = s2.a JOIN s1 sc ON sc.item = s2.c CROSS JOIN n),
lab AS (SELECT pk_producto AS item,
               unidad_negocio || '|' || marca_negocio || '|' || nombre_producto || '|' ||
               nombre_subproducto || '|' || familia_producto AS label FROM products)
SELECT r.antecedents, r.consequents, r.support, r.confidence, r.lift,
       la.label AS antecedent1_label, CAST(NULL AS VARCHAR) AS antecedent2_label,
       lc.label AS consequent1_label, CAST(NULL AS VARCHAR) AS consequent2_label
FROM r JOIN lab la ON la.item = r.antecedents[1] JOIN lab lc ON lc.item = r.consequents[1]
WHERE r.confidence >= 0.4
"""

PURCHASES_CATALOG_DAILY_SQL = """
SELECT fk_fecha_servicio, count(*) AS lines, CAST(sum(cantidad_producto) AS BIGINT) AS total_quantity
FROM purchases GROUP BY fk_fecha_servicio
"""

PURCHASES_QUARTER_LINES_SQL = """
SELECT fk_cliente, fk_fecha_servicio, fk_producto, cantidad_producto, fecha_carga,
       strftime(fk_fecha_servicio, '%Y-%m') AS service_month
FROM purchases WHERE year(fk_fecha_servicio) = 2023 AND quarter(fk_fecha_servicio) = 1
"""
