"""Products bought together: for each product, those that most often share its invoices.

Small invoices have all their pairs counted.  A large one has too many, and most
can't matter.  Products in exactly the same large invoices share as many of
them with any other product, so of such a class only the first few can be among
its best companions; and a class in too few large invoices can't catch up with
companions already known.  Only what is left is counted, so the result is
exact whatever the size of an invoice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.plans.inputs import purchase_table
from kinora.plans.purchase_reports import PURCHASE_TABLE_SQL
from kinora.session import stored

COMPANIONS = 10
#: Invoices with more products are large.
SMALL_INVOICE = 100


def _ranked(pairs: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("product").orderBy(F.desc("together"), "companion")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _pairs_in(baskets: DataFrame) -> DataFrame:
    """``(product, companion, together)`` over all pairs that share an invoice."""
    others = baskets.select("invoice", F.col("product").alias("companion"))
    counted = baskets.join(others, "invoice").where("product < companion").groupBy("product", "companion").agg(F.count("*").alias("together"))
    ways = F.array(F.struct("product", "companion"), F.struct(F.col("companion").alias("product"), F.col("product").alias("companion")))
    return counted.select(F.explode(ways).alias("pair"), "together").select("pair.*", "together")


def _with_large_invoices(small: DataFrame, large: DataFrame, best: int) -> DataFrame:
    """``small`` pairs and those in ``large`` baskets, without pairs that can't be among the ``best`` of a product."""
    # What a companion must reach: the last of the best so far, if there are enough.
    bars = _ranked(small, best).groupBy("product").agg(F.when(F.count("*") == best, F.min("together")).alias("bar"))
    invoices = F.array_sort(F.collect_set("invoice"))
    classes = large.groupBy("product").agg(F.count("*").alias("n_large"), F.sha2(F.to_json(invoices), 256).alias("class"))
    place = F.row_number().over(Window.partitionBy("class").orderBy("product"))
    products = stored(classes.join(bars, "product", "left").withColumn("place", place), "products-in-large-invoices")
    bar: Column = F.coalesce("bar", F.lit(0))

    own = large.join(products.select("product", "n_large", "bar"), "product")
    # One more than wanted, as the product itself may be among the first of its class.
    first = large.join(products.where(F.col("place") <= best + 1).select("product", F.col("n_large").alias("n_other")), "product")
    only_large = (
        own.where(F.col("n_large") >= bar)
        .join(first.select("invoice", F.col("product").alias("companion"), "n_other"), "invoice")
        .where((F.col("product") != F.col("companion")) & (F.col("n_other") >= bar))
        .groupBy("product", "companion")
        .agg(F.count("*").alias("together"))
        .join(small, ["product", "companion"], "left_anti")
    )

    # Pairs known from small invoices that large ones can lift over the bar.
    others = products.select(F.col("product").alias("companion"), F.col("n_large").alias("n_other"))
    liftable = (
        small.join(products.select("product", "n_large", "bar"), "product")
        .join(others, "companion")
        .where(F.col("together") + F.least("n_large", "n_other") >= bar)
        .select("product", "companion")
    )
    shared = (
        liftable.join(large, "product")
        .join(large.withColumnRenamed("product", "companion"), ["invoice", "companion"])
        .groupBy("product", "companion")
        .agg(F.count("*").alias("more"))
    )
    lifted = small.join(shared, ["product", "companion"], "left").select(
        "product", "companion", (F.col("together") + F.coalesce("more", F.lit(0))).alias("together")
    )
    return lifted.unionByName(only_large)


def products_bought_together(purchases: DataFrame, best: int = COMPANIONS, small_invoice: int = SMALL_INVOICE) -> DataFrame:
    """``(stock_code, rank, companion, together, share)``: each product's ``best`` companions.

    Two products are together once per invoice that has both, cancellations
    (numbers that begin with C) left out.  ``share`` is the part of the
    product's invoices.  Ties go to the first companion in code-point order.
    """
    sold = purchases.where(~F.col("invoice_number").startswith("C"))
    baskets = stored(sold.select(F.col("invoice_number").alias("invoice"), F.col("stock_code").alias("product")).distinct(), "baskets")
    sizes = baskets.groupBy("invoice").agg(F.count("*").alias("size")).where(F.col("size") > small_invoice).drop("size")
    large = stored(baskets.join(sizes, "invoice"), "large-baskets")
    pairs = _pairs_in(baskets.join(sizes, "invoice", "left_anti"))
    if not large.isEmpty():
        pairs = _with_large_invoices(stored(pairs, "pairs-in-small-invoices"), large, best)
    invoices = baskets.groupBy("product").agg(F.count("*").alias("invoices"))
    return _ranked(pairs, best).join(invoices, "product").select(
        F.col("product").alias("stock_code"), "rank", "companion", "together", (F.col("together") / F.col("invoices")).alias("share")
    )


def products_bought_together_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(purchase_table(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = PURCHASE_TABLE_SQL + """
, baskets AS (
  SELECT DISTINCT invoice_number, stock_code FROM purchases WHERE NOT starts_with(invoice_number, 'C')
), pairs AS (
  SELECT a.stock_code, b.stock_code AS companion, COUNT(*) AS together
  FROM baskets a JOIN baskets b ON a.invoice_number = b.invoice_number AND a.stock_code <> b.stock_code
  GROUP BY a.stock_code, b.stock_code
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY together DESC, companion) AS INTEGER) AS rank FROM pairs
)
SELECT stock_code, rank, companion, together,
       together / (SELECT COUNT(*) FROM baskets b WHERE b.stock_code = ranked.stock_code) AS share
FROM ranked WHERE rank <= 10
"""
