"""Products bought together against SQL over all pairs, at every border between small and large invoices."""

import time

import pytest
from pyspark.sql import functions as F

from kinora.plans import baskets
from kinora.plans.inputs import purchase_table
from tests.conftest import assert_rows_match, duck_connection, tables


@pytest.mark.parametrize(("scale", "small_invoice"), [("odd", 100), ("sf0.01", 100), ("sf0.01", 3), ("sf0.001", 0), ("sf0.001", 8)])
def test_equals_sql_over_all_pairs(spark, data_dir, scale, small_invoice):
    folder = tables(data_dir, scale)
    found = baskets.products_bought_together(purchase_table(spark, folder), small_invoice=small_invoice)
    expected = duck_connection(folder).execute(baskets.PRODUCTS_BOUGHT_TOGETHER_SQL).to_arrow_table().to_pylist()
    assert_rows_match([r.asDict() for r in found.collect()], expected, ["stock_code", "rank"], ["share"])


def test_invoices_with_ten_thousand_products(spark):
    """Made-up orders: two with the same 10,000 products, one with half of them, and small ones."""
    product = F.format_string("p%05d", F.col("id")).alias("stock_code")
    orders = spark.range(10_000).select(F.lit("1").alias("invoice_number"), product)
    orders = orders.unionByName(orders.withColumn("invoice_number", F.lit("2")))
    orders = orders.unionByName(spark.range(0, 10_000, 2).select(F.lit("3").alias("invoice_number"), product))
    small = [("4", "p00001"), ("4", "p09999"), ("5", "p00001"), ("5", "p09999"), ("5", "p00003"), ("C6", "p00001"), ("C6", "p00002")]
    orders = orders.unionByName(spark.createDataFrame(small, orders.schema))
    began = time.monotonic()
    found = {}
    for r in baskets.products_bought_together(orders).collect():
        found.setdefault(r.stock_code, []).append((r.companion, r.together))
    assert time.monotonic() - began < 60
    assert found["p00004"] == [(f"p{i:05d}", 3) for i in (0, 2, 6, 8, 10, 12, 14, 16, 18, 20)]
    assert found["p00001"] == [("p09999", 4), ("p00003", 3), *((f"p{i:05d}", 2) for i in (0, 2, 4, 5, 6, 7, 8, 9))]
    assert len(found) == 10_000 and all(len(v) == 10 for v in found.values())
