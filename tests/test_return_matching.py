"""Returns matched to purchases, against a queue of single units."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

from kinora.operators.purchases import PURCHASE_TABLE_DDL, stage_purchases
from kinora.plans.inputs import purchase_table
from kinora.plans.return_matching import purchase_return_matching
from tests.conftest import assert_rows_match, tables


def plain_matching(rows):
    groups = defaultdict(list)
    for customer, product, time, quantity, price in rows:
        if time is not None and quantity:
            groups[customer, product].append((time, quantity < 0, price is not None, price or 0.0, abs(quantity)))
    found = []
    for (customer, product), events in groups.items():
        held, bought, returned, unmatched, refund = deque(), 0, 0, 0, 0.0
        for _, back, _, price, units in sorted(events):
            if not back:
                held.append([price, units])
                bought += units
                continue
            while units and held:
                taken = min(units, held[0][1])
                refund, returned, units = refund + taken * held[0][0], returned + taken, units - taken
                held[0][1] -= taken
                if not held[0][1]:
                    held.popleft()
            unmatched += units
        if returned + unmatched:
            found.append({"customer_id": customer, "stock_code": product, "bought": bought, "returned": returned,
                          "unmatched": unmatched, "refund": refund})
    return found


def check(purchases):
    # The staged price is the exact double of the stored one.
    rows = purchases.select("customer_id", "stock_code", "invoice_date", "quantity", "unit_price")
    prices = {r.unit_price: p.unit_price for r, p in zip(*(df.collect() for df in _priced(rows)), strict=True)}
    expected = plain_matching([(*r[:4], prices[r.unit_price]) for r in rows.collect()])
    actual = [r.asDict() for r in purchase_return_matching(purchases).collect()]
    assert expected
    assert_rows_match(actual, expected, ["customer_id", "stock_code"], ["refund"])


def _priced(rows):
    distinct = rows.select("unit_price").distinct().orderBy("unit_price").selectExpr("'' AS customer_id", "1 AS quantity", "unit_price")
    return distinct, stage_purchases(distinct)


def test_matching_equals_a_queue(spark, data_dir):
    check(purchase_table(spark, tables(data_dir, "odd")))
    check(purchase_table(spark, tables(data_dir, "sf0.01")))
    rng = random.Random(4)
    start = datetime(2021, 3, 1)
    rows = [
        ("i", f"p{rng.randrange(3)}", None, rng.choice([None, 0, 1, 2, 5, -1, -3, -6]),
         rng.choice([None, *(start + timedelta(hours=rng.randrange(200)) for _ in range(20))]),
         rng.choice([None, 0.0, 0.1, 2.5, 9.99]), f"c{rng.randrange(8)}", None)
        for _ in range(1500)
    ]
    check(spark.createDataFrame(rows, PURCHASE_TABLE_DDL).repartition(5))
