"""The purchase star schema, load by load."""

from concurrent.futures import ThreadPoolExecutor

from kinora.operators.purchases import PURCHASE_TABLE_DDL
from kinora.plans import purchase_star as ps
from kinora.session import new_run_dir
from tests.conftest import assert_rows_match, duck_connection, tables

KEY = ["invoice_day", "customer_id", "stock_code", "country"]


def test_monthly_loads_match_reference_sql(spark, data_dir):
    folder = tables(data_dir, "odd")
    actual = [r.asDict() for r in ps.purchase_star_monthly_run(spark, folder).collect()]
    cur = duck_connection(folder).execute(ps.PURCHASE_STAR_MONTHLY_SQL)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, row)) for row in cur.fetchall()]
    assert_rows_match(actual, expected, KEY, ["amount"])


def lines(spark, *customers):
    rows = [("1", "p", None, 2, None, 1.5, c, None) for c in customers]
    return spark.createDataFrame(rows, PURCHASE_TABLE_DDL)


def keys(star):
    return {r.customer_id: r.id_dim_customer for r in star.read("dim_customer").collect()}


def test_keys_stay_and_loads_count_once(spark):
    star = ps.star_tables(spark, new_run_dir(spark, "star"))
    assert ps.load_star(star, lines(spark, "m", "m", None), "first")
    assert keys(star) == {None: 1, "m": 2}
    assert ps.load_star(star, lines(spark, "m", "z", "a"), "second")
    assert not ps.load_star(star, lines(spark, "m", "z", "a"), "second")
    assert keys(star) == {None: 1, "m": 2, "a": 3, "z": 4}
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda c: ps.load_star(star, lines(spark, "m", c), c), ["x", "y"]))
    assert sorted(keys(star).values()) == [1, 2, 3, 4, 5, 6]
    before = sorted(ps.star_facts(star).collect(), key=str)
    assert {r.customer_id: (r.lines, r.units, r.amount) for r in before}["m"] == (5, 10, 15.0)
    assert ps.compact_star(star) is not None
    assert sorted(ps.star_facts(star).collect(), key=str) == before
    assert star.read(ps.FACT).count() == len(before) == 6
