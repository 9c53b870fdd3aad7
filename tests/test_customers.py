"""Customer references and typed purchase values from upload text."""

from pyspark.sql import functions as F

from kinora.functions.customers import (
    customer_id_from_ref,
    float_to_double_exact,
    is_decimal_text,
    is_missing_ref,
    parse_invoice_time,
    parse_quantity,
    parse_unit_price,
)

REFS = [
    # (text, missing, numeric, customer id)
    ("17850", False, True, "17850"),
    ("17850.0", False, True, "17850"),
    ("17850.9", False, True, "17850"),
    (" 12873.0 ", False, True, "12873"),
    ("012873", False, True, "12873"),
    ("-0.5", False, True, "0"),
    ("-12.5", False, True, "-12"),
    ("+7", False, True, "7"),
    (".5", False, True, "0"),
    ("0", False, True, "0"),
    ("-0", False, True, "0"),
    ("-007.", False, True, "-7"),
    ("9223372036854775807", False, True, "9223372036854775807"),
    ("-0099999999999999999999.5", False, True, "-99999999999999999999"),
    ("NA", True, False, None),
    (" NaN ", True, False, None),
    ("nan", True, False, None),
    ("N/A", True, False, None),
    ("<NA>", True, False, None),
    ("#N/A", True, False, None),
    ("None", True, False, None),
    ("", True, False, None),
    ("   ", True, False, None),
    (None, True, False, None),
    ("unknown", False, False, None),
    ("17O42.0", False, False, None),
    ("#REF!", False, False, None),
    ("-", False, False, None),
    ("1e5", False, False, None),
]


def test_customer_references(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(REFS)], "i int, ref string")
    got = {
        r.i: (r.missing, r.numeric, r.cid)
        for r in df.select(
            "i",
            is_missing_ref(F.col("ref")).alias("missing"),
            is_decimal_text(F.col("ref")).alias("numeric"),
            customer_id_from_ref(F.col("ref")).alias("cid"),
        ).collect()
    }
    for i, (text, missing, numeric, cid) in enumerate(REFS):
        assert got[i][0] == missing, text
        if not missing:
            assert bool(got[i][1]) == numeric, text
            assert got[i][2] == cid, text


def test_typed_values(spark):
    rows = [
        ("5", "2021-03-02 08:00:00", "2.55"),
        ("-1", "2021-02-30 08:00:00", "1.6"),
        ("3.0", "2021-3-2 08:00:00", "abc"),
        ("99999999999", "2021-03-02T08:00:00", "1e3"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "q string, t string, p string")
    got = df.select(
        parse_quantity(F.col("q")).alias("q"),
        parse_invoice_time(F.col("t")).cast("string").alias("t"),
        parse_unit_price(F.col("p")).alias("p"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (5, "2021-03-02 08:00:00", 2.549999952316284),
        (-1, None, 1.600000023841858),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_prices_widen_as_their_shortest_text(spark):
    cents = spark.range(-7_000_000, 7_000_001, 7).select((F.col("id") / 100).cast("float").alias("price"))
    others = ["0.005", "1.999", "-0.0", "1e-30", "65535.99", "65536.01", "3.4e38", "NaN", "Infinity", "-Infinity", None]
    prices = cents.union(spark.createDataFrame([(o,) for o in others], "price STRING").select(F.col("price").cast("float")))
    by_text = F.col("price").cast("string").cast("double")
    widened = float_to_double_exact(F.col("price"))
    # As text, so that 0 and -0 differ.
    assert prices.where(~widened.cast("string").eqNullSafe(by_text.cast("string"))).isEmpty()


def test_whole_cents_need_no_text(spark):
    """Making a text of every price takes most of the time of sums over purchases."""
    widened = spark.createDataFrame([(2.55,)], "price FLOAT").select(float_to_double_exact(F.col("price")).alias("price"))
    assert "rint" in widened._jdf.queryExecution().analyzed().toString().lower()
    assert widened.first().price == 2.55
