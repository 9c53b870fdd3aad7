"""Dense keys: same numbering whatever the partitioning, NULL first, code-point order."""

from pyspark.sql import functions as F

from kinora.operators.dimensions import dense_keys, dimension, merge_dimension


def expected_keys(values):
    distinct = set(values)
    ordered = ([None] if None in distinct else []) + sorted((v for v in distinct if v is not None), key=lambda s: s.encode("utf-8"))
    return [(i + 1, v) for i, v in enumerate(ordered)]


VALUES = ["100234", "12000", "12000", None, "Ohio", "ohio", " Ohio ", "Zürich", "Ärger", "9", "a", "😀", "Ohio"] + ["hot"] * 500


def test_dense_keys_independent_of_partitioning(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    want = expected_keys(VALUES)
    for parts, ranges in [(1, 1), (3, 2), (8, 8), (13, 32)]:
        got = sorted(tuple(r) for r in dense_keys(df.repartition(parts), "v", "id", ranges=ranges).collect())
        assert got == want
        small = sorted(tuple(r) for r in dimension(df.repartition(parts), "v", "id").collect())
        assert small == want


def test_merge_keeps_existing_keys(spark):
    first = spark.createDataFrame([("b",), ("d",), (None,)], "v string")
    existing = dimension(first, "v", "id")
    second = spark.createDataFrame([("a",), ("d",), ("c",), (None,), ("a",)], "v string")
    merged = sorted(tuple(r) for r in merge_dimension(existing, second, "v", "id").collect())
    assert merged == [(1, None), (2, "b"), (3, "d"), (4, "a"), (5, "c")]
    assert merge_dimension(existing, first, "v", "id").count() == 3
    assert existing.select(F.max("id")).first()[0] == 3
