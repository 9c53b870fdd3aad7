"""Versions of the purchase table, merged files, and lines that leave the quarantine."""

import os
from collections import Counter

import numpy as np
import pytest

from kinora.operators.purchases import accepted_purchases
from kinora.plans import purchase_upkeep
from kinora.sources import feeds
from tests.conftest import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def values(df):
    return sorted(r.n for r in df.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_purchase_table_versions(spark, data_dir, scale):
    folder = tables(data_dir, scale)
    raw, held = feeds.read_purchase_rows(spark, folder), feeds.read_stored_purchases(spark, folder)
    found = {r.version: r for r in purchase_upkeep.purchase_table_versions_run(spark, folder).collect()}
    months = sorted({r.source_file[7:13] for r in raw.select("source_file").collect()})
    last = len(months) + 1
    assert sorted(found) == list(range(max(0, last - 3), last + 1))
    lines = accepted_purchases(raw, keep_source=True).collect()
    for version, row in found.items():
        now = [r for r in lines if r.source_file[7:13] in months[:version]] + held.collect()
        products = [r.quantity * float(shortest(r.unit_price)) for r in now if None not in (r.quantity, r.unit_price)]
        assert (row.row_count, row.customers) == (len(now), len({r.customer_id for r in now}))
        assert row.amount == pytest.approx(sum(products))
    assert found[last].data_files == 1


def shortest(price):
    """The shortest decimal that reads as this single-precision price."""
    return next(text for digits in range(1, 10) if single(text := f"{price:.{digits}g}") == price)


def single(text):
    """A decimal text in single precision."""
    return float(np.float32(text))


class Stop(Exception):
    """Ends a replay where the test wants it."""
