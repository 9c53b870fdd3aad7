"""Audits, estimates and samples checked against brute force in pandas on the odd tables."""

import math
import re

import pandas as pd
import pytest

from kinora.plans import estimates, review_reports
from tests.conftest import tables
from tests.test_model_and_reports import parsed_frame

GOOD = re.compile(r"(^|[ \t\n\x0b\x0c\r])good([ \t\n\x0b\x0c\r]|$)")


@pytest.fixture(scope="module")
def frames(data_dir):
    folder = tables(data_dir, "odd")
    logs = parsed_frame(folder)
    reviews = pd.read_parquet(f"{folder}/review_rows.parquet")
    reviews["positive_review"] = [1 if isinstance(t, str) and GOOD.search(t.lower()) else 0 for t in reviews.review_str]
    stored = pd.read_parquet(f"{folder}/stored_purchases.parquet")
    return folder, logs, reviews, stored


def ok_logs(logs):
    return logs[logs.status == "ok"]


def test_positive_rate_by_location(spark, frames):
    folder, logs, reviews, _ = frames
    ok = ok_logs(logs).dropna(subset=["id_review"])
    positive_ids = set(reviews[reviews.positive_review == 1].id_review)
    joined = ok[ok.id_review.isin(set(reviews.id_review))][["id_review", "location"]].drop_duplicates()
    want = {}
    for loc, g in joined.groupby("location", dropna=False):
        key = None if (isinstance(loc, float) and math.isnan(loc)) else loc
        n, p = g.id_review.nunique(), g.id_review.isin(positive_ids).sum()
        want[key] = (n, int(p))
    got = {r.location: (r.reviews, r.positive) for r in review_reports.positive_rate_by_location_report(spark, folder).collect()}
    assert got == want


def test_fanout_and_dropout(spark, frames, data_dir):
    folder, logs, reviews, _ = frames
    from kinora.plans.inputs import staged_purchases

    staged = staged_purchases(spark, folder).toPandas()
    lines = staged.groupby("customer_id").size().to_dict()
    ok = ok_logs(logs)
    log_count = ok.dropna(subset=["id_review"]).groupby("id_review").size().to_dict()
    want = {}
    for rid, g in reviews.dropna(subset=["id_review"]).groupby("id_review"):
        purchase_lines = sum(lines.get(c, 0) for c in g.cid if isinstance(c, str))
        n_logs = log_count.get(rid, 0)
        want[rid] = (n_logs, len(g), purchase_lines, n_logs * purchase_lines)
    got = {r.id_review: (r.logs, r.reviews, r.purchase_lines, r.joined_rows) for r in review_reports.review_fanout_report(spark, folder).collect()}
    assert got == want

    complete = ok.dropna(subset=["id_review"]).copy()
    complete["full"] = complete[["log_date", "device", "location", "os"]].notna().all(axis=1)
    any_full = complete.groupby("id_review").full.any().to_dict()
    status = []
    for rid, cid in zip(reviews.id_review, reviews.cid):
        if rid not in any_full:
            status.append("no_log")
        elif not (isinstance(cid, str) and cid in lines):
            status.append("no_purchase")
        elif not any_full[rid]:
            status.append("null_dimension")
        else:
            status.append("counted")
    want_status = pd.Series(status).value_counts().to_dict()
    got_status = {r.status: r.review_rows for r in review_reports.fact_dropout_audit_report(spark, folder).collect()}
    assert got_status == want_status
    assert sum(got_status.values()) == len(reviews)


def test_estimates_within_tolerance(spark, frames):
    folder, logs, reviews, stored = frames
    ok = ok_logs(logs).dropna(subset=["id_review", "log_date"])
    joined = ok.merge(reviews[["id_review", "cid"]], on="id_review")
    exact = joined.dropna(subset=["cid"]).groupby("log_date").cid.nunique().to_dict()
    got = {r.log_date: r.reviewers for r in estimates.approx_daily_reviewers_report(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n), (day, got[day], n)

    from kinora.plans.inputs import purchase_table

    buyers = set(r.customer_id for r in purchase_table(spark, folder).select("customer_id").distinct().collect())
    reviewers = set(reviews.cid.dropna())
    row = estimates.approx_distinct_customers_report(spark, folder).first()
    assert abs(row.buyers - len(buyers)) <= 0.02 * len(buyers)
    assert abs(row.reviewers - len(reviewers)) <= 0.02 * len(reviewers)
    assert abs(row.both_estimate - len(buyers & reviewers)) <= 0.02 * max(len(buyers), len(reviewers))


def test_quantiles_are_observed_amounts_with_close_ranks(spark, frames):
    folder = frames[0]
    from kinora.operators.purchases import line_amount
    from kinora.plans.inputs import purchase_table

    table = purchase_table(spark, folder)
    amounts = table.select("country", line_amount().alias("a")).dropna(subset=["a"]).toPandas()
    for r in estimates.approx_line_amount_quantiles_report(spark, folder).collect():
        values = sorted(amounts[amounts.country == r.country].a) if r.country is not None else sorted(
            amounts[amounts.country.isna()].a
        )
        assert r.lines == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = values.index(v)
            hi = len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(values) + 1


def test_sample_is_subset_and_binomial(spark, frames):
    folder, _, reviews, _ = frames
    sample = review_reports.review_sample_report(spark, folder).collect()
    again = review_reports.review_sample_report(spark, folder).collect()
    assert sorted(map(tuple, sample), key=str) == sorted(map(tuple, again), key=str)
    rows = set(zip(reviews.cid, reviews.id_review, reviews.positive_review))
    assert all((r.cid, r.id_review, r.positive_review) in rows for r in sample)
    for label in (0, 1):
        n = int((reviews.positive_review == label).sum())
        k = sum(1 for r in sample if r.positive_review == label)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1e-9
