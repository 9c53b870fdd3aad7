"""Physical plan properties: Python only where needed, no cartesian joins, pruned scans."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from kinora.operators.fact import customer_totals, fact_table
from kinora.operators.dimensions import date_dimension, dimension
from kinora.operators.logs import read_logs
from kinora.plans import purchase_reports
from kinora.plans.inputs import labelled_reviews, staged_purchases
from kinora.sources import feeds
from tests.conftest import tables


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


PYTHON_NODES = re.compile(r"(ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas)")
BAD_JOINS = re.compile(r"(CartesianProduct|BroadcastNestedLoopJoin)")


def test_log_parsing_runs_python_once(spark, data_dir):
    plan = plan_of(read_logs(feeds.read_review_logs(spark, tables(data_dir, "sf0.01"))))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1, plan


def test_labels_and_cleaning_stay_in_the_jvm(spark, data_dir):
    folder = tables(data_dir, "sf0.01")
    for df in (labelled_reviews(spark, folder), staged_purchases(spark, folder)):
        plan = plan_of(df)
        assert not PYTHON_NODES.search(plan), plan


def test_fact_over_parsed_logs_has_no_python_and_no_cartesian_join(spark, data_dir, tmp_path):
    folder = tables(data_dir, "sf0.01")
    from kinora.operators.logs import parse_logs

    parse_logs(feeds.read_review_logs(spark, folder)).write.parquet(str(tmp_path / "logs"))
    logs = spark.read.parquet(str(tmp_path / "logs"))
    fact = fact_table(
        logs,
        labelled_reviews(spark, folder),
        staged_purchases(spark, folder),
        date_dimension(logs),
        dimension(logs, "device", "id_dim_device"),
        dimension(logs, "location", "id_dim_location"),
        dimension(logs, "os", "id_dim_os"),
    )
    plan = plan_of(fact)
    assert not PYTHON_NODES.search(plan), plan
    assert not BAD_JOINS.search(plan), plan


def test_reports_read_only_the_columns_they_need(spark, data_dir):
    # A plan that another test has cached would hide the scans.
    spark.catalog.clearCache()
    plan = plan_of(purchase_reports.country_monthly_revenue_report(spark, tables(data_dir, "sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas, plan
    for schema in schemas:
        assert "detail" not in schema and "stock_code" not in schema, schema

    # The fact stores these totals first, so this is the plan that scans the purchases.
    totals_plan = plan_of(customer_totals(staged_purchases(spark, tables(data_dir, "sf0.01"))))
    assert "PushedFilters: [IsNotNull(customer_id)]" in totals_plan
    assert "ReadSchema: struct<quantity:int,unit_price:float,customer_id:string>" in totals_plan
