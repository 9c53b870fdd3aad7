"""Purchase reports against their DuckDB reference SQL over the same feeds."""

import pytest

from kinora.plans import purchase_reports as pr
from tests.conftest import assert_rows_match, duck_connection, tables

CASES = [
    (pr.country_monthly_revenue_report, pr.COUNTRY_MONTHLY_REVENUE_SQL, ["country", "year", "month"], ["revenue"]),
    (pr.cancellation_summary_report, pr.CANCELLATION_SUMMARY_SQL, ["country"], ["cancelled_value"]),
    (pr.invoice_totals_report, pr.INVOICE_TOTALS_SQL, ["invoice_number"], ["total"]),
    (pr.customer_spend_report, pr.CUSTOMER_SPEND_SQL, ["customer_id"], ["spend"]),
    (pr.top_products_by_revenue_report, pr.TOP_PRODUCTS_BY_REVENUE_SQL, ["rank"], ["revenue"]),
    (pr.top_customers_by_spend_report, pr.TOP_CUSTOMERS_BY_SPEND_SQL, ["rank"], ["spend", "share"]),
    (pr.customer_rfm_report, pr.CUSTOMER_RFM_SQL, ["customer_id"], ["monetary"]),
    (pr.monthly_active_customers_report, pr.MONTHLY_ACTIVE_CUSTOMERS_SQL, ["year", "month"], []),
    (pr.customer_cohort_retention_report, pr.CUSTOMER_COHORT_RETENTION_SQL, ["cohort_month", "months_since"], ["share"]),
    (pr.product_price_ranges_report, pr.PRODUCT_PRICE_RANGES_SQL, ["stock_code"], ["min_price", "max_price"]),
    (pr.country_dimension_table, pr.COUNTRY_DIMENSION_SQL, ["id_dim_country"], []),
    (pr.product_dimension_table, pr.PRODUCT_DIMENSION_SQL, ["id_dim_product"], []),
    (pr.customer_dimension_table, pr.CUSTOMER_DIMENSION_SQL, ["id_dim_customer"], []),
    (pr.purchase_field_profile_report, pr.PURCHASE_FIELD_PROFILE_SQL, ["field"], []),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key,floats", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_dir, scale, job, sql, key, floats):
    folder = tables(data_dir, scale)
    actual = [r.asDict() for r in job(spark, folder).collect()]
    con = duck_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, row)) for row in cur.fetchall()]
    assert_rows_match(actual, expected, key, floats)
