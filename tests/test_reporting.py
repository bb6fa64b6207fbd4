import pytest

from stampwise.plans import reporting, reporting_sql
from tests.oracle import assert_same

CASES = [
    ("daily_activity", reporting_sql.DAILY_ACTIVITY_SQL),
    ("active_merchants", reporting_sql.ACTIVE_MERCHANTS_SQL),
    ("period_scans", reporting_sql.PERIOD_SCANS_SQL),
    ("search_customers", reporting_sql.SEARCH_CUSTOMERS_SQL),
    ("card_status", reporting_sql.CARD_STATUS_SQL),
    ("dashboard_kpis", reporting_sql.DASHBOARD_KPIS_SQL),
    ("progress_histogram", reporting_sql.PROGRESS_HISTOGRAM_SQL),
    ("daily_stamp_series", reporting_sql.DAILY_STAMP_SERIES_SQL),
    ("newest_customers", reporting_sql.NEWEST_CUSTOMERS_SQL),
    ("recent_scans", reporting_sql.RECENT_SCANS_SQL),
    ("last_stamp_at", reporting_sql.LAST_STAMP_AT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, sql):
    assert_same(getattr(reporting, name)(spark, sf001), sf001, sql)


def test_daily_activity_on_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same(reporting.daily_activity(spark, root), root, reporting_sql.DAILY_ACTIVITY_SQL)
