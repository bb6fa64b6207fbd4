"""Monthly reports, bonuses, forecast and access audit."""

import pytest

from stampwise.plans import cohorts, cohorts_sql, tenancy, tenancy_sql
from tests.oracle import assert_same

CASES = [
    (cohorts.cohort_retention, cohorts_sql.COHORT_RETENTION_SQL),
    (cohorts.card_value_report, cohorts_sql.CARD_VALUE_REPORT_SQL),
    (cohorts.referral_bonuses, cohorts_sql.REFERRAL_BONUSES_SQL),
    (tenancy.audit_access, tenancy_sql.AUDIT_ACCESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb(spark, data_dir, folder, job, sql):
    assert_same(job(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_bonuses_are_credited_once(spark, sf0001, tmp_path):
    out = str(tmp_path)
    n = cohorts.referral_bonuses(spark, sf0001, out).count()
    stamps = lambda path: spark.read.parquet(path).selectExpr("sum(lifetime_stamps)").first()[0]
    assert n and stamps(f"{out}/customers/*") == stamps(f"{sf0001}/customers.parquet") + n
    assert cohorts.referral_bonuses(spark, sf0001, out).count() == n
    assert len(list((tmp_path / "customers").iterdir())) == 1
    assert spark.read.parquet(f"{out}/bonuses").count() == n


def test_forecast_ranks_better_than_past_scans(spark, sf001):
    from datetime import timedelta
    from stampwise.plans.common import snapshot_clock
    from stampwise.sources.tables import scan_table
    rows = cohorts.visit_forecast(spark, sf001).toPandas()
    latest = snapshot_clock(spark, sf001)
    since = latest - timedelta(days=30)
    later = scan_table(spark, sf001, "scan_events").filter("customer_id is not null").where(
        f"unix_micros(created_at) > {int(since.timestamp()) * 1_000_000 + since.microsecond}")
    came = rows.customer_id.isin([r[0] for r in later.select("customer_id").distinct().collect()])

    def ranking(values):
        ranks = values.rank()
        return (ranks[came].sum() - came.sum() * (came.sum() + 1) / 2) / (came.sum() * (~came).sum())

    assert rows.score.between(0, 1).all()
    assert ranking(rows.score) > ranking(rows.past_scans)
    assert abs(rows.score.mean() - came.mean()) < 0.1
