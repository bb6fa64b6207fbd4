import pytest

from stampwise.plans import reporting


def rows(df, order, fields):
    return [tuple(r[f] for f in fields) for r in sorted(df.collect(), key=lambda r: r[order])]


@pytest.mark.parametrize("root_name,period,tz", [("sf0.001", "month", "UTC"), ("odd", "all", "America/New_York")])
def test_every_choice_equals_the_single_reports(spark, data_dir, root_name, period, tz):
    root = f"{data_dir}/{root_name}"
    boards = {r.merchant_id: r for r in reporting.shop_dashboards(spark, root, period, tz=tz).collect()}
    active = {r.id for r in reporting.active_merchants(spark, root).collect()}
    assert set(boards) == active | {None}
    kpis = {r.merchant_id: tuple(r) for r in reporting.dashboard_kpis(spark, root, period, tz=tz).collect()}
    assert all(tuple(b)[:6] == kpis[m] for m, b in boards.items())
    assert len({len(b.stamp_series) for b in boards.values()}) == 1

    busiest = max(active, key=lambda m: boards[m].stamps_given)
    newest = reporting.newest_customers(spark, root).collect()
    for shop in (None, busiest):
        board = boards[shop]
        single = reporting.progress_histogram(spark, root, period, tz=tz, merchant_id=shop)
        assert [tuple(x) for x in board.progress] == rows(single, "position", ["position", "bucket", "card_count", "percent"])
        single = reporting.daily_stamp_series(spark, root, period, tz=tz, merchant_id=shop)
        assert [tuple(x) for x in board.stamp_series] == rows(single, "day", ["day", "stamp_count"])
        single = reporting.recent_scans(spark, root, period, tz=tz, merchant_id=shop)
        assert [tuple(x) for x in board.recent_scans] == rows(single, "rank", ["rank", "id", "name", "label", "created_at"])
        want = sorted((r for r in newest if r.scope == (shop or "all")), key=lambda r: r["rank"])
        fields = ["rank", "id", "name", "stamps", "total_stamps", "created_at"]
        assert [tuple(x) for x in board.newest_customers] == [tuple(r[f] for f in fields) for r in want]
