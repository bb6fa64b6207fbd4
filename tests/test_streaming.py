"""Streams equal their batch twins over several out-of-order files and a restart."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from stampwise.plans import gateway, ingest, ledger, reporting, streaming, verification
from stampwise.sources.tables import SCHEMAS


def split_table(src_root: str, table: str, dest: str, parts: int, key: str, swap: bool = True) -> list[str]:
    """Write ``table`` as ``parts`` files under ``dest/<table>.parquet``; with ``swap`` the last two parts change places.

    Only the layout changes: every row is kept as it is.
    """
    t = pq.read_table(f"{src_root}/{table}.parquet").sort_by(key)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if swap:
        chunks[-1], chunks[-2] = chunks[-2], chunks[-1]
    folder = f"{dest}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def rows(df, cols):
    return sorted((tuple(getattr(r, c) for c in cols) for r in df.collect()), key=repr)


@pytest.fixture
def parts_dir(tmp_path):
    return str(tmp_path / "arrivals")


def test_stream_ingest_equals_batch(spark, sf0001, parts_dir, tmp_path):
    split_table(sf0001, "scan_events", parts_dir, 4, "id")
    got = streaming.stream_ingest_scan_events(spark, parts_dir, str(tmp_path / "s"), max_files=1)
    want = ingest.ingest_scan_events(spark, sf0001, str(tmp_path / "b"))
    cols = ["id", "merchant_id", "customer_id", "action", "stamps_delta", "created_at", "scan_date"]
    assert rows(got, cols) == rows(want, cols)


def hold_back(paths, folder):
    """Move files away, and return how to let them arrive."""
    folder.mkdir()
    moved = [(str(folder / os.path.basename(path)), path) for path in paths]
    for held, path in moved:
        os.rename(path, held)
    return lambda: [os.rename(held, path) for held, path in moved]


def test_stream_daily_activity_closes_days_and_equals_batch(spark, sf0001, parts_dir, tmp_path):
    late = hold_back(split_table(sf0001, "scan_events", parts_dir, 3, "created_at", swap=False)[2:], tmp_path / "held")
    out = str(tmp_path / "s")
    cols = ["merchant_id", "scan_date", "action", "event_count", "unique_customers"]
    want = rows(reporting.daily_activity(spark, sf0001), cols)
    closed = rows(streaming.stream_daily_activity(spark, parts_dir, out, max_files=1, finish=False), cols)
    assert closed and set(closed) < set(want)
    late()
    assert rows(streaming.stream_daily_activity(spark, parts_dir, out, max_files=1), cols) == want


def test_stream_rate_limit_equals_batch_after_restart(spark, sf0001, parts_dir, tmp_path):
    late = hold_back(split_table(sf0001, "gateway_requests", parts_dir, 3, "ts", swap=False)[2:], tmp_path / "held")
    out = str(tmp_path / "s")
    first = streaming.stream_rate_limit(spark, parts_dir, out, max_files=1, finish=False).count()
    late()
    got = streaming.stream_rate_limit(spark, parts_dir, out, max_files=1)
    want = gateway.rate_limit(spark, sf0001)
    assert 0 < first < got.count() and rows(got, ["seq", "key", "allowed"]) == rows(want, ["seq", "key", "allowed"])


def test_stream_rate_limit_keeps_a_window_of_hours(spark, tmp_path):
    # Made-up calls of one address, 50 minutes apart; the third falls into the window that the first opened.
    folder = tmp_path / "in" / "gateway_requests.parquet"
    start = datetime(2026, 5, 2, tzinfo=timezone.utc)
    for i in range(5):
        call = (i, start + timedelta(minutes=50 * i), "POST", None, "192.0.2.1", None, None)
        spark.createDataFrame([call], SCHEMAS["gateway_requests"]).coalesce(1).write.mode("append").parquet(str(folder))
    got = streaming.stream_rate_limit(spark, str(tmp_path / "in"), str(tmp_path / "s"), max_calls=2, window_s=3 * 3600, max_files=1)
    assert [r.allowed for r in got.orderBy("seq").collect()] == [True, True, False, False, True]


def test_stream_gateway_equals_batch_in_a_fresh_session(spark, sf0001, parts_dir, tmp_path):
    split_table(sf0001, "gateway_requests", parts_dir, 2, "ts", swap=False)
    fresh = spark.newSession()
    got = streaming.stream_gateway_verdicts(fresh, parts_dir, str(tmp_path / "s"), max_files=1)
    want = gateway.gateway_verdicts(spark, sf0001, str(tmp_path / "b"))
    assert rows(got, ["seq", "ip_hash", "verdict"]) == rows(want, ["seq", "ip_hash", "verdict"])
    cols = ["seq", "created_at", "ip_hash", "endpoint", "merchant_id", "success", "error"]
    assert rows(fresh.read.parquet(str(tmp_path / "s" / "request_log")), cols) == rows(gateway.request_log(spark, sf0001), cols)


def test_stream_codes_equal_batch_in_any_order(spark, sf0001, parts_dir, tmp_path):
    split_table(sf0001, "code_events", parts_dir, 3, "seq")
    got = streaming.stream_verification_codes(spark, parts_dir, str(tmp_path / "s"), max_files=1, static_root=sf0001)
    want = verification.verification_code_ledger(spark, sf0001, str(tmp_path / "b"))
    cols = ["seq", "kind", "reason", "customer_id"]
    assert rows(got, cols) == rows(want, cols)


def test_stream_ledger_equals_batch(spark, sf0001, parts_dir, tmp_path):
    split_table(sf0001, "card_commands", parts_dir, 3, "seq")
    got = streaming.stream_card_ledger(spark, parts_dir, str(tmp_path / "s"), delay_s=10 ** 9, max_files=1,
                                       static_root=sf0001)
    want = ledger.card_ledger(spark, sf0001, str(tmp_path / "b"))
    cols = ["seq", "kind", "reason", "customer_id", "stamps", "lifetime_stamps"]
    assert rows(got, cols) == rows(want, cols)


def test_stream_ledger_goes_on_after_a_finished_run(spark, sf0001, parts_dir, tmp_path):
    last = split_table(sf0001, "card_commands", parts_dir, 2, "seq")[0]
    held = str(tmp_path / "held.parquet")
    os.rename(last, held)
    out = str(tmp_path / "s")
    streaming.stream_card_ledger(spark, parts_dir, out, delay_s=10 ** 9, static_root=sf0001)
    os.rename(held, last)
    got = streaming.stream_card_ledger(spark, parts_dir, out, delay_s=10 ** 9, static_root=sf0001)
    cols = ["seq", "kind", "reason", "customer_id", "stamps", "lifetime_stamps"]
    assert rows(got, cols) == rows(ledger.card_ledger(spark, sf0001, str(tmp_path / "b")), cols)


def test_stream_daily_activity_keeps_null_groups(spark, data_dir, tmp_path):
    got = streaming.stream_daily_activity(spark, f"{data_dir}/odd", str(tmp_path / "s"))
    cols = ["merchant_id", "scan_date", "action", "event_count", "unique_customers"]
    assert rows(got, cols) == rows(reporting.daily_activity(spark, f"{data_dir}/odd"), cols)


def test_late_rows_are_dropped(spark, sf0001, tmp_path):
    # The second file holds a request a day older than everything in the first.
    import pyarrow as pa
    t = pq.read_table(f"{sf0001}/gateway_requests.parquet").sort_by("ts")
    folder = tmp_path / "late" / "gateway_requests.parquet"
    folder.mkdir(parents=True)
    recent, old = t.slice(t.num_rows // 2), t.slice(0, 1)
    pq.write_table(recent, str(folder / "part-0.parquet"))
    pq.write_table(old, str(folder / "part-1.parquet"))
    os.utime(folder / "part-0.parquet", (1_000_000, 1_000_000))
    os.utime(folder / "part-1.parquet", (1_000_001, 1_000_001))
    got = streaming.stream_rate_limit(spark, str(tmp_path / "late"), str(tmp_path / "s"), delay_s=600, max_files=1)
    seqs = {r.seq for r in got.collect()}
    old_seq = old.column("seq")[0].as_py()
    assert old_seq not in seqs and len(seqs) == len(set(pa.compute.unique(recent.column("seq")).to_pylist()))
