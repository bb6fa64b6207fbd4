import pytest

from stampwise.plans import sessions, sessions_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["verify_sessions", "authorize_cashiers"])
def test_session_checks_match_duckdb(spark, data_dir, root_name, name):
    root = f"{data_dir}/{root_name}"
    assert_same(getattr(sessions, name)(spark, root), root, getattr(sessions_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_open_sessions_match_replay(spark, data_dir, root_name, tmp_path):
    from tests import models
    root = f"{data_dir}/{root_name}"
    want = models.open_sessions(root)
    got_rows = sessions.open_cashier_sessions(spark, root, str(tmp_path / "s")).collect()
    created = {}
    for seq, w in want.items():
        if isinstance(w[2], tuple):
            created[w[2]] = None
    got = {}
    for r in got_rows:
        exp = models.micros(r.expires_at.replace(tzinfo=__import__("datetime").timezone.utc)) if r.expires_at else None
        got[r.seq] = (r.reason, r.merchant_id, r.cashier_id, r.session_token, exp)
    # Created cashier ids are open: map each created id to the one the model made at the same login.
    for seq, w in want.items():
        if isinstance(w[2], tuple):
            created[w[2]] = got[w[2][1]][2]
    want = {s: (w[0], w[1], created.get(w[2], w[2]) if isinstance(w[2], tuple) else w[2], w[3], w[4])
            for s, w in want.items()}
    assert got == want
