"""DuckDB statements stating what the session jobs return, for tests."""

_VALID = """
WITH c AS (SELECT DISTINCT seq, ts, kind, merchant_id, session_token FROM card_commands
           WHERE kind IN ('stamp', 'redeem_token', 'redeem_id')),
v AS (SELECT c.seq, arg_min(s.id, s.id) AS session_id, arg_min(s.cashier_id, s.id) AS cashier_id,
             arg_min(s.merchant_id, s.id) AS session_merchant_id
      FROM c JOIN cashier_sessions s ON s.session_token = c.session_token AND s.active
           AND s.created_at <= c.ts AND c.ts < s.expires_at
      GROUP BY c.seq)
"""

VERIFY_SESSIONS_SQL = _VALID + """
SELECT c.seq, v.session_id IS NOT NULL AS valid, v.session_id, v.cashier_id, v.session_merchant_id
FROM c LEFT JOIN v USING (seq)
"""

AUTHORIZE_CASHIERS_SQL = _VALID + """,
r AS (SELECT c.seq, CASE WHEN c.session_token IS NULL THEN 'no_session'
                         WHEN v.session_id IS NULL THEN 'bad_session'
                         WHEN c.merchant_id IS NOT NULL AND v.session_merchant_id <> c.merchant_id THEN 'session_wrong_shop'
                         WHEN NOT EXISTS (SELECT 1 FROM cashiers k WHERE k.id = v.cashier_id AND k.active) THEN 'cashier_inactive'
                         ELSE 'ok' END AS reason, v.cashier_id
      FROM c LEFT JOIN v USING (seq))
SELECT seq, reason, CASE WHEN reason = 'ok' THEN cashier_id END AS cashier_id FROM r
"""
