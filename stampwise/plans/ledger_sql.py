"""DuckDB statements that return what the stateless ledger jobs return."""

PREVIEW_QR_SCANS_SQL = """
WITH p AS (SELECT DISTINCT seq, ts, merchant_id, qr_token FROM card_commands WHERE kind = 'preview'),
found AS (SELECT p.*, c.id, c.name, c.stamps, c.lifetime_stamps, c.created_at, c.qr_expires_at
          FROM p LEFT JOIN customers c ON c.active AND c.qr_token = p.qr_token AND c.merchant_id = p.merchant_id
          QUALIFY row_number() OVER (PARTITION BY seq ORDER BY c.id) = 1),
judged AS (SELECT *, CASE WHEN qr_token IS NULL THEN 'no_token' WHEN id IS NULL THEN 'bad_token'
                          WHEN qr_expires_at < ts - INTERVAL 60 SECOND THEN 'token_expired' ELSE 'ok' END AS reason FROM found)
SELECT seq, reason, CASE WHEN reason = 'ok' THEN id END AS id, CASE WHEN reason = 'ok' THEN name END AS name,
       CASE WHEN reason = 'ok' THEN stamps END AS stamps, CASE WHEN reason = 'ok' THEN lifetime_stamps END AS lifetime_stamps,
       CASE WHEN reason = 'ok' THEN created_at END AS created_at
FROM judged
"""
