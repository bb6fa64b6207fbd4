"""DuckDB statements stating what the privacy and retention jobs return, for tests."""

from stampwise.plans.reporting_sql import CLOCK

CUSTOMER_COLUMNS = (
    "id, merchant_id, name, phone, email, birthday, referred_by, referral_code, card_serial, stamps, "
    "lifetime_stamps, active, created_at, updated_at, qr_token, qr_expires_at, redeem_nonce, last_redeemed_at, "
    "access_secret, consent_given, consent_date"
)

MASKED_CUSTOMERS_SQL = f"""
SELECT * REPLACE (
  CASE WHEN phone IS NULL OR length(phone) < 4 THEN '****' ELSE repeat('*', length(phone) - 4) || right(phone, 4) END AS phone,
  CASE WHEN email IS NULL OR email = '' THEN NULL WHEN NOT contains(email, '@') THEN '****'
       ELSE '****@' || split_part(email, '@', 2) END AS email)
FROM (SELECT {CUSTOMER_COLUMNS} FROM customers)
"""

RECOVERY_HINTS_SQL = """
SELECT id,
  CASE WHEN email IS NULL THEN NULL ELSE left(email, 2) || '****' ||
       CASE WHEN contains(email, '@') THEN substr(email, strpos(email, '@')) ELSE email END END AS email_hint,
  CASE WHEN phone IS NULL THEN NULL ELSE left(phone, 4) || '****' || right(phone, 2) END AS phone_hint
FROM customers
"""

CASHIER_CUSTOMERS_SQL = """
SELECT c.id, c.name, c.stamps, c.lifetime_stamps, c.created_at, c.card_serial, c.qr_token, c.qr_expires_at,
       c.merchant_id,
       CASE WHEN c.phone IS NULL OR length(c.phone) < 4 THEN '****' ELSE repeat('*', length(c.phone) - 4) || right(c.phone, 4) END AS phone_masked,
       m.name AS merchant_name, m.brand_color AS merchant_color, m.stamp_emoji, m.total_stamps, m.reward_label
FROM customers c JOIN merchants m ON m.id = c.merchant_id
"""

ERASE_CUSTOMERS_SQL = f"""
WITH r AS (SELECT card_serial, max(ts) AS last_ts FROM erasure_requests GROUP BY card_serial),
j AS (SELECT c.*, r.last_ts AS erased_at FROM customers c LEFT JOIN r ON r.card_serial = c.card_serial)
SELECT * EXCLUDE (erased_at) REPLACE (
  CASE WHEN erased_at IS NOT NULL THEN 'Deleted User' ELSE name END AS name,
  CASE WHEN erased_at IS NOT NULL THEN NULL ELSE phone END AS phone,
  CASE WHEN erased_at IS NOT NULL THEN NULL ELSE email END AS email,
  CASE WHEN erased_at IS NOT NULL THEN NULL ELSE birthday END AS birthday,
  CASE WHEN erased_at IS NOT NULL THEN false ELSE active END AS active,
  CASE WHEN erased_at IS NOT NULL THEN erased_at ELSE updated_at END AS updated_at)
FROM (SELECT {CUSTOMER_COLUMNS}, erased_at FROM j)
"""

ANONYMIZE_INACTIVE_SQL = f"""
WITH k AS (SELECT {CLOCK} AS now),
j AS (SELECT c.*, coalesce(NOT c.active AND c.updated_at AT TIME ZONE 'UTC' < k.now - INTERVAL 1 YEAR, false) AS hit,
             timezone('UTC', k.now) AS now_tz
      FROM customers c, k)
SELECT * EXCLUDE (hit, now_tz) REPLACE (
  CASE WHEN hit THEN 'Deleted User' ELSE name END AS name,
  CASE WHEN hit THEN NULL ELSE phone END AS phone,
  CASE WHEN hit THEN NULL ELSE email END AS email,
  CASE WHEN hit THEN now_tz ELSE updated_at END AS updated_at)
FROM (SELECT {CUSTOMER_COLUMNS}, hit, now_tz FROM j)
"""

EXPIRE_SCAN_EVENTS_SQL = f"""
SELECT DISTINCT id, merchant_id, customer_id, cashier_id, action, stamps_delta, created_at FROM scan_events
WHERE created_at AT TIME ZONE 'UTC' >= {CLOCK} - INTERVAL 2 YEAR
"""

_ADDRESS = """coalesce(NULLIF(regexp_replace(split_part(x_forwarded_for, ',', 1),
  '^[\\s\\p{Z}\\x{FEFF}\\x0B]+|[\\s\\p{Z}\\x{FEFF}\\x0B]+$', '', 'g'), ''), NULLIF(cf_connecting_ip, ''), 'unknown')"""

EXPIRE_OPERATIONAL_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts, x_forwarded_for, cf_connecting_ip FROM gateway_requests),
k AS (SELECT {CLOCK} AS now)
SELECT 'request_log' AS row_kind, CAST(seq AS VARCHAR) AS row_key, ts AS "at" FROM r, k
WHERE ts AT TIME ZONE 'UTC' >= k.now - INTERVAL 7 DAY
UNION ALL
SELECT 'rate_limit', a, last_ts FROM (SELECT {_ADDRESS} AS a, max(ts) AS last_ts FROM r GROUP BY a) l, k
WHERE last_ts AT TIME ZONE 'UTC' >= k.now - INTERVAL 1 HOUR
"""
