"""DuckDB statements stating what the load and merge jobs return, for tests."""

INGEST_SCAN_EVENTS_SQL = """
SELECT DISTINCT id, merchant_id, customer_id, cashier_id, action, stamps_delta, created_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS scan_date
FROM scan_events
WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL AND stamps_delta IS NOT NULL
  AND action IN ('add_stamp', 'redeem_reward')
"""

MERGE_CUSTOMER_UPDATES_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM customer_updates WHERE op IN ('insert', 'update', 'delete')),
last AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, seq DESC) = 1),
j AS (SELECT coalesce(c.id, last.id) AS key_id, c.*, last.op AS _op, last.changed_at AS _at,
             last.merchant_id AS _merchant_id, last.name AS _name, last.phone AS _phone, last.email AS _email,
             last.birthday AS _birthday, last.stamps AS _stamps, last.lifetime_stamps AS _lifetime_stamps,
             last.active AS _active, last.consent_given AS _consent_given
      FROM customers c FULL JOIN last ON last.id = c.id)
SELECT key_id AS id,
  CASE WHEN _op IS NULL THEN merchant_id ELSE _merchant_id END AS merchant_id,
  CASE WHEN _op IS NULL THEN name ELSE _name END AS name,
  CASE WHEN _op IS NULL THEN phone ELSE _phone END AS phone,
  CASE WHEN _op IS NULL THEN email ELSE _email END AS email,
  CASE WHEN _op IS NULL THEN birthday ELSE _birthday END AS birthday,
  referred_by, referral_code, card_serial,
  CASE WHEN _op IS NULL THEN stamps ELSE _stamps END AS stamps,
  CASE WHEN _op IS NULL THEN lifetime_stamps ELSE _lifetime_stamps END AS lifetime_stamps,
  CASE WHEN _op IS NULL THEN active ELSE _active END AS active,
  created_at,
  CASE WHEN _op IS NULL THEN updated_at ELSE _at END AS updated_at,
  qr_token, qr_expires_at, redeem_nonce, last_redeemed_at, access_secret,
  CASE WHEN _op IS NULL THEN consent_given ELSE _consent_given END AS consent_given,
  consent_date
FROM j WHERE _op IS NULL OR _op <> 'delete'
"""
