"""DuckDB statements stating what the exact analytics jobs return, for tests."""

from stampwise.plans.reporting_sql import CLOCK

DISTINCT_SCANS = "(SELECT DISTINCT * FROM scan_events)"

MERCHANT_DAILY_KPIS_SQL = f"""
WITH c AS (SELECT merchant_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
           FROM customers WHERE created_at IS NOT NULL GROUP BY ALL),
s AS (SELECT merchant_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) FILTER (WHERE action = 'add_stamp') AS st, count(*) FILTER (WHERE action = 'redeem_reward') AS rd
      FROM {DISTINCT_SCANS} GROUP BY ALL),
u AS (SELECT merchant_id, day, n, 0 AS st, 0 AS rd FROM c UNION ALL SELECT merchant_id, day, 0, st, rd FROM s)
SELECT merchant_id, day, CAST(sum(n) AS BIGINT) AS cards_registered, CAST(sum(st) AS BIGINT) AS stamps_given,
       CAST(sum(rd) AS BIGINT) AS rewards_redeemed
FROM u GROUP BY ALL
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT merchant_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  count(DISTINCT customer_id) AS n FROM scan_events GROUP BY ALL),
c AS (SELECT merchant_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n
      FROM customers WHERE created_at IS NOT NULL GROUP BY ALL),
u AS (SELECT merchant_id, month, n AS a, 0 AS c FROM a UNION ALL SELECT merchant_id, month, 0, n FROM c)
SELECT merchant_id, month, CAST(sum(a) AS BIGINT) AS active_customers, CAST(sum(c) AS BIGINT) AS new_cards
FROM u GROUP BY ALL
"""

_SUMMARY = """
count(*) FILTER (WHERE action = 'add_stamp') AS stamps,
coalesce(sum(coalesce(stamps_delta, 0)) FILTER (WHERE action = 'add_stamp'), 0) AS points,
count(*) FILTER (WHERE action = 'redeem_reward') AS redemptions,
min(created_at) AS first_at, max(created_at) AS last_at
"""

CASHIER_ACTIVITY_SQL = f"""
WITH a AS (SELECT cashier_id, {_SUMMARY}, count(DISTINCT customer_id) AS customers
           FROM {DISTINCT_SCANS} WHERE cashier_id IS NOT NULL GROUP BY cashier_id)
SELECT a.cashier_id, c.id IS NOT NULL AS known, c.merchant_id, c.name, CAST(stamps AS BIGINT) AS stamps,
       CAST(points AS BIGINT) AS points, CAST(redemptions AS BIGINT) AS redemptions,
       CAST(customers AS BIGINT) AS customers, first_at, last_at
FROM a LEFT JOIN cashiers c ON c.id = a.cashier_id
"""

CUSTOMER_VISIT_SUMMARY_SQL = f"""
SELECT customer_id, min(created_at) AS first_at, max(created_at) AS last_at,
       CAST(count(*) FILTER (WHERE action = 'add_stamp') AS BIGINT) AS stamp_events,
       CAST(coalesce(sum(coalesce(stamps_delta, 0)) FILTER (WHERE action = 'add_stamp'), 0) AS BIGINT) AS points,
       CAST(count(*) FILTER (WHERE action = 'redeem_reward') AS BIGINT) AS redemptions,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants
FROM {DISTINCT_SCANS} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REFERRER_STATS_SQL = """
WITH r AS (SELECT * FROM customers WHERE referred_by IS NOT NULL),
st AS (SELECT DISTINCT customer_id FROM scan_events WHERE action = 'add_stamp' AND customer_id IS NOT NULL)
SELECT r.referred_by AS referrer_id, bool_or(p.id IS NOT NULL) AS known, CAST(count(*) AS BIGINT) AS referred,
       CAST(count(*) FILTER (WHERE r.active) AS BIGINT) AS referred_active,
       CAST(count(st.customer_id) AS BIGINT) AS referred_stamped,
       CAST(count(*) FILTER (WHERE p.id IS NOT NULL AND r.merchant_id IS DISTINCT FROM p.merchant_id) AS BIGINT) AS other_shop
FROM r LEFT JOIN st ON st.customer_id = r.id LEFT JOIN customers p ON p.id = r.referred_by
GROUP BY r.referred_by
"""

_TRIM = "regexp_replace({0}, '^[\\s\\p{{Z}}\\x{{FEFF}}\\x0B]+|[\\s\\p{{Z}}\\x{{FEFF}}\\x0B]+$', '', 'g')"

DUPLICATE_CONTACTS_SQL = f"""
WITH v AS (
  SELECT id, merchant_id, 'phone' AS kind, {_TRIM.format('phone')} AS value FROM customers
  UNION ALL
  SELECT id, merchant_id, 'email' AS kind, {_TRIM.format('email')} AS value FROM customers
)
SELECT merchant_id, kind, value, CAST(count(*) AS BIGINT) AS card_count, list(id ORDER BY id) AS card_ids
FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY ALL HAVING count(*) >= 2
"""

SCAN_INTEGRITY_REPORT_SQL = f"""
WITH e AS (SELECT s.id, s.merchant_id, s.customer_id, s.cashier_id, s.created_at,
                  c.id AS cid, c.merchant_id AS cm, m.id AS mid, k.id AS kid, k.merchant_id AS km
           FROM {DISTINCT_SCANS} s LEFT JOIN customers c ON c.id = s.customer_id
           LEFT JOIN merchants m ON m.id = s.merchant_id LEFT JOIN cashiers k ON k.id = s.cashier_id)
SELECT id, 'unknown_customer' AS problem, merchant_id, customer_id, created_at FROM e WHERE cid IS NULL
UNION ALL SELECT id, 'customer_other_shop', merchant_id, customer_id, created_at FROM e
  WHERE cid IS NOT NULL AND (cm IS NULL OR merchant_id IS NULL OR cm <> merchant_id)
UNION ALL SELECT id, 'unknown_merchant', merchant_id, customer_id, created_at FROM e WHERE mid IS NULL
UNION ALL SELECT id, 'unknown_cashier', merchant_id, customer_id, created_at FROM e
  WHERE cashier_id IS NOT NULL AND kid IS NULL
UNION ALL SELECT id, 'cashier_other_shop', merchant_id, customer_id, created_at FROM e
  WHERE kid IS NOT NULL AND km IS DISTINCT FROM merchant_id
"""

CARD_BALANCES_SQL = f"""
WITH e AS (SELECT s.*, CASE WHEN c.referred_by IS NOT NULL THEN 1 ELSE 0 END AS open,
                  coalesce(NULLIF(m.total_stamps, 0), 10) AS target,
                  CASE WHEN action = 'add_stamp' THEN coalesce(stamps_delta, 0) ELSE 0 END AS d
           FROM {DISTINCT_SCANS} s LEFT JOIN customers c ON c.id = s.customer_id
           LEFT JOIN merchants m ON m.id = CASE WHEN c.id IS NULL THEN s.merchant_id ELSE c.merchant_id END
           WHERE s.customer_id IS NOT NULL),
w AS (SELECT *, sum(CASE WHEN action = 'redeem_reward' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS cyc FROM e),
b AS (SELECT *, CASE WHEN cyc = 0 THEN open ELSE 0 END
                + sum(d) OVER (PARTITION BY customer_id, cyc ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS st,
             open + sum(d) OVER (PARTITION BY customer_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS lt
      FROM w)
SELECT id, customer_id, created_at, CAST(st AS INTEGER) AS stamps, CAST(lt AS INTEGER) AS lifetime_stamps,
       st >= target AS reward_ready FROM b
"""

RECONCILE_BALANCES_SQL = f"""
WITH e AS (SELECT s.*, CASE WHEN action = 'add_stamp' THEN coalesce(stamps_delta, 0) ELSE 0 END AS d
           FROM {DISTINCT_SCANS} s WHERE customer_id IS NOT NULL),
last AS (SELECT customer_id, max((created_at, id)) FILTER (WHERE action = 'redeem_reward') AS lr,
                sum(d) AS total FROM e GROUP BY customer_id),
since AS (SELECT e.customer_id, sum(CASE WHEN last.lr IS NULL OR (e.created_at, e.id) > last.lr THEN d ELSE 0 END) AS s
          FROM e JOIN last USING (customer_id) GROUP BY e.customer_id),
r AS (SELECT c.id, c.stamps, c.lifetime_stamps, CASE WHEN c.referred_by IS NOT NULL THEN 1 ELSE 0 END AS open,
             last.lr IS NOT NULL AS redeemed, coalesce(since.s, 0) AS s, coalesce(last.total, 0) AS total
      FROM customers c LEFT JOIN last ON last.customer_id = c.id LEFT JOIN since ON since.customer_id = c.id)
SELECT id, stamps, lifetime_stamps,
       CAST(CASE WHEN redeemed THEN s ELSE open + s END AS INTEGER) AS computed_stamps,
       CAST(open + total AS INTEGER) AS computed_lifetime,
       coalesce(stamps = CAST(CASE WHEN redeemed THEN s ELSE open + s END AS INTEGER)
                AND lifetime_stamps = CAST(open + total AS INTEGER), false) AS matches
FROM r
"""

LAPSED_CUSTOMERS_SQL = f"""
WITH clock AS (SELECT {CLOCK} AS now),
last AS (SELECT customer_id, max(created_at AT TIME ZONE 'UTC') AS ls FROM scan_events, clock
         WHERE customer_id IS NOT NULL AND created_at AT TIME ZONE 'UTC' <= clock.now GROUP BY customer_id)
SELECT c.id, c.merchant_id, c.name, timezone('UTC', last.ls) AS last_scan_at
FROM customers c LEFT JOIN last ON last.customer_id = c.id, clock
WHERE c.active AND CASE WHEN last.ls IS NOT NULL THEN last.ls < clock.now - INTERVAL 2160 HOUR
                        ELSE c.created_at AT TIME ZONE 'UTC' < clock.now - INTERVAL 2160 HOUR END
"""
