"""DuckDB statements of what the monthly reports and referral bonuses return."""

from __future__ import annotations

from stampwise.plans.analytics_sql import CARD_BALANCES_SQL

MONTH = "CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE)"

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT id, merchant_id, {MONTH} AS cohort_month FROM customers WHERE created_at IS NOT NULL),
v AS (SELECT DISTINCT customer_id, {MONTH} AS month FROM scan_events),
months AS (SELECT CAST(unnest(generate_series((SELECT min(cohort_month) FROM c), (SELECT max(month) FROM v), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT c.merchant_id, c.cohort_month, m.month, count(*) AS cards, count(v.customer_id) AS active_cards,
       count(v.customer_id) / count(*) AS retention
FROM c JOIN months m ON m.month > c.cohort_month LEFT JOIN v ON v.customer_id = c.id AND v.month = m.month
GROUP BY ALL
"""

CARD_VALUE_REPORT_SQL = f"""
WITH b AS ({CARD_BALANCES_SQL}),
e AS (SELECT DISTINCT ON (id) *, {MONTH} AS month FROM scan_events),
seen AS (SELECT merchant_id, month FROM e UNION SELECT merchant_id, {MONTH} FROM customers WHERE created_at IS NOT NULL),
grid AS (SELECT merchant_id, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM seen), INTERVAL 1 MONTH)) AS DATE) AS month
         FROM seen GROUP BY merchant_id),
cards AS (SELECT c.id, c.merchant_id, CASE WHEN referred_by IS NULL THEN 0 ELSE 1 END AS opening,
                 least(c.created_at, (SELECT min(b.created_at) FROM b WHERE b.customer_id = c.id)) AS since
          FROM customers c WHERE active),
held AS (SELECT c.merchant_id, m.month, c.id, coalesce(arg_max(b.stamps, (b.created_at, b.id)), any_value(c.opening)) AS stamps
         FROM cards c JOIN (SELECT DISTINCT month FROM grid) m ON c.since AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH
         LEFT JOIN b ON b.customer_id = c.id AND b.created_at AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH
         GROUP BY ALL),
due AS (SELECT merchant_id, month, sum(stamps) AS stamps FROM held GROUP BY ALL),
flow AS (SELECT merchant_id, month, sum(stamps_delta) FILTER (WHERE action = 'add_stamp') AS issued,
                count(*) FILTER (WHERE action = 'redeem_reward') AS redeemed FROM e GROUP BY ALL)
SELECT g.merchant_id, g.month, CAST(coalesce(f.issued, 0) AS BIGINT) AS stamps_issued,
       coalesce(f.redeemed, 0) AS rewards_redeemed, CAST(coalesce(d.stamps, 0) AS BIGINT) AS outstanding_stamps
FROM grid g LEFT JOIN flow f ON f.merchant_id IS NOT DISTINCT FROM g.merchant_id AND f.month = g.month
LEFT JOIN due d ON d.merchant_id IS NOT DISTINCT FROM g.merchant_id AND d.month = g.month
"""

REFERRAL_BONUSES_SQL = """
SELECT f.id AS friend_id, r.id AS referrer_id, f.merchant_id, e.id AS event_id, e.created_at AS earned_at
FROM customers f JOIN customers r ON r.id = f.referred_by AND r.merchant_id = f.merchant_id AND r.id <> f.id
JOIN scan_events e ON e.customer_id = f.id AND e.action = 'add_stamp' AND e.cashier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY e.created_at, e.id) = 1
"""
