"""DuckDB statements stating what the report jobs return, for tests.

Each runs over views named after the tables. Jobs whose ``as_of`` defaults
to the snapshot clock use the same clock: the latest scan ``created_at``.
Periods are the default ``month`` in UTC.
"""

CLOCK = "(SELECT max(created_at) AT TIME ZONE 'UTC' FROM scan_events)"
MONTH_START = f"date_trunc('month', {CLOCK})"

DAILY_ACTIVITY_SQL = """
SELECT merchant_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS scan_date, action,
       count(DISTINCT id) AS event_count, count(DISTINCT customer_id) AS unique_customers
FROM scan_events GROUP BY ALL
"""

ACTIVE_MERCHANTS_SQL = "SELECT id, name, slug FROM merchants WHERE active"

PERIOD_SCANS_SQL = f"""
SELECT DISTINCT id, merchant_id, customer_id, cashier_id, action, stamps_delta, created_at
FROM scan_events WHERE created_at AT TIME ZONE 'UTC' >= {MONTH_START}
"""

SEARCH_CUSTOMERS_SQL = """
SELECT id, merchant_id, name FROM customers WHERE contains(lower(name), 'an')
"""

DASHBOARD_KPIS_SQL = f"""
WITH s AS (SELECT DISTINCT id, merchant_id, action FROM scan_events
           WHERE created_at AT TIME ZONE 'UTC' >= {MONTH_START}),
c AS (SELECT merchant_id, count(*) FILTER (WHERE created_at AT TIME ZONE 'UTC' >= {MONTH_START}) AS reg,
             count(referred_by) AS refs FROM customers GROUP BY merchant_id),
sa AS (SELECT merchant_id, count(*) FILTER (WHERE action = 'add_stamp') AS st,
              count(*) FILTER (WHERE action = 'redeem_reward') AS rd FROM s GROUP BY merchant_id),
per AS (
  SELECT m.id AS merchant_id, coalesce(c.reg, 0) AS reg, coalesce(sa.st, 0) AS st,
         coalesce(sa.rd, 0) AS rd, coalesce(c.refs, 0) AS refs
  FROM merchants m LEFT JOIN c ON c.merchant_id = m.id LEFT JOIN sa ON sa.merchant_id = m.id
  UNION ALL
  SELECT NULL, (SELECT count(*) FILTER (WHERE created_at AT TIME ZONE 'UTC' >= {MONTH_START}) FROM customers),
         (SELECT count(*) FILTER (WHERE action = 'add_stamp') FROM s),
         (SELECT count(*) FILTER (WHERE action = 'redeem_reward') FROM s),
         (SELECT count(referred_by) FROM customers)
)
SELECT merchant_id, CAST(reg AS BIGINT) AS cards_registered, CAST(st AS BIGINT) AS stamps_given,
       CAST(rd AS BIGINT) AS rewards_redeemed, CAST(refs AS BIGINT) AS referrals,
       CAST(CASE WHEN reg = 0 THEN 0 ELSE floor(CAST(rd AS DOUBLE) / reg * 100 + 0.5) END AS BIGINT) AS completion_rate
FROM per
"""

PROGRESS_HISTOGRAM_SQL = f"""
WITH c AS (SELECT stamps FROM customers WHERE created_at AT TIME ZONE 'UTC' >= {MONTH_START}),
b AS (SELECT CASE WHEN stamps = 0 THEN 1 WHEN stamps <= 3 OR stamps IS NULL THEN 2
                  WHEN stamps <= 7 THEN 3 ELSE 4 END AS position FROM c),
axis AS (SELECT * FROM (VALUES (1, '0 stamps'), (2, '1-3 stamps'), (3, '4-7 stamps'), (4, 'Reward ready')) t(position, bucket)),
n AS (SELECT count(*) AS total FROM c)
SELECT CAST(a.position AS INTEGER) AS position, a.bucket, CAST(count(b.position) AS BIGINT) AS card_count,
       CAST(floor(CAST(count(b.position) AS DOUBLE) / any_value(n.total) * 100 + 0.5) AS BIGINT) AS percent
FROM axis a CROSS JOIN n LEFT JOIN b ON a.position = b.position
WHERE n.total > 0
GROUP BY a.position, a.bucket
"""

DAILY_STAMP_SERIES_SQL = f"""
WITH axis AS (SELECT CAST(d AS DATE) AS day FROM range(CAST({CLOCK} AS DATE) - INTERVAL 29 DAY,
                                                      CAST({CLOCK} AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
s AS (SELECT DISTINCT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM scan_events
      WHERE action = 'add_stamp' AND created_at AT TIME ZONE 'UTC' >= {MONTH_START})
SELECT axis.day, CAST(count(s.id) AS BIGINT) AS stamp_count FROM axis LEFT JOIN s ON s.day = axis.day
GROUP BY axis.day
"""

NEWEST_CUSTOMERS_SQL = """
WITH r AS (
  SELECT 'all' AS scope, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS rank, * FROM customers
  UNION ALL
  SELECT merchant_id AS scope,
         row_number() OVER (PARTITION BY merchant_id ORDER BY created_at DESC NULLS LAST, id) AS rank, * FROM customers
)
SELECT r.scope, CAST(r.rank AS INTEGER) AS rank, r.id, r.name, r.stamps, r.lifetime_stamps, r.created_at,
       r.referred_by, m.total_stamps
FROM r LEFT JOIN merchants m ON m.id = r.merchant_id WHERE r.rank <= 50
"""

LAST_STAMP_AT_SQL = """
SELECT customer_id, max(created_at) AS last_stamp_at, count(DISTINCT id) AS stamp_count
FROM scan_events WHERE action = 'add_stamp' AND customer_id IS NOT NULL GROUP BY customer_id
"""

CARD_STATUS_SQL = """
WITH c AS (SELECT c.*, coalesce(NULLIF(m.total_stamps, 0), 10) AS target
           FROM customers c LEFT JOIN merchants m ON m.id = c.merchant_id)
SELECT id, name, stamps, lifetime_stamps, CAST(target AS INTEGER) AS target,
       CAST(CASE WHEN stamps IS NULL THEN 0
                 ELSE least(floor(CAST(stamps AS DOUBLE) / target * 100 + 0.5), 100) END AS INTEGER) AS percent,
       CASE WHEN stamps >= target THEN 'Ready' WHEN stamps > 0 THEN 'Active' ELSE 'New' END AS badge,
       upper(array_to_string(list_transform(list_filter(string_split(name, ' '), lambda w: w <> '')[1:2],
                                            lambda w: substr(w, 1, 1)), '')) AS initials,
       strftime(created_at AT TIME ZONE 'UTC', '%b %-d') AS joined
FROM c
"""

RECENT_SCANS_SQL = f"""
WITH s AS (SELECT DISTINCT id, customer_id, action, stamps_delta, created_at FROM scan_events
           WHERE created_at AT TIME ZONE 'UTC' >= {MONTH_START}),
top AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS rank FROM s QUALIFY rank <= 12)
SELECT CAST(rank AS INTEGER) AS rank, top.id, coalesce(nullif(c.name, ''), 'Unknown') AS name,
       CASE WHEN action = 'add_stamp' THEN '+' || coalesce(CAST(stamps_delta AS VARCHAR), 'null') || ' stamp' ELSE '🎁 Reward' END AS label,
       strftime(top.created_at AT TIME ZONE 'UTC', '%b %-d %I:%M %p') AS "when", top.created_at
FROM top LEFT JOIN (SELECT DISTINCT id, name FROM customers) c ON top.customer_id = c.id
"""
