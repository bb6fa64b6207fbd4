"""What merging duplicate cards returns, as a DuckDB statement."""

_TRIM = r"regexp_replace({0}, '^[\s\p{{Z}}\x{{FEFF}}\x0B]+|[\s\p{{Z}}\x{{FEFF}}\x0B]+$', '', 'g')"

MERGE_DUPLICATE_CARDS_SQL = f"""
WITH RECURSIVE contacts AS (
  SELECT id, merchant_id, 'phone' AS kind, {_TRIM.format('phone')} AS value FROM customers
  UNION ALL
  SELECT id, merchant_id, 'email' AS kind, {_TRIM.format('email')} AS value FROM customers
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b
  FROM contacts a JOIN contacts b USING (merchant_id, kind, value) WHERE value <> '' AND a.id <> b.id
), reached AS (
  SELECT id, id AS other FROM customers
  UNION
  SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT r.id, any_value(own.merchant_id) AS merchant_id, first(c.id ORDER BY c.created_at NULLS LAST, c.id) AS survivor_id,
       CAST(count(*) AS BIGINT) AS group_size, CAST(sum(coalesce(c.stamps, 0)) AS BIGINT) AS stamps,
       CAST(sum(coalesce(c.lifetime_stamps, 0)) AS BIGINT) AS lifetime_stamps
FROM reached r JOIN customers c ON c.id = r.other JOIN customers own ON own.id = r.id GROUP BY r.id
"""
