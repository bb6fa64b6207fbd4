"""DuckDB statements stating what the code lookup returns, for tests."""

LATEST_VALID_CODE_SQL = """
WITH e AS (SELECT DISTINCT * FROM code_events),
m AS (SELECT r.seq, min(c.id) AS customer_id FROM e r JOIN customers c ON c.merchant_id = r.merchant_id
        AND ((r.phone IS NOT NULL AND c.phone = r.phone) OR (r.email IS NOT NULL AND c.email = r.email))
      WHERE r.kind = 'request' GROUP BY r.seq),
codes AS (SELECT e.seq AS code_seq, m.customer_id, e.code, e.ts AS created_at FROM e JOIN m USING (seq)),
v AS (SELECT seq, ts, customer_id, code FROM e WHERE kind = 'verify')
SELECT v.seq, v.customer_id,
       arg_max(codes.code_seq, (codes.created_at, codes.code_seq)) AS code_seq
FROM v LEFT JOIN codes ON codes.customer_id = v.customer_id AND codes.code = v.code
     AND codes.created_at <= v.ts AND v.ts < codes.created_at + INTERVAL 10 MINUTE
GROUP BY v.seq, v.customer_id
"""
