"""DuckDB statements stating what the tenant-scoped jobs return, for tests.

The principal is the default one: the owner of the merchant with the most
cards (ties: lowest merchant id).
"""

PRINCIPAL = """(SELECT m.owner_id FROM merchants m
  LEFT JOIN (SELECT merchant_id, count(*) AS n FROM customers GROUP BY merchant_id) c ON c.merchant_id = m.id
  WHERE m.owner_id IS NOT NULL ORDER BY coalesce(c.n, 0) DESC, m.id LIMIT 1)"""

TENANT_SCOPE_SQL = f"""
SELECT * FROM customers WHERE merchant_id IN (SELECT id FROM merchants WHERE owner_id = {PRINCIPAL})
"""

VISIBLE_MERCHANTS_SQL = f"""
SELECT * FROM merchants WHERE coalesce(owner_id = {PRINCIPAL}, false) OR coalesce(active, false)
"""

VISIBLE_CASHIERS_SQL = f"""
SELECT id, merchant_id, name, active, created_at FROM cashiers
WHERE merchant_id IN (SELECT id FROM merchants WHERE owner_id = {PRINCIPAL}) OR coalesce(active, false)
"""

AUTHORIZE_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT seq, id, op, principal, merchant_id FROM customer_updates)
SELECT u.seq, u.id, u.op,
       coalesce(u.op = 'insert' OR (u.op = 'update' AND u.principal IS NOT NULL AND m1.owner_id = u.principal
                AND (c.id IS NULL OR m2.owner_id = u.principal)), false) AS allowed
FROM u LEFT JOIN merchants m1 ON m1.id = u.merchant_id LEFT JOIN customers c ON c.id = u.id
LEFT JOIN merchants m2 ON m2.id = c.merchant_id
"""

AUDIT_ACCESS_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM access_log),
own AS (SELECT id, owner_id FROM merchants WHERE owner_id IS NOT NULL),
held AS (SELECT l.seq, l.principal, l.table_name, l.op,
  EXISTS (FROM own WHERE own.id = l.merchant_id AND own.owner_id = l.principal) AS target,
  CASE table_name
    WHEN 'customers' THEN EXISTS (FROM customers c JOIN own ON own.id = c.merchant_id WHERE c.id = l.row_id AND own.owner_id = l.principal)
    WHEN 'scan_events' THEN EXISTS (FROM scan_events s JOIN own ON own.id = s.merchant_id WHERE s.id = l.row_id AND own.owner_id = l.principal)
    WHEN 'merchants' THEN EXISTS (FROM own WHERE own.id = l.row_id AND own.owner_id = l.principal)
    WHEN 'cashiers' THEN EXISTS (FROM cashiers c JOIN own ON own.id = c.merchant_id WHERE c.id = l.row_id AND own.owner_id = l.principal)
    ELSE false END AS shop,
  EXISTS (FROM merchants m WHERE m.id = l.row_id AND m.active) AS active_merchant,
  EXISTS (FROM cashiers c WHERE c.id = l.row_id AND c.active) AS active_cashier,
  EXISTS (FROM admin_users a WHERE a.id = l.row_id AND a.user_id = l.principal) AS own_entry
  FROM l)
SELECT seq, principal, table_name, op, coalesce(CASE table_name
    WHEN 'customers' THEN op = 'insert' OR (op = 'select' AND shop) OR (op = 'update' AND shop AND target)
    WHEN 'scan_events' THEN op = 'select' AND shop
    WHEN 'merchants' THEN (op = 'select' AND (shop OR active_merchant)) OR (op = 'update' AND shop)
    WHEN 'cashiers' THEN (op = 'select' AND (shop OR active_cashier)) OR (op = 'insert' AND target)
                         OR (op = 'update' AND shop AND target) OR (op = 'delete' AND shop)
    WHEN 'rewards' THEN op IN ('select', 'insert', 'update', 'delete') AND target
    WHEN 'admin_users' THEN op = 'select' AND own_entry
    WHEN 'verification_codes' THEN op IN ('select', 'insert') END, false) AS allowed
FROM held
"""
