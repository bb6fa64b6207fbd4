"""DuckDB statements stating what the stateless gateway jobs return, for tests."""

ADDRESS = """coalesce(NULLIF(regexp_replace(split_part(x_forwarded_for, ',', 1),
  '^[\\s\\p{Z}\\x{FEFF}\\x0B]+|[\\s\\p{Z}\\x{FEFF}\\x0B]+$', '', 'g'), ''), NULLIF(cf_connecting_ip, ''), 'unknown')"""

# h = 31 h + c over UTF-16 code units, signed 32-bit, absolute value in base 36.
_UNSIGNED = f"""list_reduce(list_transform(string_split({ADDRESS}, ''), lambda c: CAST(unicode(c) AS BIGINT)),
  lambda h, c: (h * 31 + c) % 4294967296, CAST(0 AS BIGINT))"""
_ABS = f"abs(CASE WHEN {_UNSIGNED} >= 2147483648 THEN {_UNSIGNED} - 4294967296 ELSE {_UNSIGNED} END)"

IP_HASH = f"""(WITH RECURSIVE b(n, s) AS (SELECT {_ABS}, ''
    UNION ALL SELECT n // 36, substr('0123456789abcdefghijklmnopqrstuvwxyz', CAST(n % 36 AS INTEGER) + 1, 1) || s
    FROM b WHERE n > 0 OR s = '')
  SELECT s FROM b WHERE n = 0 AND s <> '')"""

PSEUDONYMIZE_REQUESTS_SQL = f"""
SELECT seq, {IP_HASH} AS ip_hash FROM (SELECT DISTINCT seq, x_forwarded_for, cf_connecting_ip FROM gateway_requests)
"""

_PREFIXES = ["https://stampcard.example.net", "http://localhost", "http://127.0.0.1"]
_STARTS = " OR ".join(f"starts_with(origin, '{p}')" for p in _PREFIXES)
_EXACT = " OR ".join(
    f"origin = '{p}' OR starts_with(origin, '{p}/') OR starts_with(origin, '{p}:')" for p in _PREFIXES
)

SCREEN_ORIGINS_SQL = f"""
SELECT seq, origin IS NULL OR origin = '' OR coalesce({_STARTS}, false) AS allowed_origin,
       coalesce({_EXACT}, false) AS exact_origin
FROM (SELECT DISTINCT seq, origin FROM gateway_requests)
"""

HEAVY_HITTER_ADDRESSES_SQL = f"""
SELECT {IP_HASH} AS key, CAST(count(*) AS BIGINT) AS est_count
FROM (SELECT DISTINCT seq, x_forwarded_for, cf_connecting_ip FROM gateway_requests)
GROUP BY key ORDER BY est_count DESC, key LIMIT 20
"""
