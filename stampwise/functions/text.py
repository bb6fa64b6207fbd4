"""Column expressions for text: trimming, masking, hints, hashing, encoding.

All of them are built-in Spark expressions (no Python UDF), so they run
inside whole-stage code generation or, for the higher-order functions, in
the JVM's interpreted expression evaluator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a browser's String.trim() sees it: ASCII white space, every
# Unicode separator (which includes no-break spaces) and the byte-order mark.
UNICODE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def blank_to_null(col: Column) -> Column:
    """Trim, then turn an empty result into null."""
    return F.nullif(trim_unicode(col), F.lit(""))


def mask_phone(phone: Column) -> Column:
    """Stars for every character but the last four; ``****`` if null or short."""
    n = F.char_length(phone)
    return F.when(phone.isNull() | (n < 4), F.lit("****")).otherwise(
        F.concat(F.repeat(F.lit("*"), n - 4), F.right(phone, F.lit(4)))
    )


def mask_email(email: Column) -> Column:
    """``****@`` and the text between the first and second ``@``."""
    return (
        F.when(email.isNull() | (email == ""), F.lit(None).cast("string"))
        .when(~email.contains("@"), F.lit("****"))
        .otherwise(F.concat(F.lit("****@"), F.split_part(email, F.lit("@"), F.lit(2))))
    )


def email_hint(email: Column) -> Column:
    """First two characters, ``****``, then the address from its first ``@``."""
    tail = F.when(email.contains("@"), F.regexp_extract(email, r"(?s)^[^@]*(@.*)$", 1)).otherwise(email)
    return F.when(email.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.left(email, F.lit(2)), F.lit("****"), tail)
    )


def phone_hint(phone: Column) -> Column:
    """First four characters, ``****``, last two."""
    return F.when(phone.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.left(phone, F.lit(4)), F.lit("****"), F.right(phone, F.lit(2)))
    )


def client_address(x_forwarded_for: Column, cf_connecting_ip: Column) -> Column:
    """First forwarded-for entry (trimmed), else the CDN header, else ``unknown``."""
    first = trim_unicode(F.substring_index(x_forwarded_for, ",", 1))
    return F.coalesce(F.nullif(first, F.lit("")), F.nullif(cf_connecting_ip, F.lit("")), F.lit("unknown"))


def address_hash(address: Column) -> Column:
    """The gateway's short address hash.

    ``h = 31 * h + c`` over UTF-16 code units in signed 32-bit arithmetic,
    then the absolute value in lower-case base 36. The fold runs modulo 2^32
    in 64-bit integers, so it never overflows; the absolute value of the
    signed result is the shorter way to zero. The address stands outside all
    lambdas and the fold occurs once, since Spark evaluates either anew
    wherever it is named.
    """
    units = F.regexp_extract_all(F.hex(F.encode(address, "UTF-16BE")), F.lit(".{4}"), F.lit(0))
    size = F.lit(4294967296)
    add = lambda h, unit: F.pmod(h * 31 + F.conv(unit, 16, 10).cast("long"), size)
    text = lambda h: F.lower(F.conv(F.least(h, size - h).cast("string"), 10, 36))
    return F.aggregate(units, F.lit(0).cast("long"), add, text)


def uri_component(text: Column) -> Column:
    """Percent-encode like encodeURIComponent.

    ``url_encode`` is form encoding: it writes a space as ``+`` (a literal
    ``+`` becomes ``%2B``, so every ``+`` left is a space) and escapes
    ``! ' ( ) ~``, which URI components keep.
    """
    out = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    for escaped, char in (("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        out = F.replace(out, F.lit(escaped), F.lit(char))
    return out
