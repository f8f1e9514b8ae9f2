"""Repeatable name-based UUIDs for serving-table row keys, as column expressions.

Version 3 here is MD5 over the name's UTF-8 bytes with no namespace prefix
(the serving tables were keyed that way); version 5 is the standard SHA-1
form in a namespace, by default the DNS namespace of RFC 4122.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

DNS_NAMESPACE = uuid.NAMESPACE_DNS


def _format(hex_digits: Column, version: int) -> Column:
    """Lay 32 hex digits out as 8-4-4-4-12 with version and variant bits set."""
    h = F.lower(hex_digits)
    variant_src = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.hex(F.lit(8) + variant_src % 4))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.lit(str(version)), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def uuid3_plain(name: Column) -> Column:
    """Version-3 style UUID of MD5(name) with no namespace."""
    return _format(F.md5(F.encode(name, "UTF-8")), 3)


def uuid5(name: Column, namespace: uuid.UUID = DNS_NAMESPACE) -> Column:
    """Standard version-5 UUID of ``name`` in ``namespace``."""
    data = F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8"))
    return _format(F.substring(F.sha1(data), 1, 32), 5)


def key_text(*cols: Column | str, sep: str = "@") -> Column:
    """Join key columns as decimal text with ``sep``; NULL if any part is NULL."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    joined = F.concat_ws(sep, *[p.cast("string") for p in parts])
    any_null = None
    for p in parts:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    return F.when(~any_null, joined)
