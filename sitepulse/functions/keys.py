"""Hashed keys for dimensions, the probe fact and vector points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.functions.serialize import double_text


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.ffffff' when the microseconds are not zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.coalesce(frac, F.lit("")))


def surrogate_key(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts as text joined by '|', NULL as empty.

    ``concat_ws`` skips NULLs together with their separator, so every part is
    coalesced to the empty string first.
    """
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def check_key(
    id_: Column, url: Column, checked_at: Column, code: Column, ms: Column, message: Column
) -> Column:
    """'id:<id>' for a probe with an id, else the surrogate key of its content."""
    content = surrogate_key(url, timestamp_text(checked_at), code, double_text(ms), message)
    return F.when(id_.isNotNull(), F.concat(F.lit("id:"), id_.cast("string"))).otherwise(content)


def point_id_number(point_id: Column) -> Column:
    """Unsigned 64-bit point id: first 16 hex digits of SHA-1, as decimal(20,0)."""
    return F.conv(F.substring(F.sha1(point_id), 1, 16), 16, 10).cast("decimal(20,0)")
