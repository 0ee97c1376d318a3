"""Text cleaning for probe addresses and free-text fields.

Every builder takes and returns a Column, so the work stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it, the four ASCII information
# separators (0x1C-0x1F) included.
_WHITE_SPACE = "".join(map(chr, (
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000
)))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def normalize_url(c: Column) -> Column:
    """Canonical form of a probed address.

    In order: strip white space, lowercase, delete every ``https://``, delete
    every ``http://`` (anywhere, query strings included), drop all trailing
    slashes.
    """
    s = F.lower(strip_whitespace(c))
    s = F.replace(s, F.lit("https://"), F.lit(""))
    s = F.replace(s, F.lit("http://"), F.lit(""))
    return F.rtrim(s, F.lit("/"))


def url_host(normalized: Column) -> Column:
    """Host part of a normalized address.

    The address up to its first ``/``, ``?`` or ``#``; minus any user info up
    to the last ``@``; a bracketed (IPv6) host is taken whole up to ``]`` with
    the brackets removed, any other host is cut at the first ``:`` (port).
    """
    authority = reduce(lambda rest, end: F.substring_index(rest, end, 1), "/?#", normalized)
    after_user = F.substring_index(authority, "@", -1)
    bracketed = F.regexp_extract(after_user, r"^\[([^\]]*)", 1)
    return F.when(after_user.startswith("["), bracketed).otherwise(
        F.substring_index(after_user, ":", 1)
    )


def site_labels(host: Column) -> tuple[Column, Column]:
    """(website_name, domain): first and last dot-separated labels of a host.

    Both are ``unknown`` when the host is empty.
    """
    empty = (host.isNull()) | (host == "")
    name = F.when(empty, F.lit("unknown")).otherwise(F.substring_index(host, ".", 1))
    domain = F.when(empty, F.lit("unknown")).otherwise(F.substring_index(host, ".", -1))
    return name, domain


def normalize_fix(c: Column) -> Column:
    """Suggested remedy, stripped of white space and lowercased."""
    return F.lower(strip_whitespace(c))
