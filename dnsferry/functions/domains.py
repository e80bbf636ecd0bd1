"""Normalise DNS query names into domains for delivery and host names for reporting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches leading and trailing spaces and control characters.
_TRIM_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"


def delivered_domain(qname: Column) -> Column:
    """Strip one trailing dot, trim, then take the last non-empty comma-separated token.

    The order matters: a dot followed by a space is preserved, as is a space after a comma.
    """
    without_dot = F.when(
        qname.endswith("."), F.left(qname, F.length(qname) - 1)
    ).otherwise(qname)
    trimmed = F.regexp_replace(without_dot, _TRIM_PATTERN, "")
    last_token = F.substring_index(F.rtrim(trimmed, F.lit(",")), ",", -1)
    return F.when(qname.rlike(r"\A[^\x00-\x20,]*+\z"), without_dot).otherwise(
        last_token
    )


def host_name(qname: Column) -> Column:
    """Lowercase A-Z in the delivered domain and strip surrounding dots and spaces; null if the result is empty.

    DNS is case-insensitive only for ASCII letters, so other characters keep their case. Most names only need
    their trailing dots removed, and take a fast path.
    """
    lowercased = F.translate(
        delivered_domain(qname), string.ascii_uppercase, string.ascii_lowercase
    )
    is_simple = qname.rlike(r"\A[a-z0-9_][a-z0-9_.-]*+\z")
    return F.when(is_simple, F.rtrim(qname, F.lit("."))).otherwise(
        F.nullif(F.btrim(lowercased, F.lit(". ")), F.lit(""))
    )


def base_domain(host: Column) -> Column:
    """Return the last two labels of a host name, or the whole name if it has fewer."""
    return F.substring_index(host, ".", -2)
