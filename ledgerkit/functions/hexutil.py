"""Hex identifiers: normal form and display form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "…"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_hex(c) -> Column:
    """Lowercase ASCII letters only (hex digits and the '0x' prefix).

    Only texts with capitals are translated, since ``translate`` takes many times longer than finding out.
    """
    v = _col(c)
    return F.when(v.rlike("[A-Z]"), F.translate(v, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(v)


def short_hex(c) -> Column:
    """'0x' + at least 16 hex digits and longer than 18 characters becomes
    the first ten characters, an ellipsis and the last eight."""
    v = _col(c)
    shorten = v.rlike(r"\A0x[0-9a-fA-F]{16,}\z") & (F.length(v) > 18)
    return F.when(shorten, F.concat(v.substr(1, 10), F.lit(ELLIPSIS), F.substring(v, -8, 8))) \
        .otherwise(v)
