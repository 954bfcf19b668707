"""Strict parsing of text timestamps.

A purchase time is valid only in the exact layout ``yyyy-MM-dd HH:mm:ss``
naming a real calendar date and time.  The layout is checked with a regular
expression and the value with a ``try_cast`` to ``timestamp_ntz`` (null for
Feb 30, hour 24 and the like), so no time zone is involved and bad text never
raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted layout of the purchase time text.
PURCHASE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_purchase_time(c: str | Column) -> Column:
    """Parsed ``timestamp_ntz``, or null for null and for any text not in the layout."""
    text = _col(c)
    return F.when(text.rlike(PURCHASE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_unparseable(c: str | Column) -> Column:
    """True when the text is present but does not parse (empty text included)."""
    text = _col(c)
    return text.isNotNull() & parse_purchase_time(text).isNull()
