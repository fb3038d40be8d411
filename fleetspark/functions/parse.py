"""Guarded parsers: anchored patterns first, then Spark's ``try_`` parsers.

Spark's lenient parsers accept text the engine must reject ('1d' as a double,
'nan', 'yesterday' or '14:05' as timestamps), so every parse is guarded by an
anchored regular expression that states exactly what is accepted.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal with optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Infinity spelled out, any case, optionally signed.
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
# ISO 8601 date or date-time with optional seconds, fraction and Z / +hh:mm offset.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
               r"(Z|[+-]\d{2}:\d{2})?$")


def iso_timestamp(text: Column) -> Column:
    """UTC timestamp of an ISO 8601 date/date-time (naive means UTC); null otherwise."""
    normalized = F.regexp_replace(text, "Z$", "+00:00")
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(normalized))


def utc_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal; a date without a zone is UTC, whatever zone the machine is in."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))
