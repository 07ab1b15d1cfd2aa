"""Reusable Column expressions with their NULL rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never send rows through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output values that stand in for missing text.
UNASSIGNED_ORGANIZER = "Sin asignar"
ANONYMOUS_MEMBER = "Anonymous Member"
ANONYMOUS = "Anonymous"
UNKNOWN_STATUS = "unknown"
PRIVATE_OR_VIRTUAL_VENUE = "Establecimiento Privado/Virtual"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; a tab survives."""
    return F.trim(_c(c))


def trim_white(c: Column | str) -> Column:
    """Strip leading and trailing white space: spaces, tabs and line breaks."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def normalise_city(c: Column | str) -> Column:
    """City key for matching spellings: white space trimmed, upper-cased.

    An empty result becomes NULL so that callers can skip it with one test.
    """
    t = F.upper(trim_white(c))
    return F.when(F.length(t) > 0, t)


def has_text(c: Column | str) -> Column:
    """True if the space-trimmed text is non-empty; never NULL."""
    return F.coalesce(F.length(trim_spaces(c)) > 0, F.lit(False))


def is_positive(c: Column | str) -> Column:
    """True if the value is above zero; NULL counts as false."""
    return F.coalesce(_c(c) > 0, F.lit(False))


def is_exactly(c: Column | str, value: str) -> Column:
    """Case- and space-sensitive equality that is false for NULL."""
    return _c(c).eqNullSafe(F.lit(value))


def minutes_from_seconds(c: Column | str) -> Column:
    """Seconds to whole minutes, rounding half away from zero (90 s is 2)."""
    return F.round(_c(c).cast("decimal(20,0)") / F.lit(60)).cast("bigint")


def potential_revenue(count: Column | str, fee: Column | str) -> Column:
    """count * fee for a positive fee, else 0. NULL only for a NULL count."""
    fee = _c(fee)
    return F.when(fee > 0, _c(count).cast("decimal(20,0)") * fee).otherwise(F.lit(0))


def exact_percent(n: Column | str, d: Column | str) -> Column:
    """n as a percentage of d, rounded half away from zero to 2 places.

    Computed in decimals so that, for example, 23 of 160 gives 14.38 and not
    the 14.37 a double would produce. 0 when d is NULL or not positive; NULL
    for a NULL n.
    """
    n, d = _c(n), _c(d)
    q = (n.cast("decimal(20,0)") * F.lit(100)) / d.cast("decimal(20,0)")
    return F.when(d > 0, F.round(q, 2)).otherwise(F.lit(0))


def calendar_days(start: Column | str, end: Column) -> Column:
    """Calendar days from the date of ``start`` to ``end``; negative if later."""
    return F.datediff(end, F.to_date(_c(start))).cast("bigint")


def date_literal(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def timestamp_literal(ts: dt.datetime | str) -> Column:
    """A zone-free timestamp constant (``timestamp_ntz``)."""
    if isinstance(ts, dt.datetime):
        ts = ts.isoformat(sep=" ")
    return F.lit(str(ts)).cast("timestamp_ntz")


def or_default(c: Column | str, default: str) -> Column:
    return F.coalesce(_c(c), F.lit(default))


def run_clock(as_of: dt.datetime | None = None) -> tuple[Column, Column]:
    """The run's date and zone-free timestamp, read once and passed as literals.

    Every mart of one run gets the same stamp and the same tenure reference;
    ``as_of`` fixes the clock (tests, backfills), otherwise UTC now is used.
    """
    now = as_of or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    return date_literal(now.date()), timestamp_literal(now)
