"""Feed formats and load statuses as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stillwater.schema import FEED_NAMES, STATUS_DESCRIPTIONS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_name(raw: Column | str) -> Column:
    """Trimmed, upper-cased feed name."""
    return F.upper(F.trim(_col(raw)))


def is_feed_type(raw: Column | str, feeds: tuple[str, ...] = FEED_NAMES) -> Column:
    """True when the trimmed name equals one of ``feeds`` ignoring case."""
    return F.coalesce(feed_name(raw).isin(list(feeds)), F.lit(False))


def status_code(description: Column | str) -> Column:
    """Status code for a stored description, matched trimmed and ignoring case.

    Unknown descriptions give NULL.
    """
    d = F.lower(F.trim(_col(description)))
    expr = None
    for desc, code in STATUS_DESCRIPTIONS:
        cond = d == F.lit(desc.lower())
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def status_description(code: Column | str) -> Column:
    """Stored description for a status code (inverse of :func:`status_code`)."""
    c = _col(code)
    expr = None
    for desc, code_name in STATUS_DESCRIPTIONS:
        cond = c == F.lit(code_name)
        expr = F.when(cond, F.lit(desc)) if expr is None else expr.when(cond, F.lit(desc))
    return expr
