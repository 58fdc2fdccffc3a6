"""Column expressions shared by the feature jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# URL shapes: the host needs a slash after it, the category a slash after it.
DOMAIN_PATTERN = r"https?://([^/]+)/"
CATEGORY_PATTERN = r"https?://[^/]+/([^/]+)/"


def whole_days_before(ts: Column, cutoff: dt.datetime) -> Column:
    """Whole days elapsed from ``ts`` to ``cutoff``, rounded down.

    Noon on the day before a midnight cut-off gives 0 and a time on the
    cut-off day gives -1, unlike ``datediff`` on calendar dates.  Null stays null.
    """
    # From text, since a datetime literal would pass through the machine's time zone.
    wall_clock = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", ts, wall_clock)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def calendar_day(ts: Column) -> Column:
    """Wall-clock calendar date of a timestamp without time zone."""
    return F.to_date(ts)


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def url_domain(url: Column) -> Column:
    """Host of the first ``http(s)://host/`` in the URL, or null."""
    return F.nullif(F.regexp_extract(url, DOMAIN_PATTERN, 1), F.lit(""))


def url_category(url: Column) -> Column:
    """First path segment of ``http(s)://host/segment/``, or null."""
    return F.nullif(F.regexp_extract(url, CATEGORY_PATTERN, 1), F.lit(""))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text holds one of the keywords; null text is false."""
    lowered = F.lower(text)
    hit = None
    for word in keywords:
        term = F.coalesce(lowered.contains(F.lit(word.lower())), F.lit(False))
        hit = term if hit is None else (hit | term)
    return hit if hit is not None else F.lit(False)


def topic_flag(title: Column, description: Column, category: Column,
               keywords: Iterable[str], categories: Iterable[str]) -> Column:
    """1 when title or description mentions a keyword or the category matches."""
    keywords = list(keywords)
    in_category = F.coalesce(category.isin(list(categories)), F.lit(False))
    return flag(contains_any(title, keywords) | contains_any(description, keywords) | in_category)
