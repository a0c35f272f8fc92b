"""Column helpers shared by every job: missing-value rules, text flags, dates.

All helpers return native ``Column`` expressions, so they stay inside
whole-stage code generation; none of them calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the export writes for an empty value.
MISSING_MARKERS = ("nan", "nat", "none", "null")
# Texts a flag column uses for "no" (together with the missing markers and the empty string).
FALSE_TEXTS = ("", "0", "false", "no", "n", "f", "none", "nan", "nat", "null")

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL, or one of the missing markers after trimming, any case. Never NULL."""
    c = col(c)
    return c.isNull() | F.coalesce(F.lower(F.trim(c)).isin(*MISSING_MARKERS), F.lit(False))


def is_real(c: str | Column) -> Column:
    """Present and not blank: not missing and not empty after trimming. Never NULL."""
    c = col(c)
    return ~is_missing(c) & (F.trim(c) != F.lit(""))


def real(c: str | Column) -> Column:
    """The value when it is real, else NULL."""
    return F.when(is_real(c), col(c))


def safe(c: str | Column) -> Column:
    """The value unless it is missing (blank text is kept), else NULL."""
    return F.when(~is_missing(c), col(c))


def text_flag(c: str | Column) -> Column:
    """A text flag: true unless NULL or one of the "no" texts after trimming, any case."""
    c = col(c)
    return F.coalesce(~F.lower(F.trim(c)).isin(*FALSE_TEXTS), F.lit(False))


def is_one(c: str | Column) -> Column:
    """A 0/1 flag column equal to 1; NULL counts as not set. Never NULL."""
    return F.coalesce(col(c) == F.lit(1), F.lit(False))


def equals_one(c: str | Column) -> Column:
    """Filter form of ``is_one``: plain equality, which Spark pushes down to the Parquet scan.

    In a WHERE clause a NULL comparison already drops the row, so no coalesce is needed.
    """
    return col(c) == F.lit(1)


def non_empty(c: str | Column) -> Column:
    """Neither NULL nor the empty string (blanks count as text). Never NULL."""
    c = col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def non_blank(c: str | Column) -> Column:
    """Neither NULL nor empty after trimming. Never NULL."""
    c = col(c)
    return F.coalesce(F.trim(c) != F.lit(""), F.lit(False))


def ascii_lower(c: str | Column) -> Column:
    """Fold only A-Z to a-z, leaving every other character as it is."""
    return F.translate(col(c), _UPPER, _LOWER)


def num(c: str | Column) -> Column:
    """A number read from any value: NULL for NULL, NaN or text that is not a number."""
    v = col(c).try_cast("double")
    return F.when(~F.isnan(v), v)


def first_of(*cols: str | Column) -> Column:
    """The first value that is not NULL, not the empty string and not zero (for numbers)."""
    picks = []
    for c in cols:
        v = col(c)
        picks.append(F.when(v.isNotNull() & (v.cast("string") != F.lit("")) & (v.cast("string") != F.lit("0"))
                            & (v.cast("string") != F.lit("0.0")), v))
    return F.coalesce(*picks)


def looks_like_id(c: str | Column, strict: bool = False) -> Column:
    """A value of 15 or 18 characters that reads as a record id. Never NULL.

    By default only the first three characters must be letters or digits (the
    export's own rule, so some 15- or 18-letter words count too); ``strict``
    requires every character to be a letter or digit.
    """
    v = col(c)
    pattern = "^[0-9A-Za-z]+$" if strict else "^[0-9A-Za-z]{3}"
    return F.coalesce(F.length(v).isin(15, 18) & v.rlike(pattern), F.lit(False))


def iso_date(c: str | Column) -> Column:
    """The first 10 characters read as a YYYY-MM-DD calendar date, else NULL."""
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(_ISO_DATE), head.try_cast("date"))


def usable_date(c: str | Column) -> Column:
    """A date text that is not blank nor 'nan', has 10 characters or more and a valid date head."""
    c = col(c)
    ok = non_blank(c) & (F.lower(F.trim(c)) != F.lit("nan")) & (F.length(c) >= 10)
    return F.when(ok, iso_date(c))


def utc_timestamp_text(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS' (or with a blank separator) as a UTC instant, NULL if invalid."""
    norm = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def text_to_timestamp(c: str | Column) -> Column:
    """The first 19 characters as a UTC timestamp when they form one, else the date at 00:00 UTC."""
    c = col(c)
    head19 = F.substring(c, 1, 19)
    head10 = F.substring(c, 1, 10)
    as_ts = F.when(head19.rlike(_ISO_DATETIME), utc_timestamp_text(head19))
    as_day = F.when(head10.rlike(_ISO_DATE), utc_timestamp_text(F.concat(head10, F.lit("T00:00:00"))))
    return F.coalesce(as_ts, as_day)


def years_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` over 365.25, to one decimal (halves away from zero)."""
    return F.round(F.datediff(col(end), col(start)) / F.lit(365.25), 1)


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(c), F.current_timezone()))


def utc_text(c: str | Column, pattern: str) -> Column:
    """An instant rendered as UTC text with a datetime pattern, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col(c), F.current_timezone()), pattern)


def utc_month(c: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(c), "month")


def week_monday(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def utc_day_end(as_of: str) -> Column:
    """First instant after the end of day ``as_of`` in UTC."""
    return utc_timestamp_text(F.lit(f"{as_of}T00:00:00")) + F.expr("INTERVAL 1 DAY")


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def join_non_empty(sep: str, *parts: Column) -> Column:
    """Join the parts that are neither NULL nor '' with ``sep`` ('' when none is left).

    ``concat_ws`` skips NULLs; turning '' into NULL first makes it skip those
    too, without an array and a per-row lambda.
    """
    return F.concat_ws(sep, *[F.when(p != F.lit(""), p) for p in parts])


def cut(c: str | Column, n: int) -> Column:
    """First ``n`` characters of a text."""
    return F.substring(col(c), 1, n)


def strip_breaks(c: str | Column) -> Column:
    """Turn HTML line breaks ('<br>', '<br/>', '<br />', any case) into newlines."""
    return F.regexp_replace(col(c), r"(?i)<br\s*/?>", "\n")


def direction_mark(call_type: str | Column) -> Column:
    """Arrow for a call or message direction: outbound, inbound or unknown."""
    t = F.lower(col(call_type))
    return F.when(t == "outbound", F.lit("→")).when(t == "inbound", F.lit("←")).otherwise(F.lit("·"))


def sum0(c: str | Column) -> Column:
    """Sum that is 0 rather than NULL when nothing is summed."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as bigint."""
    return F.count_if(cond).cast("bigint")

