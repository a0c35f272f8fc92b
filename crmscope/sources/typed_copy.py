"""Typed copies of an export and per-table load statistics.

Every table is read with its declared schema and written as a copy in which
each date-text column is a real ``date`` (first 10 characters as YYYY-MM-DD,
else NULL). The statistics describe the raw input: rows, distinct rows, rows
without a first key, and date texts that are present but unreadable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.functions.columns import iso_date, is_real
from crmscope.sources.snapshot import DATE_TEXT_COLUMNS, SCHEMAS, read_table


def typed(raw: DataFrame, date_columns: tuple[str, ...]) -> DataFrame:
    """The table with its date-text columns parsed to dates (missing markers and bad texts become NULL)."""
    return raw.select(*[iso_date(c).alias(c) if c in date_columns else F.col(c) for c in raw.columns])


def bad_date_count(date_columns: tuple[str, ...]):
    """Per row: date texts that are not missing (NULL, blank or a missing marker) yet give no date."""
    if not date_columns:
        return F.lit(0).cast("bigint")
    return reduce(
        lambda a, b: a + b,
        [F.when(is_real(c) & iso_date(c).isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
         for c in date_columns],
    )


def load_stats(name: str, raw: DataFrame) -> DataFrame:
    """(table_name, rows, distinct_rows, null_first, bad_dates) of one raw table, as one row.

    Both counts come from one aggregate over the union of the rows and the
    distinct rows, each marked by a flag, so no join or cross product is needed.
    """
    dates = DATE_TEXT_COLUMNS[name]
    first = raw.columns[0]
    per_row = raw.select(
        F.lit(1).cast("bigint").alias("_row"),
        F.lit(0).cast("bigint").alias("_distinct"),
        F.when(F.col(first).isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("_null_first"),
        bad_date_count(dates).alias("_bad"),
    )
    zero = F.lit(0).cast("bigint")
    distinct_rows = raw.distinct().select(zero.alias("_row"), F.lit(1).cast("bigint").alias("_distinct"),
                                          zero.alias("_null_first"), zero.alias("_bad"))
    return per_row.unionByName(distinct_rows).agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_row"), zero).alias("rows"),
        F.coalesce(F.sum("_distinct"), zero).alias("distinct_rows"),
        F.coalesce(F.sum("_null_first"), zero).alias("null_first"),
        F.coalesce(F.sum("_bad"), zero).alias("bad_dates"),
    )


def snapshot_load(spark: SparkSession, base: str, out: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Write a typed copy of every table under ``out`` (a new folder) and return the load statistics."""
    names = tables or tuple(SCHEMAS)
    stats = []
    for name in names:
        raw = read_table(spark, base, name)
        typed(raw, DATE_TEXT_COLUMNS[name]).write.parquet(f"{out.rstrip('/')}/{name}")
        stats.append(load_stats(name, raw))
    return reduce(DataFrame.unionByName, stats)


# ---------------------------------------------------------------- the same results in DuckDB SQL (tables as views), for the tests

_ISO = (
    "(CASE WHEN regexp_matches(substr({c}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END)"
)
_MISSING = "({c} IS NULL OR lower(trim({c})) IN ('nan', 'nat', 'none', 'null'))"


def _bad_sql(columns: tuple[str, ...]) -> str:
    if not columns:
        return "0"
    return " + ".join(
        f"CASE WHEN NOT {_MISSING.format(c=c)} AND trim({c}) <> '' AND {_ISO.format(c=c)} IS NULL THEN 1 ELSE 0 END" for c in columns
    )


SNAPSHOT_LOAD_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  count(*) FILTER (WHERE {SCHEMAS[t].fieldNames()[0]} IS NULL) AS null_first,
  CAST(coalesce(sum({_bad_sql(DATE_TEXT_COLUMNS[t])}), 0) AS BIGINT) AS bad_dates
FROM {t}"""
    for t in SCHEMAS
)
