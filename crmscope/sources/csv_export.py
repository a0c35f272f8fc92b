"""CSV export of a result: a header line, then one line per row, NULL as an empty field.

Line breaks inside texts are written as \\n and \\r and backslashes doubled, so
that a row never spans lines and Spark can split large files when reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

# Values are written as stored: Spark's CSV writer would trim surrounding blanks by default. Quotes are
# doubled, as spreadsheets expect, so a backslash has no meaning to the CSV format itself.
OPTIONS = {"header": True, "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "escape": '"'}
_BREAKS = (("\n", "\\n"), ("\r", "\\r"))


def _on_one_line(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for broken, written in _BREAKS:
        text = F.replace(text, F.lit(broken), F.lit(written))
    return text


def _as_stored(text: Column) -> Column:
    def with_breaks(part: Column) -> Column:
        for broken, written in _BREAKS:
            part = F.replace(part, F.lit(written), F.lit(broken))
        return part

    # Between doubled backslashes, a backslash can only belong to a line break.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), with_breaks), "\\")


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files into ``folder``, which must not exist; executors write in parallel."""
    _texts(df, _on_one_line).write.options(**OPTIONS).csv(folder)


def read_csv(like: DataFrame, folder: str) -> DataFrame:
    """Rows of a folder that ``write_csv`` made from a result with the columns of ``like``."""
    # On reading, an unquoted empty field is NULL and a quoted "" is the empty string. The CSV reader
    # reports an unquoted empty field as its null marker, so a marker that never occurs as text keeps
    # the two apart.
    stored = like.sparkSession.read.schema(like.schema).options(**{**OPTIONS, "nullValue": "\u0000"}).csv(folder)
    return _texts(stored, _as_stored)


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV into a new ``folder`` and return exactly its rows, read back from there."""
    write_csv(df, folder)
    return read_csv(df, folder)
