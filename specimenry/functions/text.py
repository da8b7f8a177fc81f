"""Generic text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a spreadsheet refuses in a sheet name, and its length limit.
SHEET_NAME_FORBIDDEN = r"[\\/*?:\[\]]"
SHEET_NAME_MAX = 31


def col_(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c: Column | str) -> Column:
    """Null for null or empty text; other text unchanged."""
    c = col_(c)
    return F.when(c != "", c)


def null_if_blank(c: Column | str) -> Column:
    """Null for null text or text of spaces only; other text unchanged."""
    c = col_(c)
    return F.when(F.trim(c) != "", c)


def strip_zeros(c: Column | str) -> Column:
    """Trim spaces and remove leading zeros; null when nothing is left."""
    s = F.regexp_replace(F.trim(col_(c)), r"^0+", "")
    return F.when(s != "", s)


def is_blank_marker(c: Column | str) -> Column:
    """True for null, empty, ``NA`` or ``NAN`` (any case, trimmed): a missing barcode."""
    t = F.upper(F.trim(col_(c)))
    return c_isnull(c) | t.isin("", "NA", "NAN")


def c_isnull(c: Column | str) -> Column:
    """True where the value is null."""
    return col_(c).isNull()


def sheet_label(c: Column | str) -> Column:
    """A label usable as a spreadsheet sheet name: forbidden characters become ``_``, cut to 31."""
    return F.substring(F.regexp_replace(col_(c), SHEET_NAME_FORBIDDEN, "_"), 1, SHEET_NAME_MAX)


def name_part(c: Column | str, index: int) -> Column:
    """The ``index``-th ``_``-separated part of a file name, null past the end."""
    return F.get(F.split(col_(c), "_"), index)


def collection_of_file(c: Column | str) -> Column:
    """Collection of an export file from its second name part: herb or ento."""
    part = name_part(c, 1)
    return (F.when(part == "herb", F.lit("herbarium"))
            .when(part == "ento", F.lit("entomology")))
