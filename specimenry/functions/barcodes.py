"""Barcode text to clean barcode values.

Image databases hold barcodes as list text (``['000123', '000124']``, ``[]``,
a bare value, stray blanks or quotes). Catalogue and export numbers are
zero-padded in varying ways. Both sides compare as digits without leading
zeros, so every join key goes through these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimenry.functions.text import col_, strip_zeros

# Blanks and quote characters trimmed from both ends of each list part.
_EDGE = r"""^[ '"]+|[ '"]+$"""


def barcode_array(c: Column | str) -> Column:
    """List text to an array of clean barcodes, in list order.

    Brackets are deleted, the text is split on commas, each part is trimmed
    of spaces and quotes and loses its leading zeros, and empty parts are
    dropped. Null text gives null; ``[]`` or empty text gives an empty array.
    """
    parts = F.split(F.regexp_replace(col_(c), r"[\[\]]", ""), ",")
    cleaned = F.transform(
        parts, lambda p: F.regexp_replace(F.regexp_replace(p, _EDGE, ""), r"^0+", ""))
    return F.filter(cleaned, lambda p: p != "")


def export_barcode(c: Column | str) -> Column:
    """An export's catalogue number as a barcode key: trimmed, zeros stripped, null if empty."""
    return strip_zeros(c)


def first_barcode(c: Column | str) -> Column:
    """The first clean barcode of list text, or null."""
    return F.get(barcode_array(c), 0)
