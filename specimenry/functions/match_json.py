"""Fields of the JSON-like name-match text, and repair of its characters.

The name-match text of a label revision is close to JSON but need not be
valid: it may use ``;`` between fields, be cut short, or carry escapes. Values
are therefore taken by pattern, not by a JSON parser (which would turn a
whole broken document into nulls).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimenry.functions.text import col_

# Keys read from the name match, in output order.
MATCH_KEYS = ("kingdom", "phylum", "class", "order", "family", "genus", "species",
              "scientificName", "authorship", "taxonomicStatus", "accepted", "rank")


def _field_pattern(key: str) -> str:
    # The first "key": at any depth; then a quoted string or digits, if present.
    return r'(?s)^.*?"' + key + r'"\s*:\s*(?:("[^"]*")|(\d+))?'


def match_field(c: Column | str, key: str) -> Column:
    """Value of ``key``: text of a quoted string, or digits; null otherwise.

    Only the first occurrence of the key counts, at any nesting depth. Text is
    returned as written, without unescaping.
    """
    c = col_(c)
    pattern = _field_pattern(key)
    quoted = F.regexp_extract(c, pattern, 1)
    digits = F.regexp_extract(c, pattern, 2)
    return (F.when(quoted != "", F.regexp_replace(quoted, r'^"|"$', ""))
            .when(digits != "", digits))


def match_fields(c: Column | str, prefix: str = "") -> list[Column]:
    """All :data:`MATCH_KEYS` as columns named ``prefix + key``."""
    return [match_field(c, k).alias(prefix + k) for k in MATCH_KEYS]


def is_matched(c: Column | str) -> Column:
    """True when a name match is present: neither null nor the text ``null``."""
    c = col_(c)
    return c.isNotNull() & (F.lower(F.trim(c)) != "null")


# One or more \uXXXX escapes in a row.
_ESCAPE_RUN = r"(?:\\u[0-9a-fA-F]{4})+"
# A high surrogate followed by a low one, and any surrogate escape.
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_SURROGATE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"


def decode_unicode_escapes(c: Column | str) -> Column:
    """Replace each ``\\uXXXX`` escape by its character.

    Each run of consecutive escapes is decoded as UTF-16 code units, so
    surrogate pairs give one character; a run with an unpaired surrogate is
    left as written.
    """
    c = col_(c)
    runs = F.regexp_extract_all(c, F.lit("(" + _ESCAPE_RUN + ")"), 1)
    pieces = F.split(c, _ESCAPE_RUN)

    def decode_run(run: Column) -> Column:
        units = F.unhex(F.regexp_replace(run, r"\\u", ""))
        lone = F.regexp_replace(run, _SURROGATE_PAIR, "").rlike(_SURROGATE)
        return F.when(lone, run).otherwise(F.decode(units, "UTF-16BE"))

    decoded = F.transform(runs, decode_run)
    joined = F.aggregate(
        F.sequence(F.lit(1), F.size(runs)), F.get(pieces, 0),
        lambda acc, i: F.concat(acc, F.get(decoded, i - 1), F.get(pieces, i)))
    return F.when(c.rlike(_ESCAPE_RUN), joined).otherwise(c)


def undo_latin1_misread(c: Column | str) -> Column:
    """Reinterpret UTF-8 text that was read as Latin-1 (``LÃ©v.`` to ``Lév.``).

    Only if the whole text can be such a misreading: every character lies below
    U+0100 and the bytes they stand for are valid UTF-8. Other text is kept.
    """
    c = col_(c)
    as_utf8 = F.encode(F.when(~c.rlike(r"[^\x{00}-\x{FF}]"), c), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(c)


def repair_text(c: Column | str) -> Column:
    """Decode ``\\uXXXX`` escapes, then undo a Latin-1 misreading where it is one."""
    return undo_latin1_misread(decode_unicode_escapes(c))
