"""Column expressions over specimen export rows: ranks, taxon names, storage, notes.

Taxon names are split on white space into token arrays and read with
higher-order array functions, so the work stays in the JVM and inside
whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimenry.functions.text import col_, null_if_empty

# Rank ids of the taxonomy, by rank name.
RANK_IDS = {"family": 140, "genus": 180, "species": 220, "subspecies": 230,
            "variety": 240, "forma": 260}

# Identification qualifiers moved out of herbarium names: lower-case cf, aff
# or sp as a whole word, an optional dot, then white space, comma, dot or end.
QUALIFIER = r"\b(cf|aff|sp)\b\.?(?=[\s,.]|$)"

# Normalised tokens that introduce an infraspecific rank, per export kind.
HERBARIUM_MARKERS = ("subsp", "ssp", "var", "v", "forma", "f")
INSECT_MARKERS = ("subsp", "ssp")
RANK_MARKERS = {"subspecies": ("subsp", "ssp"), "variety": ("var", "v"), "forma": ("forma", "f")}


def usable_rank(c: Column | str = "rankid") -> Column:
    """Rank id as a whole number: trimmed digits, optionally with ``.0``; else null."""
    t = F.trim(col_(c))
    return F.when(t.rlike(r"^[0-9]+(\.0)?$"),
                  F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint"))


def coerce_integer(c: Column | str) -> Column:
    """Text to a nullable integer: ``007`` is 7, ``220.0`` is 220, junk is null."""
    d = F.trim(col_(c)).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def coerce_boolean(c: Column | str) -> Column:
    """``true`` / ``false`` in any case to a boolean; anything else is null."""
    t = F.lower(F.trim(col_(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def qualifier(c: Column | str) -> Column:
    """The first identification qualifier (dot included), or null."""
    return null_if_empty(F.regexp_extract(col_(c), QUALIFIER, 0))


def without_qualifiers(c: Column | str) -> Column:
    """The name with every qualifier removed and white space collapsed and trimmed."""
    removed = F.regexp_replace(col_(c), QUALIFIER, "")
    return F.trim(F.regexp_replace(removed, r"\s+", " "))


def is_hybrid_name(c: Column | str) -> Column:
    """True when ``x`` or ``×`` (any case) stands as a whole token; an attached ``×name`` is not."""
    return col_(c).rlike(r"(^|\s)[xX×]\s")


def tokens(c: Column | str) -> Column:
    """The name split on white space, ends trimmed of blanks."""
    return F.split(F.trim(col_(c)), r"\s+")


def _norm(t: Column) -> Column:
    return F.lower(F.regexp_replace(F.regexp_replace(t, "×", "x"), r"\.+$", ""))


def epithet(z: Column) -> Column:
    """A zone's epithet.

    ``x`` plus the next token when the zone starts with ``x``; the whole zone
    when a later token is ``x``; otherwise its first token.
    """
    nz = F.transform(z, _norm)
    size = F.size(z)
    return (F.when(size == 0, F.lit(None).cast("string"))
            .when(F.get(nz, 0) == "x", F.array_join(F.slice(z, 1, 2), " "))
            .when(F.exists(F.slice(nz, 2, F.greatest(size, F.lit(1))), lambda t: t == "x"),
                  F.array_join(z, " "))
            .otherwise(F.get(z, 0)))


CAPITALISED = r"^[\p{Lu}(]"


def normalized_tokens(toks: Column) -> Column:
    """Each token normalised: ``×`` to ``x``, lower case, trailing dots dropped."""
    return F.transform(toks, _norm)


def stop_flags(toks: Column, normed: Column, markers: tuple[str, ...]) -> Column:
    """Per token: does it end a zone (a marker, or capitalised, or starting with ``(``)."""
    return F.zip_with(toks, normed, lambda t, n: n.isin(*markers) | t.rlike(CAPITALISED))


def marker_after(normed: Column, markers: tuple[str, ...]) -> Column:
    """0-based index of the token after the first marker from token 1 on; 0 if none."""
    size = F.greatest(F.size(normed), F.lit(1))
    rel = F.array_position(F.transform(F.slice(normed, 2, size), lambda n: n.isin(*markers)),
                           True)
    return F.coalesce(F.when(rel > 0, rel + 1), F.lit(0))


def zone_at(toks: Column, stops: Column, start: Column) -> Column:
    """Tokens from 0-based ``start`` up to the first stop token (or the end)."""
    n = F.size(toks)
    rel = F.array_position(F.slice(stops, start + 1, F.greatest(n, F.lit(1))), True)
    length = F.when(rel == 0, n - start).otherwise(rel - 1)
    return F.when((start < n) & (length > 0), F.slice(toks, start + 1, length)) \
        .otherwise(F.array().cast("array<string>"))


def at_rank(rank: Column, rank_name: str, value: Column) -> Column:
    """``value`` where the rank id is that of ``rank_name``, else null."""
    return F.when(rank == RANK_IDS[rank_name], value)


def is_new_taxon(spid: Column | str, uncertain: Column | str, use_uncertain: bool = True) -> Column:
    """Not in the taxonomy (``taxonspid`` null or 0) or, optionally, marked uncertain."""
    s = col_(spid)
    zero = F.coalesce(F.trim(s).try_cast("decimal(38,6)") == 0, F.lit(False))
    new = s.isNull() | zero
    if use_uncertain:
        u = F.lower(F.trim(col_(uncertain)))
        new = new | F.coalesce(u.isin("true", "1"), F.lit(False))
    return new


def storage_parts(c: Column | str) -> dict[str, Column]:
    """Collection, room, aisle, cabinet, shelf and box of a `` | ``-joined storage path."""
    segs = F.split(col_(c), r" \| ")
    n = F.coalesce(F.size(segs), F.lit(0))
    ok = n >= 2
    later = F.slice(segs, 3, F.greatest(n - 2, F.lit(1)))

    def starts(s: Column, prefix: str) -> Column:
        return F.lower(s).startswith(prefix)

    aisle = F.get(F.filter(later, lambda s: starts(s, "cabinet ") | starts(s, "box ")), 0)

    def last_value(prefix: str) -> Column:
        hits = F.filter(segs, lambda s: starts(s, prefix))
        last = F.get(hits, F.size(hits) - 1)
        return F.regexp_extract(last, r"^\S*\s(.*)$", 1)

    return {
        "collection": F.when(ok, F.get(segs, 0)),
        "room": F.when(ok, F.get(segs, 1)),
        "aisle": F.when(ok & (n > 2), aisle),
        "cabinet": F.when(ok, null_if_empty(last_value("cabinet "))),
        "shelf": F.when(ok, null_if_empty(last_value("shelf "))),
        "box": F.when(ok, null_if_empty(last_value("box "))),
    }


SENSU_LATO = "sensu lato"
SENSU_STRICTO = "sensu stricto"


def note_addendum(c: Column | str) -> Column:
    """``sensu lato`` if the notes hold it, else ``sensu stricto`` if they do, else null."""
    c = col_(c)
    return F.when(c.contains(SENSU_LATO), F.lit(SENSU_LATO)) \
        .when(c.contains(SENSU_STRICTO), F.lit(SENSU_STRICTO))


def notes_without_phrases(c: Column | str) -> Column:
    """Notes with both phrases deleted and only the ends trimmed."""
    c = col_(c)
    return F.trim(F.replace(F.replace(c, F.lit(SENSU_LATO), F.lit("")),
                            F.lit(SENSU_STRICTO), F.lit("")))
