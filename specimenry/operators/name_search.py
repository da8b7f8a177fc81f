"""Similarly spelled names, and names behind chains of synonyms.

Two names within ``d`` edits of each other share a piece: cut one of them into
``d + 1`` pieces, and at least one piece comes through unchanged and hardly
moved. Names are joined on such pieces, so only likely pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimenry.functions.text import col_
from specimenry.sources.staging import staged


def spelling(c: Column | str) -> Column:
    """A name as it is compared: lower case, single blanks, no outer white space."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"\s+", " "))


def _with_piece(names: DataFrame, d: int) -> DataFrame:
    """Start and size of piece ``i`` of a name of ``size`` characters, cut into ``d + 1`` nearly equal pieces."""
    longer_from = F.lit(d + 1) - F.col("size") % (d + 1)
    base = F.floor(F.col("size") / (d + 1)).cast("int")
    return (names.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(d))))
            .withColumn("start", F.col("i") * base + F.greatest(F.lit(0), F.col("i") - longer_from))
            .withColumn("length", base + (F.col("i") >= longer_from).cast("int")))


def similar_names(typed: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """``typed``, ``known`` and ``distance`` of all pairs of names within ``max_distance`` edits.

    Both inputs have one column ``name`` without repeats. A piece that was
    preceded by ``i`` touched pieces can have moved by ``i`` places at most,
    and likewise from the end, which leaves few places to look at.
    """
    d = max_distance
    held = _with_piece(known.withColumn("size", F.length("name")), d)
    held = held.select(F.col("name").alias("known"), "size", "i", F.expr("substring(name, start + 1, length)").alias("piece"))
    sizes = F.sequence(F.greatest(F.length("name") - d, F.lit(0)), F.length("name") + d)
    sought = _with_piece(typed.withColumn("size", F.explode(sizes)), d).withColumn("moved", F.length("name") - F.col("size"))
    rest = F.lit(d) - F.col("i")
    first = F.greatest(F.lit(0), F.col("start") - F.col("i"), F.col("start") + F.col("moved") - rest)
    last = F.least(F.length("name") - F.col("length"), F.col("start") + F.col("i"), F.col("start") + F.col("moved") + rest)
    sought = (sought.withColumns({"first": first, "last": last}).where("first <= last")
              .withColumn("at", F.explode(F.sequence("first", "last")))
              .select(F.col("name").alias("typed"), "size", "i", F.expr("substring(name, at + 1, length)").alias("piece")))
    pairs = sought.join(held, ["size", "i", "piece"]).select("typed", "known").distinct()
    return (pairs.withColumn("distance", F.levenshtein("typed", "known", d)).where(F.col("distance") >= 0))


def suggest_names(typed: DataFrame, known: DataFrame, max_distance: int = 3) -> DataFrame:
    """The most similarly spelled known names for each typed name, all of them on a tie.

    ``typed`` and ``known`` have a column ``name``. Returns ``typed_name`` (as
    compared), ``suggestion`` (as stored), ``distance`` and ``revisions``, the
    number of typed rows; names without a similar one have one row with nulls.
    """
    asked = typed.groupBy(spelling("name").alias("name")).agg(F.count(F.lit(1)).alias("revisions"))
    stored = known.select(F.col("name").alias("suggestion"), spelling("name").alias("name")).distinct()
    pairs = similar_names(asked.select("name"), stored.select("name").distinct(), max_distance)
    nearest = Window.partitionBy("typed").orderBy("distance")
    best = pairs.withColumn("place", F.rank().over(nearest)).where("place = 1")
    named = best.join(stored.withColumnRenamed("name", "known"), "known").select(
        F.col("typed").alias("name"), "suggestion", "distance")
    return asked.join(named, "name", "left").select(F.col("name").alias("typed_name"), "suggestion", "distance", "revisions")


def _trimmed(links: DataFrame) -> DataFrame:
    """``links`` without those that can't lie in a loop, as nothing leads to their start or on from their end."""
    size = links.count()
    while True:
        led_to = links.select(F.col("accepted").alias("synonym")).distinct().hint("merge")
        leads_on = links.select(F.col("synonym").alias("accepted")).distinct().hint("merge")
        links = staged(links.join(led_to, "synonym", "left_semi").join(leads_on, "accepted", "left_semi")
                       .select("synonym", "accepted"), "loop-links")
        before, size = size, links.count()
        if size == before:
            return links


def _first_leading_to(links: DataFrame) -> DataFrame:
    """For each ``name`` in ``links`` the smallest name that leads to it, itself included, as ``first``."""
    names = links.select("synonym").union(links.select("accepted")).distinct()
    found = names.select(F.col("synonym").alias("name"), F.col("synonym").alias("first"), F.lit(True).alias("moved"))
    while True:
        passed = (found.where("moved").join(links.hint("merge"), F.col("name") == F.col("synonym"))
                  .select(F.col("accepted").alias("name"), "first", F.lit(None).cast("string").alias("held")))
        found = staged(found.select("name", "first", F.col("first").alias("held")).union(passed).groupBy("name")
                       .agg(F.min("first").alias("first"), F.max("held").alias("held"))
                       .select("name", "first", (F.col("first") < F.col("held")).alias("moved")), "loop-firsts")
        if found.where("moved").isEmpty():
            return found.select("name", "first")


def _led_back(links: DataFrame, ends: DataFrame, columns: list[str]) -> DataFrame:
    """``ends`` and all rows found by following ``links`` backwards from their ``synonym``, with the fewest ``links``.

    ``columns`` stay the same along the way. Only what leads to ``ends`` is
    ever held. Names compress so well that large tables can look small enough
    to be broadcast; merge joins keep them on the executors.
    """
    steps = 1
    back = links.select(F.col("accepted").alias("name"), "synonym").hint("merge")
    found = newest = staged(ends.distinct().withColumn("links", F.lit(steps)), "synonym-steps")
    while not newest.isEmpty():
        steps += 1
        further = (newest.select(F.col("synonym").alias("name"), *columns).join(back, "name")
                   .select("synonym", *columns).distinct())
        newest = staged(further.join(found.hint("merge"), ["synonym", *columns], "left_anti").withColumn("links", F.lit(steps)),
                        "synonym-steps")
        found = found.unionByName(newest)
        if steps % 8 == 0:
            found = staged(found, "synonym-steps")
    return found


def names_in_loops(links: DataFrame) -> DataFrame:
    """Each ``synonym`` that ``links`` lead back to itself.

    Names in one loop have the same smallest name leading to them, and lead
    back to it. Each round settles the loops of all such smallest names and
    goes on with the other names.
    """
    found = links.where("synonym = accepted").select("synonym")
    left = _trimmed(links.where("synonym <> accepted"))
    while not left.isEmpty():
        firsts = _first_leading_to(left)
        inside = (left.join(firsts.select(F.col("name").alias("synonym"), "first").hint("merge"), "synonym")
                  .join(firsts.select(F.col("name").alias("accepted"), "first").hint("merge"), ["accepted", "first"]))
        inside = staged(inside.select("synonym", "accepted", "first"), "loop-links")
        loops = _led_back(inside, inside.where("accepted = first").select("synonym"), []).select("synonym")
        found = found.union(loops)
        settled = loops.union(firsts.where("name = first").select("name")).distinct()
        left = _trimmed(left.join(settled.hint("merge"), "synonym", "left_anti")
                        .join(settled.withColumnRenamed("synonym", "accepted").hint("merge"), "accepted", "left_anti"))
    return found.distinct()


def resolve_synonym_chains(links: DataFrame) -> DataFrame:
    """The names finally accepted for each synonym, however long the chain.

    ``links`` leads from ``synonym`` to ``accepted``. Returns one row per
    synonym and accepted name with the fewest ``links`` between them, or a row
    with nulls where a chain only runs in a circle; ``in_loop`` marks synonyms
    that lead back to themselves. Chains are followed backwards from the names
    finally accepted, so names passed on the way are not kept for each synonym.
    """
    links = staged(links.where("synonym is not null and accepted is not null").select("synonym", "accepted").distinct(),
                   "synonym-links")
    synonyms = links.select("synonym").distinct()
    last = links.join(synonyms.withColumnRenamed("synonym", "accepted").hint("merge"), "accepted", "left_anti")
    final = _led_back(links, last.select("synonym", F.col("accepted").alias("accepted_name")), ["accepted_name"])
    loops = names_in_loops(links).withColumn("in_loop", F.lit(True))
    return (synonyms.join(final.hint("merge"), "synonym", "left").join(loops.hint("merge"), "synonym", "left")
            .select("synonym", "accepted_name", "links", F.coalesce("in_loop", F.lit(False)).alias("in_loop")))
