"""Chat formatting that is proven reversible by parsing it back.

A conversation becomes one text: ``### Role: text </turn>`` per turn. Each turn
is first rendered as it is and parsed again; only when the parser does not give
back the same turn are the control strings inside its text escaped with a
backslash. The parser is deterministic and made of SQL expressions, like the
renderer, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
OPEN, BETWEEN, CLOSE = "### ", ": ", " </turn>\n"
# A close or open mark is real unless a backslash stands before it; a fourth # makes it plain text.
_REAL_CLOSE = r"(?<!\\)</turn>\n?"
_REAL_OPEN = r"(?<![\\#])### "
_CONTROL = r"(\\*(?:#{3,}|</turn>))"


def escape(text: Column) -> Column:
    """``text`` with one more backslash before each control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def role_label(role: Column) -> Column:
    """How a role is written in the text: known roles by name, others URL-encoded after ``=``."""
    return F.when(role.isin(*ROLES), F.initcap(role)).otherwise(F.concat(F.lit("="), F.url_encode(role)))


def _role_of(label: Column) -> Column:
    return (F.when(label.startswith("="), F.url_decode(F.substring(label, 2, 2**31 - 1)))
            .otherwise(F.lower(label)))


def _head(role: Column) -> Column:
    return F.concat(F.lit(OPEN), role_label(role), F.lit(BETWEEN))


def parse(formatted: Column) -> Column:
    """Turns ``(role, text)`` read back from a formatted text; null for a turn that is malformed."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, BETWEEN, 1)
        start = F.length(head) + len(BETWEEN) + 1
        label = F.substring(head, len(OPEN) + 1, 2**31 - 1)
        body = F.substring(piece, start, F.length(piece) - start)
        return F.when(F.regexp_count(piece, F.lit(_REAL_OPEN)) == 1,
                      F.struct(_role_of(label).alias("role"), unescape(body).alias("text")))

    pieces = F.split(formatted, _REAL_CLOSE, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its formatted text, what belongs to the loss, and the turns read back.

    Returns ``conv_col``, ``formatted``, ``segments`` (the same text in pieces
    ``(text, in_loss)``; a trainer computes loss on pieces with ``in_loss``,
    the texts of ``learn_from``), ``turns`` (parsed from ``formatted``) and
    ``identical`` (whether they equal the source). Turns go by number, then
    role and text; null turn numbers come first. Null roles and texts count as
    empty; rows without a conversation id form one conversation. A conversation
    becomes one value, so it must fit into a task's memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    plain = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         role.alias("role"), text.alias("text"))
    as_is = F.concat(_head(F.col("role")), F.col("text"), F.lit(CLOSE))
    same = parse(as_is).eqNullSafe(F.array(F.struct("role", "text")))
    rendered = plain.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    joined = (rendered.groupBy("conv")
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "body"))).alias("source")))
    segments = F.flatten(F.transform("source", lambda t: F.array(
        F.struct(_head(t["role"]).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(t["body"].alias("text"), (t["role"] == learn_from).alias("in_loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("in_loss")))))
    source = F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (joined.withColumn("segments", segments)
            .withColumn("formatted", F.array_join("segments.text", ""))
            .withColumn("turns", parse(F.col("formatted")))
            .select(F.col("conv").alias(conv_col), "formatted", "segments", "turns",
                    F.col("turns").eqNullSafe(source).alias("identical")))


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and digests of the turns and of the loss text, all read back from the formatted output."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]),
                                       lambda s: unescape(s["text"])), "")
    return (formatted.withColumn("learned", learned)
            .select(conv_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
