"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then exact copies, then near copies; the rest is
mixed to source weights and packed. Each stage gets all rows its predecessor
kept, as a Parquet table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.llm.exact_dedup import exact_duplicates
from specimenry.llm.jaccard_join import similar_documents
from specimenry.llm.mixing import mix_sources
from specimenry.llm.packing import pack_documents
from specimenry.llm.queries import TOXIC_FROM, training_labels
from specimenry.llm.staging import staged
from specimenry.llm.toxicity import keep_clean, train
from specimenry.operators.sizing import broadcast_if_small


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, which also tells rows with null or repeated ids apart.

    A stored table is cut into the same parts by every scan, so a row keeps its
    number however often the table is read.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labels does not find toxic."""
    return keep_clean(docs, train(docs, training_labels(spark, sf_dir)), toxic_from=TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each text."""
    rows = _numbered(docs)
    copies = staged(exact_duplicates(rows, id_col="_row").where(~F.col("kept")).select("_row"), "copies")
    return rows.join(broadcast_if_small(copies), "_row", "left_anti").drop("_row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of similar texts; texts without words are no copies of each other."""
    rows = _numbered(docs)
    copies = staged(similar_documents(rows, id_col="_row").where("component_id <> _row").select("_row"), "copies")
    return rows.join(broadcast_if_small(copies), "_row", "left_anti").drop("_row")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = _numbered(docs)
    taken = mix_sources(rows, id_col="_row").where("copies > 0").select("_row", "copies")
    return (rows.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
