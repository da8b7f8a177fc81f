"""Ready-made jobs over a folder of Parquet tables: each reads its whole table and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.llm.exact_dedup import exact_duplicates
from specimenry.llm.grid_join import group_near_vectors
from specimenry.llm.html_text import extract_main_text
from specimenry.llm.jaccard_join import similar_documents
from specimenry.llm.mixing import mix_sources
from specimenry.llm.neighbours import nearest_neighbours
from specimenry.llm.packing import pack_documents
from specimenry.llm.phrases import mine_phrases
from specimenry.llm.repeated_text import remove_repeated_text
from specimenry.llm.toxicity import score_documents, train
from specimenry.llm.warc import archive_folder, read_archives, write_archives

# A document counts as toxic from this score on.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    return exact_duplicates(_table(spark, folder, "documents"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix whose sources weigh 5, 2, 1, repeating."""
    return mix_sources(_table(spark, folder, "documents"))


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels outside the held-out quarter."""
    return _table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    scored = score_documents(docs, train(docs, training_labels(spark, folder)))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, read these back, and describe each record found there."""
    pages = _table(spark, folder, "pages")
    records = read_archives(write_archives(pages, archive_folder(pages)), with_data=False).where("last")
    page = F.when(F.col("record_id") != "None", F.col("record_id").cast("long"))
    return records.select(page.alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
                          F.col("digest_so_far").alias("payload_digest"), "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def pack_all_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack_documents(_table(spark, folder, "documents"), path).drop("ids")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, notices, adverts and the like."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), every=20)


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its passages of 200 bytes or more that occur elsewhere."""
    return (remove_repeated_text(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def list_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, folder, "documents"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly parallel vectors of one label that each vector belongs to."""
    return group_near_vectors(_table(spark, folder, "embeddings"))
