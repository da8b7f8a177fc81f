"""Laws of the occurrence report on hand-made rows and on the test tables:
total = unique + duplicates, deduplication is idempotent, rows without a
catalogue number are all kept, and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_dirs import data_dir
from helpers import as_bag
from specimenry.operators import occurrences as oc
from specimenry.sources.tables import Warehouse

COLS = "gbifID string, datasetKey string, catalogNumber string, scientificName string, publisher string"


def _occ(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_duplicates_span_datasets_and_blank_numbers_never_match(spark):
    occ = _occ(spark, [
        ("1", "d1", "100", "Carex nigra", "P"),
        ("2", "d2", "100", "Carex nigra", "P"),      # same specimen in another dataset
        ("3", "d1", "100", "Carex nigra", "Q"),      # other publisher: no duplicate
        ("4", "d1", "", "Carex nigra", "P"),
        ("5", "d1", "", "Carex nigra", "P"),         # empty numbers are never duplicates
        ("6", "d1", None, "Carex nigra", "P"),
        ("7", "d1", "200", None, "P"),
        ("8", "d1", "200", None, "P"),               # null names equal each other
    ])
    dups = sorted(r.gbifID for r in oc.duplicate_occurrences(occ).collect())
    assert dups == ["1", "2", "7", "8"]
    kept = sorted(r.gbifID for r in oc.dedupe_occurrences(occ).collect())
    assert kept == ["1", "3", "4", "5", "6", "7"]
    summary = {r.publisher: tuple(r)[1:] for r in oc.publisher_occurrence_summary(occ).collect()}
    assert summary == {"P": (7, 4, 3), "Q": (1, 0, 1)}


def test_total_is_unique_plus_duplicates(spark):
    w = Warehouse(spark, data_dir("sf0.01"))
    counts = oc.dataset_occurrence_counts(w.occurrences, w.datasets)
    bad = counts.filter(F.col("totalOccurrences")
                        != F.col("uniqueOccurrences") + F.col("duplicatesCountedInOtherDatasets"))
    assert bad.count() == 0
    occ_rows = w.occurrences.filter(F.col("datasetKey").isNotNull()).count()
    assert counts.agg(F.sum("totalOccurrences")).first()[0] == occ_rows


def test_dedupe_is_idempotent_and_partition_independent(spark):
    occ = Warehouse(spark, data_dir("sf0.01")).occurrences
    once = oc.dedupe_occurrences(occ)
    twice = oc.dedupe_occurrences(once)
    assert as_bag(once.collect()) == as_bag(twice.collect())
    shuffled = oc.dedupe_occurrences(occ.repartition(17, "gbifID"))
    assert as_bag(once.collect()) == as_bag(shuffled.collect())
