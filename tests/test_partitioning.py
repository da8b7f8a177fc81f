"""Results do not depend on how the input is partitioned: each operator runs
on the test tables as read, squeezed into one partition, and spread over
many, and must give the same bag of rows."""

from __future__ import annotations

import pytest

from table_dirs import data_dir
from helpers import as_bag
from specimenry.operators import folders as fo
from specimenry.operators import nearest as nr
from specimenry.operators import occurrences as oc
from specimenry.operators import reconcile as rc
from specimenry.operators import worklists as wl
from specimenry.sources.tables import Warehouse

CASES = {
    "dataset_counts": lambda w, p: oc.dataset_occurrence_counts(p(w.occurrences), w.datasets),
    "duplicates": lambda w, p: oc.duplicate_occurrences(p(w.occurrences)),
    "missing_images": lambda w, p: rc.find_missing_images(p(w.specimen_export), p(w.image_index)),
    "substring_hits": lambda w, p: rc.find_imaged_barcodes_by_substring(
        p(w.specimen_export), p(w.image_index)),
    "recovered": lambda w, p: wl.recover_barcodes(p(w.qa_issues), p(w.image_index)),
    "nearest": lambda w, p: nr.nearest_barcoded_image(p(w.image_index)),
    "latest_versions": lambda w, p: fo.latest_folder_versions(p(w.folder_versions)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_under_any_partitioning(spark, name):
    w = Warehouse(spark, data_dir("sf0.01"))
    build = CASES[name]
    base = as_bag(build(w, lambda df: df).collect())
    assert sum(base.values()) > 0
    for parts in (1, 13):
        again = as_bag(build(w, lambda df, n=parts: df.repartition(n)).collect())
        assert again == base, parts
