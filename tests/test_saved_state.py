"""Nested records, saved worklists and the audit table, on rows made up for the test and on the tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from specimenry.jobs import folder_jobs, specimen_jobs
from specimenry.operators.record_plans import nested
from specimenry.plans.reimaging import save_round
from specimenry.sources.versions import latest_version, publish, save_version
from table_dirs import data_dir, odd_data


@pytest.mark.parametrize("root", [data_dir, odd_data])
def test_insect_records_follow_the_rank(spark, root):
    got = {(r.source_file, r.source_row): r for r in specimen_jobs.nest_insect_records(spark, root()).collect()}
    rows = spark.read.parquet(f"{root()}/insect_export.parquet").collect()
    ranks = {"140": "family", "180": "genus", "220": "species", "230": "subspecies"}
    assert got or root is odd_data
    for r in rows:
        record = got.pop((r.source_file, r.source_row), None)
        if record is None:
            continue
        assert record.catalog_number == (r.catalognumber or None) and record.preparation["count"] == 1
        rank = ranks.get(r.rankid.strip().removesuffix(".0").lstrip("0"))
        assert (record.taxon and record.taxon["rank"]) == rank
        if rank == "family":
            assert record.taxon.author is None and record.taxon.check_taxon is None
        assert record.remarks[-1].remark == r.source_file and [x.number for x in record.remarks] == sorted(x.number for x in record.remarks)
    assert not got


def test_sheet_records_list_ranks_from_the_highest_down(spark):
    order = ["kingdom", "division", "class", "order", "family", "genus", "species", "subspecies", "variety"]
    flat = {(r.specimen_id, r.folder_version_id): r for r in folder_jobs.fill_higher_taxonomy(spark, data_dir()).collect()}
    rows = folder_jobs.nest_sheet_records(spark, data_dir()).collect()
    assert len(rows) == len(flat) > 0
    for r in rows:
        names = {t.rank: t.name for t in r.taxon}
        assert [t.rank for t in r.taxon] == [o for o in order if o in names] and all(names.values())
        assert names.get("kingdom") == flat[r.specimen_id, r.folder_version_id].kingdom
        assert all((t.is_hybrid is None) == (order.index(t.rank) < 6) for t in r.taxon)


def test_a_plan_with_an_unknown_column_is_refused(spark):
    with pytest.raises(ValueError, match="storage"):
        nested(spark.range(1), {"a": "id", "b": {"c": "storage"}})


def _requests(spark, *guids: str):
    return spark.createDataFrame([("herbarium" if g != "n" else None, g, None) for g in guids],
                                 "collection string, guid string, digitizer_comment string")


def test_rounds_add_only_new_images_and_keep_edits(spark, scratch):
    assert latest_version(spark, scratch) is None
    first = save_round(_requests(spark, "a", "a", "n"), scratch)
    save_version(first.fillna("seen", ["digitizer_comment"]), scratch)
    for _ in range(2):
        lists = save_round(_requests(spark, "a", "b", "n"), scratch)
        assert sorted((r.guid, r.digitizer_comment) for r in lists.collect()) == [
            ("a", "seen"), ("a", "seen"), ("b", None), ("n", "seen")]


def test_a_failed_round_leaves_the_saved_worklists(spark, scratch):
    save_round(_requests(spark, "a"), scratch)
    broken = _requests(spark, "b").selectExpr("collection", "guid", "raise_error('stopped') as digitizer_comment")
    with pytest.raises(Exception, match="stopped"):
        save_round(broken, scratch)
    assert [r.guid for r in latest_version(spark, scratch).collect()] == ["a"]
    assert sorted(r.guid for r in save_round(_requests(spark, "b"), scratch).collect()) == ["a", "b"]


def test_audit_runs_add_up_and_repeats_do_not(spark, scratch):
    days = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 2)]
    counts = [specimen_jobs.log_processed_files(spark, data_dir(), scratch, day).count() for day in days]
    assert spark.read.parquet(scratch).count() == 2 * counts[0] and len(set(counts)) == 1
    assert not publish(spark.range(1), scratch, "run=20260102T000000")
    assert sorted(n for n in os.listdir(scratch) if n[0] not in "._") == ["run=20260101T000000", "run=20260102T000000"]
