"""Per-collection re-imaging worklists.

From the QA issues that ask for re-imaging: recover missing barcodes from
the image index, attach the collection of the workstation (unknown stations
keep a null collection), look the first barcode up in the collection's
original exports for taxon and storage, add the blank tracking columns, and
append to each collection's existing worklist only GUIDs it does not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions.barcodes import export_barcode
from specimenry.operators import worklists as wl
from specimenry.sources.sinks import write_report
from specimenry.sources.versions import latest_version, save_version

# Columns of a re-imaging worklist, in sheet order.
WORKLIST_COLUMNS = ("collection", "workstation", "guid", "Barcode", "Date_Asset_Taken",
                    "taxonfullname", "storagefullname", "storagename", "filename",
                    "reimaged", "date_reimaged", "new_barcode", "digitizer_comment",
                    "follow_up_action", "reason_flagged", "investigation_outcome",
                    "folder_year", "folder_month", "folder_day", "Barcodes_from_DB")


def build_reimaging_worklist(qa: DataFrame, images: DataFrame, workstations: DataFrame,
                             exports: DataFrame, existing: DataFrame | None = None,
                             skip: str | None = None) -> DataFrame:
    """The worklist rows, appended to ``existing`` when given."""
    requests = wl.filter_reimage_requests(qa)
    recovered = wl.recover_barcodes(requests, images)
    located = wl.attach_collection(recovered, workstations)
    lookup = F.coalesce(F.get(F.col("recovered"), 0), export_barcode("Barcode"))
    rows = wl.attach_location_taxonomy(located.withColumn("_lookup", lookup), exports,
                                       "_lookup", skip)
    rows = (wl.add_tracking_columns(rows.drop("reimaged", "date_reimaged"))
            .withColumn("Date_Asset_Taken", F.col("dates"))
            .withColumn("Barcodes_from_DB", F.array_join("recovered", ";")))
    cols = [c for c in WORKLIST_COLUMNS if c in rows.columns]
    new = rows.select(*cols)
    return new if existing is None else wl.append_new_work(existing, new)


def write_worklists(worklist: DataFrame, out_dir: str) -> None:
    """One worklist folder per collection."""
    write_report(worklist, out_dir, partition_by="collection")


def save_round(requests: DataFrame, saved: str) -> DataFrame:
    """Add a round of re-imaging requests to the worklists saved in ``saved``; returns them.

    Requests whose collection already holds their GUID are left out; entries
    and what people wrote into them stay as they are. The new worklists replace
    the old ones in one step, so a failed round can be repeated.
    """
    existing = latest_version(requests.sparkSession, saved)
    return save_version(requests if existing is None else wl.append_new_work(existing, requests), saved)
