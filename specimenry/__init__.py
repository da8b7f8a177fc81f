"""Spark jobs for natural-history collection data.

The package turns specimen exports into import tables, reconciles catalogue
records with image indexes by barcode, and reports occurrence, duplicate and
citation counts by dataset and publisher. Every job is a DataFrame
transformation built from native Spark expressions:

- ``sources``: table, CSV, archive and database-file readers, and file writers.
- ``functions``: column expressions (barcodes, taxon names, dates, storage paths).
- ``operators``: DataFrame-to-DataFrame steps (joins, windows, aggregations).
- ``plans``: end-to-end formatting, reconciliation and reporting runs.
- ``streaming``: picking up newly dropped export files exactly once.
- ``jobs``: ready-made queries over a folder of Parquet tables.
- ``cli``: ``python -m specimenry`` lists and runs those jobs.
"""

__version__ = "0.1.0"
