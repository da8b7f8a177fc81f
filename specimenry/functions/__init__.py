"""Column expressions over barcodes, taxon names, dates, storage paths and text."""
