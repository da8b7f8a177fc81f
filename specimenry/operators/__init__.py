"""DataFrame-to-DataFrame steps: joins, windows, aggregations and filters."""
