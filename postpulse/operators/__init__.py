"""DataFrame-to-DataFrame operators: enrichment, windows, counts, ranking and more."""
