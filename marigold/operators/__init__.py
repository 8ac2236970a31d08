"""DataFrame operators: deduplication, merge, enrichment, checks and layout."""
