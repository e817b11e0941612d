"""DataFrame-to-DataFrame operators for graph ranking and deduplication."""
