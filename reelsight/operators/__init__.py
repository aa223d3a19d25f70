"""Generic DataFrame operators: deduplication, ranking, as-of lookups,
reshaping and data-quality checks."""
