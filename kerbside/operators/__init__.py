"""Table-to-table operators: cleaning, spatial joins, enrichment, statistics."""
