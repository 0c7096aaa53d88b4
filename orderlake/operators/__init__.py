"""Generic DataFrame operators: deduplication, surrogate keys, dimension lookups, frequencies."""
