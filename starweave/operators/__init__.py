"""Generic DataFrame operators: latest row per key, dense keys, type-2 merge, quality summaries."""
