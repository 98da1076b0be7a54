"""Runnable jobs: each takes a Spark session and the operational store's folder.

``transforms`` (row-level views of the store), ``layers`` (staging and
snapshots), ``loads`` (warehouse loads), ``history`` (type-2 steps and
history views), ``quality`` (validation and reconciliation), ``reports``
(questions answered from the star) and ``sketches`` (approximate summaries).
``duckdb_sql`` states many of their results in DuckDB SQL for testing.
"""
