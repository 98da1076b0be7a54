"""starweave: a Spark library that builds and maintains a music-store star schema.

Sub-packages: ``functions`` (column functions), ``operators`` (generic
DataFrame operators), ``sources`` (stored tables, the operational store,
JDBC), ``plans`` (the warehouse model and loads), ``streaming``
(Structured Streaming loads) and ``jobs`` (runnable jobs taking a session
and a source folder).
"""

__version__ = "0.1.0"
