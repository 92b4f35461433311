"""Named queries. Each is a function ``(spark, folder) -> DataFrame`` that reads the source tables
from ``folder`` and returns its result lazily. Modules also hold reference SQL (DuckDB dialect,
over views named like the source tables) for the queries whose result SQL can state exactly."""
