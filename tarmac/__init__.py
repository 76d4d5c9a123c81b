"""tarmac: Spark jobs for flight-event ingestion and the daily flight-status mart.

Subpackages
-----------
functions   column expressions (UTC days and hours, typed literals)
sources     tables, the landing area of CSV objects, JDBC databases
operators   reusable DataFrame steps (interval filter, counts, dimension join, dedup)
plans       one function per job; each reads a tables directory and returns a DataFrame
sinks       partition-scoped overwrites of Parquet and CSV outputs
streaming   Structured Streaming versions of the ingestion and mart jobs
databases   jobs whose work runs inside a relational database over JDBC
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
