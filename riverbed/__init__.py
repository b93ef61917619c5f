"""riverbed: stream analytics on Spark DataFrames, SQL and Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions that take column names
as parameters and work on bounded tables and on streams alike wherever Spark
allows it. Sources, sinks, an ordered replay of historical tables and a query
starter sit around them; ``riverbed.plans`` holds the ready-made jobs.
"""

from riverbed.session import build_session, scratch_dir, table

__all__ = ["build_session", "scratch_dir", "table"]
