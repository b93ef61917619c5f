"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames, runs its work in Spark tasks and
keeps intermediate tables below ``spark.checkpoint.dir``, so a lost executor
costs a rerun of its tasks and nothing else. ``riverbed.llm.queries`` applies
them to a folder of tables.
"""
