"""Running a caller's own Python logic over tables and streams, batch-wise.

Native column expressions are always preferred; these are for logic that
cannot be written as one. Rows travel to Python workers in Arrow batches, and
the function sees whole pandas DataFrames, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it may change columns and row counts.

    Covers row maps, filters and flat maps written as pandas code.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def filter_batches(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep the rows where a pandas predicate is true; the schema is unchanged."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[predicate(pdf).fillna(False).astype(bool)]
    return df.mapInPandas(run, df.schema)
