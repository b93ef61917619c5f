"""SQL text over a table or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``query`` over it.

    Works on streams too: the result is then a stream with the same plan
    the DataFrame API would give.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
