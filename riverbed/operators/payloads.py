"""Broker message operators: decoding, encoding and timed-payload parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions import decode_utf8, from_epoch, safe_int, split_words, ts_text

TIMED_TOPICS = {"seconds": "timed-words", "minutes": "timed-words-min"}


def decode_messages(df: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Binary ``key`` and ``value`` as UTF-8 text, with source columns kept."""
    return df.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), *keep)


def encode_messages(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """Two columns as a text message ``(key, value)``; timestamps as text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(ts_text(k).alias("key"), ts_text(v).alias("value"))


def _payload_parts(value: Column) -> tuple[Column, Column, Column]:
    tokens = split_words(value)
    first = safe_int(F.try_element_at(tokens, F.lit(1)))
    return tokens, first, F.try_element_at(tokens, F.lit(2))


def payload_reason(value_col: str = "value") -> Column:
    """Why a ``"<int> <word>"`` payload is rejected, or null when it parses.

    ``null_value``: no payload; ``bad_format``: not exactly two tokens under
    the single-space split; ``bad_time``: the first token is not a
    non-negative signed 32-bit integer.
    """
    text = decode_utf8(value_col)
    tokens, first, _ = _payload_parts(text)
    return (F.when(text.isNull(), F.lit("null_value"))
            .when(F.size(tokens) != 2, F.lit("bad_format"))
            .when(first.isNull() | (first < 0), F.lit("bad_time")))


def parse_timed_words(df: DataFrame, unit: str = "seconds", value_col: str = "value",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean ``"<epoch int> <word>"`` payloads into ``(eventTime, value)``.

    Rows are dropped silently unless the single-space split gives exactly two
    tokens and the first is a non-negative 32-bit integer. The integer counts
    ``unit`` (seconds or minutes) since the epoch and is widened to 64 bits
    before multiplying. The word is kept as written. Only native expressions
    are used, so the filter can be reordered safely and stays in codegen.
    """
    text = decode_utf8(value_col)
    tokens, first, word = _payload_parts(text)
    return (df.where(text.isNotNull() & (F.size(tokens) == 2) & (first >= 0))
              .select(*keep, from_epoch(first, unit).alias("eventTime"), word.alias("value")))


def timed_payloads(messages: DataFrame, unit: str = "seconds", keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages of the timed-words topic for ``unit``, parsed."""
    return parse_timed_words(messages.where(F.col("topic") == TIMED_TOPICS[unit]), unit, keep=keep)
