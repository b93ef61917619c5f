"""Column expressions used by the operators.

Every function returns a native Spark ``Column``, so the work stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from riverbed.functions.numbers import is_finite, or_else, safe_int
from riverbed.functions.text import decode_utf8, format_row, label, split_words, ts_text
from riverbed.functions.time import (bucket, defined_at, floor_to, from_epoch, hour_start,
                                     processing_time, to_second)

__all__ = [
    "bucket", "decode_utf8", "defined_at", "floor_to", "format_row", "from_epoch", "hour_start",
    "is_finite", "label", "or_else", "processing_time", "safe_int", "split_words", "to_second", "ts_text",
]
