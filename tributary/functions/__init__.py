"""Column functions: lenient casts, segments, text splitting, times, codecs."""

from tributary.functions.casts import (decimal_amount, mean_as_double, mean_two_decimals,
                                       plain_count, two_decimals, whole_number)
from tributary.functions.segments import AGE_BANDS, age_band
from tributary.functions.text import (has_keyword, normalized_words, split_spaces,
                                      split_spaces_trimmed, utf8_text)
from tributary.functions.times import epoch_millis, millis_to_text, processing_time

__all__ = [
    "AGE_BANDS", "age_band", "decimal_amount", "epoch_millis", "has_keyword",
    "mean_as_double", "mean_two_decimals", "millis_to_text", "normalized_words",
    "plain_count", "processing_time", "split_spaces", "split_spaces_trimmed", "two_decimals",
    "utf8_text", "whole_number",
]
