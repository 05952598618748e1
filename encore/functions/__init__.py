"""Column expressions shared by the analyses.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from encore.functions.numbers import lenient_count, ratio, ratio_or_zero, tenth_bucket
from encore.functions.ranking import best_of
from encore.functions.time import PLAY_TIME_PATTERN, is_night, play_hour, play_time

__all__ = [
    "PLAY_TIME_PATTERN",
    "best_of",
    "is_night",
    "lenient_count",
    "play_hour",
    "play_time",
    "ratio",
    "ratio_or_zero",
    "tenth_bucket",
]
