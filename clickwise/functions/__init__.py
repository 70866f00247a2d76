"""Column expressions used by the operators and jobs."""

from clickwise.functions.keys import composite_key, hash_bucket
from clickwise.functions.numeric import nan_to_null, wrap_unsigned
from clickwise.functions.time import day_of_month, epoch_seconds, hour_of_day, hour_start

__all__ = [
    "composite_key",
    "day_of_month",
    "epoch_seconds",
    "hash_bucket",
    "hour_of_day",
    "hour_start",
    "nan_to_null",
    "wrap_unsigned",
]
