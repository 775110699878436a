"""Column -> Column expressions built only from Spark's built-in functions."""

from fleetpulse.functions.numbers import (
    fixed2_text,
    is_finite,
    lenient_long,
    round2,
    round2_decimal,
    text_to_double,
)
from fleetpulse.functions.text import is_present, is_valid_sample
from fleetpulse.functions.timecols import floor_time, from_epoch_millis, to_utc_millis, utc_date

__all__ = [
    "fixed2_text",
    "floor_time",
    "from_epoch_millis",
    "is_finite",
    "is_present",
    "is_valid_sample",
    "lenient_long",
    "round2",
    "round2_decimal",
    "text_to_double",
    "to_utc_millis",
    "utc_date",
]
