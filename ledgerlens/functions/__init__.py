"""Column expressions: bands, minute and hour buckets, amounts, hashes, URLs."""

from ledgerlens.functions.scalar import (
    HOUR_WINDOW_BINS,
    HOUR_WINDOW_START,
    VALUE_BAND_BOUNDS,
    first_address,
    floor_minute,
    hour_band,
    hour_label,
    hour_start,
    html_unescape,
    leading_zeros,
    parse_amount,
    round_score,
    significant,
    url_last_segment,
    url_method,
    utc_day,
    value_band,
)

__all__ = [
    "HOUR_WINDOW_BINS",
    "HOUR_WINDOW_START",
    "VALUE_BAND_BOUNDS",
    "first_address",
    "floor_minute",
    "hour_band",
    "hour_label",
    "hour_start",
    "html_unescape",
    "leading_zeros",
    "parse_amount",
    "round_score",
    "significant",
    "url_last_segment",
    "url_method",
    "utc_day",
    "value_band",
]
