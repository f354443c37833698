"""Column expressions: strict and lenient casts, surrogate keys, decoding, date parts."""

from cabflow.functions.columns import (
    NULL_KEY_TOKEN,
    PAYMENT_DESCRIPTIONS,
    cast_decimal,
    cast_int,
    cast_timestamp,
    coalesce_default,
    duration_seconds,
    hour_start,
    instant_to_local,
    local_to_instant,
    extract_date_parts,
    payment_type_description,
    percent_change,
    pickup_in_month,
    pickup_in_years,
    pickup_month,
    pickup_quarter,
    pickup_year,
    replace_text,
    round_half_up,
    safe_cast_int,
    surrogate_key,
    timestamp_text,
    year_quarter_label,
)

__all__ = [
    "NULL_KEY_TOKEN",
    "PAYMENT_DESCRIPTIONS",
    "cast_decimal",
    "cast_int",
    "cast_timestamp",
    "coalesce_default",
    "duration_seconds",
    "hour_start",
    "instant_to_local",
    "local_to_instant",
    "extract_date_parts",
    "payment_type_description",
    "percent_change",
    "pickup_in_month",
    "pickup_in_years",
    "pickup_month",
    "pickup_quarter",
    "pickup_year",
    "replace_text",
    "round_half_up",
    "safe_cast_int",
    "surrogate_key",
    "timestamp_text",
    "year_quarter_label",
]
