"""Column expressions shared by the operators (all built-in Spark functions)."""

from hirelens.functions.columns import (
    blank,
    day_diff,
    flag_loose,
    flag_strict,
    flag_three_way,
    flag_true_or_null,
    half_up_ratio,
    month_label,
    month_short_label,
    nonblank,
    nullif_blank,
    round_half_even,
    spread_key,
    trim_space,
    utc_day,
    utc_day_of_text,
    utc_ts,
    LOOSE_TRUE,
)

__all__ = [
    "blank", "day_diff", "flag_loose", "flag_strict", "flag_three_way", "flag_true_or_null",
    "half_up_ratio", "month_label", "month_short_label", "nonblank", "nullif_blank", "round_half_even", "spread_key",
    "trim_space", "utc_day", "utc_day_of_text", "utc_ts", "LOOSE_TRUE",
]
