"""Column expressions shared by the analyses."""

from tessera.functions.numbers import (
    MONEY,
    TOTAL_MONEY,
    TOTAL_UNITS,
    UNITS,
    percent,
    percent_2dp,
    round_half_away,
    text_whole_number,
    whole_units,
)

__all__ = [
    "MONEY",
    "TOTAL_MONEY",
    "TOTAL_UNITS",
    "UNITS",
    "percent",
    "percent_2dp",
    "round_half_away",
    "text_whole_number",
    "whole_units",
]
