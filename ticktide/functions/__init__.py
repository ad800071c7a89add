"""Column expressions shared by all operators."""

from ticktide.functions.columns import (
    after_tax,
    epoch_to_ntz,
    file_epoch,
    line_cost,
    local_time,
    parse_grouped_int,
    redemption_margin,
    round_half_up,
)

__all__ = [
    "after_tax",
    "epoch_to_ntz",
    "file_epoch",
    "line_cost",
    "local_time",
    "parse_grouped_int",
    "redemption_margin",
    "round_half_up",
]
