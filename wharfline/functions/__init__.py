"""Column expressions shared by the loaders and reports."""

from wharfline.functions.clock import cycle_of, wall_time, wall_date
from wharfline.functions.coercion import coerce_field, field_is_valid, whole_number

__all__ = [
    "coerce_field",
    "cycle_of",
    "field_is_valid",
    "wall_date",
    "wall_time",
    "whole_number",
]
