"""Scalar column helpers shared by the models (all built-in Spark expressions)."""

from caregrid.functions.keys import surrogate_key
from caregrid.functions.numeric import ratio, rounded, rounded_ratio, to_money, to_total_money
from caregrid.functions.timefns import month_start, minute_boundaries, to_day

__all__ = ["surrogate_key", "ratio", "rounded", "rounded_ratio", "to_money", "to_total_money",
           "month_start", "minute_boundaries", "to_day"]
