"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from adrank.functions.days import (day_text, days_before, parse_day, raw_day_between,
                                   to_day, utc_instant, week_start)
from adrank.functions.metrics import ctr, ratio, wilson_lower_bound

__all__ = ["day_text", "days_before", "parse_day", "raw_day_between", "to_day",
           "utc_instant", "week_start", "ctr", "ratio", "wilson_lower_bound"]
