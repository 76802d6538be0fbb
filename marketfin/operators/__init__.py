"""Distributed building blocks used by several jobs."""

from marketfin.operators.dedup import first_row_per_key
from marketfin.operators.joins import left_join_spread_nulls
from marketfin.operators.ranking import (lower_quantile, lower_quantile_value,
                                         ranked_running_total)

__all__ = ["first_row_per_key", "left_join_spread_nulls", "lower_quantile",
           "lower_quantile_value", "ranked_running_total"]
