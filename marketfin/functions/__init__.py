"""Column expressions shared by the jobs."""

from marketfin.functions.calendar import calendar_columns, date_key, utc_date
from marketfin.functions.numeric import (MONEY, amount, as_double, mean, mean_of,
                                         money, pct, plus, ratio, rounded, total,
                                         total_again)
from marketfin.functions.parse import (is_blank_id, parse_int, parse_number,
                                       parse_timestamp)

__all__ = [
    "MONEY", "amount", "as_double", "calendar_columns", "date_key", "is_blank_id", "mean",
    "mean_of", "money", "parse_int", "parse_number", "parse_timestamp", "pct", "plus",
    "ratio", "rounded", "total", "total_again", "utc_date",
]
