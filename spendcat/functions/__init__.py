"""Column expressions built only from Spark's native functions."""

from spendcat.functions.parsing import parse_amount, parse_date, utc_date
from spendcat.functions.text import ascii_upper, contains_any, currency, keyword_hits

__all__ = [
    "ascii_upper",
    "contains_any",
    "currency",
    "keyword_hits",
    "parse_amount",
    "parse_date",
    "utc_date",
]
