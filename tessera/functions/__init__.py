"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from tessera.functions.dates import parse_iso_date, is_iso_date
from tessera.functions.money import is_number_text, parse_decimal_text, round_to_decimal, fits_decimal
from tessera.functions.text import over_limit, fit_to_limit

__all__ = [
    "parse_iso_date", "is_iso_date", "is_number_text", "parse_decimal_text", "round_to_decimal",
    "fits_decimal", "over_limit", "fit_to_limit",
]
