"""Parsing of money and counts that arrive as untrusted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with at most two decimals: optional minus, digits, optional
# point followed by one or two digits.  Thousands separators, "N/A" and empty
# text do not qualify.
PLAIN_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"


def money(text: Column, precision: int = 16, scale: int = 2) -> Column:
    """DECIMAL(p, s) of a plain decimal text; null for anything else."""
    ok = F.coalesce(F.regexp(text, F.lit(PLAIN_MONEY)), F.lit(False))
    return F.when(ok, text.try_cast(f"decimal({precision},{scale})"))


def integer(text: Column) -> Column:
    """BIGINT of an integer text; null for anything else."""
    ok = F.coalesce(F.regexp(text, F.lit(PLAIN_INTEGER)), F.lit(False))
    return F.when(ok, text.try_cast("bigint"))
