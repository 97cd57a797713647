"""Contact masks applied to orders before they are stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every run of 11 digits, found left to right without overlap: keep the first
# three and the last four digits and hide the four in between.
PHONE_PATTERN = r"(\d{3})\d{4}(\d{4})"
PHONE_REPLACEMENT = "$1****$2"


def mask_name(name: Column) -> Column:
    """First character followed by ``**``; empty gives ``**``, null stays null."""
    return F.concat(F.substring(name, 1, 1), F.lit("**"))


def mask_phone(phone: Column) -> Column:
    """Hide digits 4 to 7 of every 11-digit run; other text is unchanged."""
    return F.regexp_replace(phone, PHONE_PATTERN, PHONE_REPLACEMENT)
