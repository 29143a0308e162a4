"""Date parsing rules for the raw feeds.

Strict parsing (the default) fails the job on an impossible date, as a typed
load would; lenient parsing reads such values as NULL. Blank text is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.cleanse import ColumnOrName, col

# Date-text formats of the feeds.
YEAR_FIRST = "yyyy-M-d"  # create and birth dates; one- or two-digit month and day
DAY_FIRST = "dd-MM-yyyy"  # product version starts and ends
INT_DATE = "yyyyMMdd"  # sales dates held as integers


def parse_date_text(text: ColumnOrName, fmt: str, strict: bool = True) -> Column:
    """Parse date text; NULL or blank text gives NULL."""
    c = col(text)
    parsed = F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)
    return F.when(F.trim(c) != F.lit(""), parsed)


def parse_int_date(value: ColumnOrName, strict: bool = True) -> Column:
    """A YYYYMMDD integer as a date.

    NULL when the value is NULL, 0, or its decimal text is not 8 characters
    long (negatives included). No range test: 20600101 stays.
    """
    text = col(value).cast("string")
    parsed = F.to_date(text, INT_DATE) if strict else F.try_to_date(text, INT_DATE)
    return F.when((text != F.lit("0")) & (F.length(text) == 8), parsed)


def is_valid_date_text(text: ColumnOrName, fmt: str) -> Column:
    """True when the text parses as a real calendar date in ``fmt``."""
    return F.try_to_date(col(text), fmt).isNotNull()
