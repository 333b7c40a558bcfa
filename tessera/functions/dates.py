"""Purchase-date parsing.

A purchase date is written month, day, four-digit year, all separated by '-' or all by
'/', with one or two digits for month and day and nothing else around it.  The text must
also name a real calendar day.  The regular expressions gate the exact shape (Spark's
'yyyy' would otherwise accept longer years), and ``try_to_date`` checks the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes of the two accepted spellings; \z anchors at the very end of the text.
DASH_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
SLASH_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DASH_FORMAT = "M-d-yyyy"
SLASH_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_purchase_date(text: Column | str) -> Column:
    """Month-day-year with dashes, else with slashes; NULL when neither fits."""
    t = _col(text)
    return (F.when(t.rlike(DASH_PATTERN), F.try_to_date(t, DASH_FORMAT))
            .when(t.rlike(SLASH_PATTERN), F.try_to_date(t, SLASH_FORMAT)))


def date_format_class(text: Column | str) -> Column:
    """'DASH', 'SLASH', 'MISSING' (NULL) or 'INVALID' for a purchase-date text."""
    t = _col(text)
    parsed_dash = F.try_to_date(t, DASH_FORMAT)
    parsed_slash = F.try_to_date(t, SLASH_FORMAT)
    return (F.when(t.isNull(), F.lit("MISSING"))
            .when(t.rlike(DASH_PATTERN) & parsed_dash.isNotNull(), F.lit("DASH"))
            .when(t.rlike(SLASH_PATTERN) & parsed_slash.isNotNull(), F.lit("SLASH"))
            .otherwise(F.lit("INVALID")))


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
