"""Comma-separated text, parsed and written with built-in expressions.

A field is either a double-quoted run up to a comma or the end, in which a doubled quote stands
for one quote and commas are data, or any run of characters without a comma, kept exactly.  Quotes are removed on reading
and an empty field is NULL.  Writing quotes every value that holds a comma, a quote, a line
break, surrounding blanks, or is empty, so that empty text and NULL stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matched against ',' + line: every field is a comma followed by a quoted run or by the
# unquoted text up to the next comma (group 1), so empty leading fields are kept.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'
# An optional minus and decimal digits; the 64-bit range is checked by try_cast.
BIGINT_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: Column | str) -> Column:
    """Array of the raw (still quoted) fields of a line; an empty line is one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), F.lit(1))


def csv_field(raw_field: Column) -> Column:
    """Unquote one raw field; an empty field becomes NULL."""
    quoted = raw_field.startswith('"') & raw_field.rlike(QUOTED_PATTERN)
    unq = F.when(
        quoted,
        F.replace(F.substring(raw_field, F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(raw_field)
    return F.nullif(unq, F.lit(""))


def csv_values(line: Column | str) -> Column:
    """Array of the unquoted values of a line (NULL for empty fields), one lambda for all.

    In a line without a quote every comma separates fields, so it is split without the pattern."""
    plain = F.transform(F.split(_col(line), ",", -1), lambda field: F.nullif(field, F.lit("")))
    return F.when(~_col(line).contains('"'), plain).otherwise(F.transform(csv_fields(line), csv_field))


def is_bigint_text(text: Column) -> Column:
    """True when the text is NULL or an optional minus and digits within the 64-bit range."""
    return text.isNull() | (text.rlike(BIGINT_PATTERN) & text.try_cast("bigint").isNotNull())


def quote_csv_value(value: Column | str) -> Column:
    """Text of one field for writing: NULL becomes an empty field, risky text is quoted."""
    c = _col(value).cast("string")
    needs_quotes = c.rlike(r'[,"\r\n]') | c.rlike(r"^\s") | c.rlike(r"\s\z") | (c == "")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_line(columns: list[Column | str]) -> Column:
    """One CSV line from the given columns."""
    return F.concat_ws(",", *[quote_csv_value(c) for c in columns])
