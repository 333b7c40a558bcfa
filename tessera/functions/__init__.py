"""Scalar column functions, built only from pyspark.sql.functions so they stay in codegen."""

from tessera.functions.codes import bounded_text_error, concat_key, prefix_code, suffix_code
from tessera.functions.csvtext import (csv_field, csv_fields, csv_line, csv_values,
                                       is_bigint_text, quote_csv_value)
from tessera.functions.dates import date_format_class, date_key, parse_purchase_date

__all__ = [
    "bounded_text_error", "concat_key", "csv_field", "csv_fields", "csv_line", "csv_values", "date_format_class",
    "date_key", "is_bigint_text", "parse_purchase_date", "prefix_code", "quote_csv_value",
    "suffix_code",
]
