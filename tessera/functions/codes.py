"""Short codes and keys derived from names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_code(name: Column | str, width: int = 1) -> Column:
    """The first ``width`` characters, upper-cased (Business -> B)."""
    return F.upper(F.substring(_col(name), 1, width))


def suffix_code(name: Column | str, width: int = 1) -> Column:
    """The last ``width`` characters, upper-cased, kept as text (cover3 -> '3')."""
    c = _col(name)
    return F.upper(F.substring(c, -width, width))


def concat_key(prefix: str, number: Column | str, sep: str = "-") -> Column:
    """A prefixed, unpadded sequence id such as IN-12."""
    return F.concat_ws(sep, F.lit(prefix), _col(number).cast("string"))


def bounded_text_error(value: Column | str, width: int, label: str) -> Column:
    """The value if it fits ``width`` characters, else a runtime error naming ``label``.

    Values are never cut or padded: an over-long value stops the write.
    """
    c = _col(value)
    return F.when(F.length(c) > width,
                  F.raise_error(F.concat(F.lit(f"{label} longer than {width} characters: "), c))
                  ).otherwise(c)
