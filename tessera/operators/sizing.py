"""Size checks that decide between a broadcast and a shuffle join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast a lookup table of at most this many rows and bytes of text; larger tables are shuffled instead.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_TEXT_LIMIT = 128 * 2 ** 20


def at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; stops counting past the bound."""
    return df.limit(rows + 1).count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT, text: int = BROADCAST_TEXT_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its rows and the bytes of its texts are checked to be few, else
    unchanged (the join then shuffles both sides, and AQE may still broadcast at run time)."""
    lengths = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in df.schema.fields
               if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = F.sum(reduce(lambda a, b: a + b, lengths, F.lit(0).cast("long")))
    found = df.agg(F.count(F.lit(1)).alias("rows"), size.alias("text")).first()
    return F.broadcast(df) if found["rows"] <= rows and (found["text"] or 0) <= text else df
