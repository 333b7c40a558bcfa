"""Cleaning the raw customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.spellings import conform_spellings
from tessera.plans.star import raw_table
from tessera.schemas import RAW_INTEGER_COLUMNS, RAW_NAMES


def conform_text_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw records with all spellings of a value that differ in case or outer blanks made one."""
    return conform_spellings(raw_table(spark, source_dir))


# --- the same result in SQL (DuckDB, input tables as views), used by the tests -----------

def _common_sql(column: str) -> str:
    trimmed = rf"regexp_replace({column}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
    return (f"first_value({trimmed}) OVER (PARTITION BY lower({trimmed}) ORDER BY n_{column} DESC, {trimmed} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {column}")


def _counted_sql(column: str) -> str:
    return rf"count(*) OVER (PARTITION BY regexp_replace({column}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS n_{column}"


_TEXTS = [c for c in RAW_NAMES if c not in RAW_INTEGER_COLUMNS]
CONFORM_TEXT_VALUES_SQL = f"""
SELECT {", ".join(_common_sql(c) if c in _TEXTS else c for c in RAW_NAMES)}
FROM (SELECT *, {", ".join(map(_counted_sql, _TEXTS))} FROM segmentation_raw)
"""
