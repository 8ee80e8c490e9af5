"""Data quality checks for table constraints that are declared but not enforced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, length

from starloom.model import Entity
from starloom.operators.joins import lookup


def find_orphans(
    df: DataFrame, parent_keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows whose non-null foreign key has no match among the distinct keys in ``parent_keys``."""
    return lookup(df.dropna(subset=list(join_keys)), parent_keys, join_keys, "anti")


def find_length_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per string over the length limit, replacing text columns with ``column_name`` and ``char_count``."""
    lengths = df.withColumns({name: length(name) for name in entity.texts})
    non_text_columns = [name for name in df.columns if name not in entity.texts]
    return lengths.unpivot(
        non_text_columns, entity.texts, "column_name", "char_count"
    ).filter(f"char_count > {entity.max_chars}")


def find_constraint_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Return an extract's duplicate id and length violations; ``extent`` is the row or character count."""
    violations = find_duplicate_id_violations(
        df.groupBy("id").agg(count("*").alias("row_count"))
    )
    if not entity.texts:
        return violations
    return violations.union(
        find_length_violations(df, entity).selectExpr(
            "'too_long'", "id", "column_name", "char_count"
        )
    )


def find_duplicate_id_violations(id_counts: DataFrame) -> DataFrame:
    """Return duplicate id violations from a precomputed ``row_count`` per id."""
    duplicates = id_counts.filter("id IS NOT NULL AND row_count > 1")
    return duplicates.selectExpr(
        "'repeated_id' AS problem", "id", "'id' AS column_name", "row_count AS extent"
    )
