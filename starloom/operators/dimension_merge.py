"""Merge a full extract into a slowly changing dimension (SCD).

Active versions are matched to extract rows by natural key, and the first matching rule sets the action:

=============  ================================  ======================================================
``open``       the member has no active version  insert a new version, even for a returning member
``close``      the member is not in the extract  close the version
``overwrite``  a text attribute changed          update text, parent and start date in place (Type 1)
``version``    the parent's version changed      close the version and insert a new one (Type 2)
``keep``       otherwise                         leave the version unchanged
=============  ================================  ======================================================

Changes to or from null do not count as changes. Parents are compared by surrogate key, not natural key,
so a new parent version cascades down the hierarchy when parents are merged first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from starloom.functions.compare import any_field_changed
from starloom.model import Entity
from starloom.operators.joins import lookup
from starloom.operators.keys import with_surrogate_keys
from starloom.operators.rows import get_latest_rows, union_all

_CLOSE_CONDITION = "action IN ('close', 'version')"


def get_version_keys(active: DataFrame, dimension: Entity) -> DataFrame:
    """Map natural keys to surrogate keys, aliased as foreign key columns; ``active`` has one row per id."""
    return active.selectExpr(
        f"source_id AS {dimension.id_column}", f"id_sk AS {dimension.key_column}"
    )


def get_latest_active_keys(versions: DataFrame, dimension: Entity) -> DataFrame:
    """Map keys as in ``get_version_keys``, taking the highest surrogate key if an id has multiple active versions."""
    latest_keys = (
        versions.filter("active_flag")
        .groupBy("source_id")
        .agg(F.max("id_sk").alias("id_sk"))
    )
    return get_version_keys(latest_keys, dimension)


def resolve_parents(
    extract: DataFrame, dimension: Entity, parent_keys: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``source_id``, ``row_id`` and a ``new`` struct of its text attributes and active parent key."""
    if dimension.parent:
        extract = lookup(extract, parent_keys, dimension.parent.id_column)
    return extract.selectExpr(
        "id AS source_id",
        "row_id",
        f"struct({', '.join(_attribute_columns(dimension))}) AS new",
    )


def merge_extract(
    active: DataFrame,
    resolved: DataFrame,
    dimension: Entity,
    now: Column,
    after: Column,
) -> DataFrame:
    """Apply an extract to the active versions and return them along with any newly opened versions.

    Args:
        active: The active versions, one per id. Closed versions are not part of the merge.
        resolved: The output of ``resolve_parents``. Only the latest row per id is used.
        dimension: The entity being merged.
        now: The run timestamp, used as the close date of old versions and the start date of new ones.
        after: The surrogate key high-water mark, at least as large as every key in the full dimension.
    """
    classified = _with_action(_pair_with_active_versions(active, resolved), dimension)
    updated_versions = _revised(classified.filter("old IS NOT NULL"), dimension, now)
    new_versions = _open_versions(
        classified.filter("action IN ('open', 'version')"), dimension, now, after
    )
    return updated_versions.union(new_versions.selectExpr(*active.columns))


def merge_with_placeholders(
    active: DataFrame,
    resolved: DataFrame,
    dimension: Entity,
    now: Column,
    after: Column,
    named: DataFrame,
) -> DataFrame:
    """Merge as in ``merge_extract``, adding placeholders so that every id in ``named`` has an active version.

    A placeholder (inferred member) has null text attributes, no parent, and ``inferred_ts`` set. It stays
    active until its member appears in an extract, which overwrites the placeholder and sets ``filled_ts``.
    """
    # Deduplicate the referenced ids first, because the pairing aggregation sorts all of its input rows.
    referenced_ids = (
        named.toDF("source_id").distinct().withColumn("is_named", lit(True))
    )
    paired = _pair_with_active_versions(
        active,
        union_all([resolved, referenced_ids]),
        expr("any(is_named) IS TRUE AS is_named"),
    )
    is_placeholder = expr("old.inferred_ts IS NOT NULL AND old.filled_ts IS NULL")
    should_fill = is_placeholder & isnotnull("new")
    classified = _with_action(paired, dimension).withColumns(
        {
            "action": when(should_fill, "overwrite")
            .when(is_placeholder, "keep")
            .otherwise(col("action")),
            "old": when(should_fill, col("old").withField("filled_ts", now)).otherwise(
                col("old")
            ),
        }
    )
    members_to_open = classified.filter(
        "action IN ('open', 'version') OR action = 'close' AND is_named"
    )
    with_inferred_ts = members_to_open.withColumn(
        "inferred_ts", when(isnull("new"), now)
    )
    updated_versions = _revised(classified.filter("old IS NOT NULL"), dimension, now)
    return union_all(
        [
            updated_versions,
            _open_versions(with_inferred_ts, dimension, now, after, "inferred_ts"),
        ]
    )


def classify_versions(
    active: DataFrame, resolved: DataFrame, dimension: Entity
) -> DataFrame:
    """Return each active version as an ``old`` struct with its latest extract row and ``action``; ids may repeat."""
    return _with_action(
        lookup(
            _pack_active_versions(active),
            get_latest_rows(resolved, ["source_id"]),
            "source_id",
        ),
        dimension,
    )


def merge_into_damaged(
    active: DataFrame,
    resolved: DataFrame,
    dimension: Entity,
    now: Column,
    after: Column,
) -> DataFrame:
    """Merge as in ``merge_extract``, allowing for multiple active versions per id.

    Each version is handled independently. A member gets a new version only if none remains active.
    """
    classified = classify_versions(active, resolved, dimension)
    still_active_ids = (
        classified.filter(f"NOT {_CLOSE_CONDITION}").select("source_id").distinct()
    )
    members_to_open = get_latest_rows(resolved, ["source_id"]).join(
        still_active_ids, "source_id", "anti"
    )
    new_versions = _open_versions(members_to_open, dimension, now, after)
    return _revised(classified, dimension, now).union(
        new_versions.selectExpr(*active.columns)
    )


def _attribute_columns(dimension: Entity) -> list[str]:
    return [*dimension.link_keys, *dimension.texts]


def _pack_active_versions(active: DataFrame) -> DataFrame:
    return active.selectExpr("source_id", "struct(*) AS old")


def _pair_with_active_versions(
    active: DataFrame, resolved: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Pair each id's latest extract row with its active version, using one aggregation and a single shuffle."""
    grouped = union_all([_pack_active_versions(active), resolved]).groupBy("source_id")
    return grouped.agg(
        expr("any_value(old, true) AS old"),
        expr("max_by(new, row_id) AS new"),
        *extra_aggs,
    )


def _with_action(paired: DataFrame, dimension: Entity) -> DataFrame:
    action = (
        when(isnull("old"), "open")
        .when(isnull("new"), "close")
        .when(any_field_changed("old", "new", dimension.texts), "overwrite")
        .when(any_field_changed("old", "new", dimension.link_keys), "version")
        .otherwise("keep")
    )
    return paired.withColumn("action", action)


def _revised(classified: DataFrame, dimension: Entity, now: Column) -> DataFrame:
    updates = {
        **{
            name: f"if(action = 'overwrite', new.{name}, old.{name})"
            for name in _attribute_columns(dimension)
        },
        "start_date": "if(action = 'overwrite', now, old.start_date)",
        "close_date": f"if({_CLOSE_CONDITION}, now, old.close_date)",
        "active_flag": f"NOT {_CLOSE_CONDITION}",
    }
    columns = [
        f"{updates.get(name, f'old.{name}')} AS {name}"
        for name in classified.schema["old"].dataType.names
    ]
    return classified.withColumn("now", now).selectExpr(*columns)


def _open_versions(
    members: DataFrame,
    dimension: Entity,
    now: Column,
    after: Column,
    *passthrough_columns: str,
) -> DataFrame:
    versions = members.withColumn("now", now).selectExpr(
        "source_id",
        "new.*",
        "now AS start_date",
        "CAST(NULL AS timestamp_ntz) AS close_date",
        "true AS active_flag",
        "now AS created_ts",
        *(f"new.{key} AS created_parent_sk" for key in dimension.link_keys),
        *passthrough_columns,
    )
    return with_surrogate_keys(versions, ["source_id"], after)
