"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from starloom.operators.joins import lookup
from starloom.session import materialized, scratch_table


def sample_training_data(
    examples: DataFrame, max_rows: int, max_bytes: int, per_label: int | None = None
) -> pa.Table:
    """Collect at most ``max_rows`` distinct rows whose ``text`` totals at most ``max_bytes``.

    Rows are sampled by a hash of ``text`` and ``label``, so the sample and its order are independent of
    partitioning, and duplicates do not make a text more likely to be selected. Texts are never truncated;
    any text larger than a tenth of ``max_bytes`` is skipped. With ``per_label``, the sample is stratified:
    labels are sampled round-robin until each has about that many rows.
    """
    hashed = examples.withColumn("draw", xxhash64("text", "label"))
    candidates = hashed.select(
        "draw", "label", zeroifnull(octet_length("text")).alias("size")
    )
    candidates = candidates.filter(col("size") <= max_bytes // 10).distinct()
    if per_label:
        ranked = _rank_within_label(materialized(candidates), per_label, max_rows)
    else:
        ranked = candidates.orderBy("draw").limit(max_rows).withColumn("turn", lit(0))
    in_budget = ranked.withColumn(
        "fits", F.sum("size").over(Window.orderBy("turn", "draw")) <= max_bytes
    ).filter("fits")

    with scratch_table(in_budget.select("draw", "turn")) as sampled_keys:
        sampled_rows = hashed.join(broadcast(sampled_keys), "draw")
        deduplicated = sampled_rows.groupBy("turn", "draw").agg(
            F.min(struct(*examples.columns)).alias("row")
        )
        sample = deduplicated.select("turn", "draw", "row.*").toArrow()
    return (
        sample.sort_by([("turn", "ascending"), ("draw", "ascending")])
        .select(examples.columns)
        .combine_chunks()
    )


def _rank_within_label(
    candidates: DataFrame, per_label: int, max_rows: int
) -> DataFrame:
    """Return the lowest-hash candidates for each label, with their rank within the label as ``turn``.

    Hashes are uniform, so a candidate's rank can be estimated from its hash and the label's row count. Only
    the few candidates that pass this estimate are ranked, which avoids a full sort of a skewed label.
    """
    with_counts = lookup(
        candidates, materialized(candidates.groupBy("label").count()), "label", "inner"
    )
    estimated_ranks = with_counts.withColumn(
        "place", (col("draw") / 2.0**64 + 0.5) * col("count")
    )
    top_candidates = (
        estimated_ranks.filter(col("place") <= per_label)
        .orderBy("place", "draw")
        .limit(max_rows)
    )
    return top_candidates.withColumn(
        "turn", row_number().over(Window.partitionBy("label").orderBy("draw"))
    )
