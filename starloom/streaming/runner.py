"""Run a file stream through a ``foreachBatch`` function, checkpointing alongside the job's tables.

Late rows must never be dropped, so a watermark cannot be used to evict state from a state store. The
jobs keep their state in tables instead, versioned by batch ID: a batch that is replayed after a
failure skips the writes it already completed and performs only the remaining ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the stream
            processes all available files and then stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    pace: TriggerConfig,
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in ``job_dir``."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
