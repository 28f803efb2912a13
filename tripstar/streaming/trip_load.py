"""Load stage rows into the fact in micro-batches as they arrive, with the
lenient rules.

Each micro-batch adds the placeholder zones it needs, drops rows that already
have a committed result (a replay after a crash), and is written and
committed as one load batch. The split into micro-batches therefore does not
change the final facts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.loader import LENIENT, eligibility
from tripstar.plans import loading
from tripstar.plans.warehouse import Warehouse
from tripstar.schemas import STAGE_SCHEMA


def load_micro_batch(wh: Warehouse, rows: DataFrame, at: datetime) -> None:
    batch = loading.freeze(wh, rows, "stream-batch")
    loading.add_zones_for(wh, batch, at)
    candidates = batch.where(eligibility(LENIENT))
    if wh.last_committed_batch() > 0:
        candidates = candidates.join(wh.results().select("stage_id"), "stage_id", "left_anti")
    loading.load_batch(wh, candidates, LENIENT, wh.next_batch_id(), at)


def run_trip_load(
    spark: SparkSession,
    wh: Warehouse,
    source_dir: str,
    checkpoint: str,
    at: datetime,
    files_per_trigger: int | None = None,
) -> None:
    """Load every stage file available in ``source_dir`` and stop (trigger availableNow).

    The warehouse must already hold the calendar and the code dimensions,
    with the lenient members seeded.
    """
    reader = spark.readStream.schema(STAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, epoch: load_micro_batch(wh, df, at))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
