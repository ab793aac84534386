"""Helpers for running streaming queries with the ``availableNow`` trigger."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# PySpark starts its callback server on the first foreachBatch call, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    _log.info("caught up: %s", checkpoint_dir)


def run_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch(rows, step)`` per available micro-batch. A restart may replay the last one."""
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    run_available_now(writer, checkpoint_dir)


def upsert_aggregate(
    warehouse: Warehouse, table_name: str, aggregate: DataFrame
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation into a table and return the table's rows."""
    table = warehouse.table(table_name)

    def upsert_batch(updated_rows: DataFrame, step: int) -> None:
        if any(version.step == step for version in table.versions()):
            # Spark commits state only when the micro-batch is consumed, so consume it even if already written.
            updated_rows.write.format("noop").mode("append").save()
        table.write(step, updated_rows)

    run_foreach_batch(
        aggregate, warehouse.progress_folder(table_name), upsert_batch, mode="update"
    )
    return table.read()
