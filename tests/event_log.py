"""Read physical plans and execution metrics from the test session's Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)


class SessionActivity:
    """Query plans and metrics logged by the session since this object was created."""

    def __init__(self, spark: SparkSession):
        self._listeners = spark.sparkContext._jsc.sc().listenerBus()
        (self._log,) = Path(
            spark.sparkContext.getConf().get("spark.eventLog.dir")
        ).glob("local-*")
        self._listeners.waitUntilEmpty()
        self._start = self._log.stat().st_size

    def _events(self, event_type: str) -> list[dict]:
        self._listeners.waitUntilEmpty()
        with self._log.open("rb") as log:
            log.seek(self._start)
            complete_lines = [
                line
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ]
        return [
            json.loads(line)
            for line in complete_lines
            if event_type.encode() in line[:100]
        ]

    def _planned(self) -> list[dict]:
        return [
            node
            for event in self._events("SQLExecutionStart")
            for node in _iter_plan_nodes(event["sparkPlanInfo"])
        ]

    def scans_of(self, column: str) -> int:
        """Count the file scans that read ``column`` across all plans."""
        return sum(
            f"{column}:" in node["metadata"].get("ReadSchema", "")
            for node in self._planned()
        )

    def operators(self) -> set[str]:
        """Return the physical operator names in all plans, including writes and micro-batches."""
        return {node["nodeName"] for node in self._planned()}

    def shuffled_rows_per_task(self) -> list[int]:
        """Return the number of shuffle records read by each task."""
        metrics = [
            event["Task Metrics"]
            for event in self._events("TaskEnd")
            if "Task Metrics" in event
        ]
        return [task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics]

    def shuffled_bytes(self) -> int:
        """Return the total uncompressed shuffle write size in bytes."""
        stages = [event["Stage Info"] for event in self._events("StageCompleted")]
        return sum(
            int(acc["Value"])
            for stage in stages
            for acc in stage["Accumulables"]
            if acc["Name"] == "data size"
        )

    def files_read(self) -> int:
        """Return the number of files scanned after pruning."""
        metrics = [metric for node in self._planned() for metric in node["metrics"]]
        accumulator_ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == "number of files read"
        }
        updates = [
            update
            for event in self._events("DriverAccumUpdates")
            for update in event["accumUpdates"]
        ]
        return sum(
            value
            for accumulator_id, value in updates
            if accumulator_id in accumulator_ids
        )
