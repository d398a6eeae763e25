"""Assign per-key row numbers to a stream, across batches and restarts.

An update-mode aggregation provides the running row count per key, including the current batch. The batch's rows are
numbered backwards from that count, so the state store holds only one count per key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators import ordered
from stationflow.operators.joins import look_up
from stationflow.session import run_concurrently
from stationflow.sources.folders import Folder
from stationflow.streaming.running import Outputs, start_together


@dataclass(frozen=True)
class NumberedStream:
    """A stream whose ``rows`` are numbered from 1 per ``keys``. ``handle`` receives each batch and its load ID."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    handle: Callable[[DataFrame, str], object]


def start_row_numbering(
    specs: Mapping[str, NumberedStream],
    checkpoint: Folder,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Number the rows of several streams in one query. ``specs`` maps each row number column name to its stream."""

    def assign_row_numbers(name: str, outputs: Outputs) -> None:
        if name in outputs:
            spec = specs[name]
            reverse_row_number = ordered.running_sum(lit(1), backwards=True)
            df = ordered.scan(
                outputs[name], spec.keys, spec.order, **{name: reverse_row_number}
            )
            df = look_up(df, outputs[f"{name}_so_far"], spec.keys)
            spec.handle(
                df.withColumn(name, col("count") - col(name) + 1).drop("count"),
                outputs.load,
            )

    def process_batch(outputs: Outputs) -> None:
        run_concurrently(
            checkpoint.spark,
            *(partial(assign_row_numbers, name, outputs) for name in specs),
        )

    streams = {name: spec.rows for name, spec in specs.items()}
    streams |= {
        f"{name}_so_far": spec.rows.groupBy(*spec.keys).count()
        for name, spec in specs.items()
    }
    return start_together(
        streams, process_batch, checkpoint, trigger_interval, mode="update"
    )
