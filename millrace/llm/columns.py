"""Column functions that run Python over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

#: What a worker process keeps for its next task, and the kinds that the present task uses.
_STATES: dict[type, tuple[Broadcast, object]] = {}
_USED: set[type] = set()
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Limits Arrow batches by bytes, as one document may outweigh thousands of others."""
    spark.conf.set(BATCH_BYTES, size)


def batch_function(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: DataType | str) -> Callable[..., Column]:
    """A column function from ``make``, which builds a task's own array function once per task."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = prepared(make)
        for batch in batches:
            yield convert(batch)

    return arrow_udf(run, returns)


def prepared(make: Callable[[], Callable]) -> Callable:
    """``make()``, after which the worker has dropped every state that it did not ask for."""
    _USED.clear()
    convert = make()
    for kind in _STATES.keys() - _USED:
        del _STATES[kind]
    return convert


def worker_state(kind: type, shared: Broadcast):
    """``kind(shared.value)``, built once per worker process and kept for its later tasks.

    A worker keeps only what its latest task used, so that it does not fill up.
    """
    _USED.add(kind)
    known = _STATES.get(kind)
    if known is None or known[0] is not shared:
        known = _STATES[kind] = (shared, kind(shared.value))
    return known[1]
