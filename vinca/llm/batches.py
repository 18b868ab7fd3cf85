"""Keep the memory of Python workers small: texts come in batches of bounded size,
and one operator's tables go when another's are needed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20

_TABLES: dict = {}


def small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, after setting the session's limit on the bytes of one
    Arrow batch to ``BATCH_BYTES``. Executor and worker each hold a batch or
    two, so thousands of long texts at once would cost both of them memory."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows


def worker_table(make: Callable, source):
    """``make(source)``, made once and kept for later tasks of this worker. Workers
    outlive a job's steps, so the table of the step before goes first."""
    if (make, source) not in _TABLES:
        _TABLES.clear()
        _TABLES[make, source] = make(source)
    return _TABLES[make, source]
