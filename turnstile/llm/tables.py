"""Intermediate tables in the session's shared work folder, and texts as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from turnstile import workspace

BATCH_BYTES = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what led to them.
    """
    folder = workspace.new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_with(df: DataFrame, purpose: str, **measures) -> tuple[DataFrame, dict]:
    """:func:`stored`, and aggregates of the written rows taken while writing."""
    seen = Observation()
    table = stored(df.observe(seen, *[column.alias(name) for name, column in measures.items()]), purpose)
    return table, seen.get


def map_texts(df: DataFrame, columns: list[str], schema: str, function: Callable[..., pa.RecordBatch],
              tool: Callable[[], object] | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``function`` over Arrow batches of ``columns``, the text last.

    A call gets about ``batch_bytes`` of text, or one longer text, so memory
    depends on the longest text and not on how many rows Spark sends at once.
    With ``tool``, each task makes one and passes it along; it goes with the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = (tool(),) if tool else ()
        for batch in batches:
            for part in text_parts(batch, batch_bytes):
                yield function(part, *more)
        del more
        pa.default_memory_pool().release_unused()

    return df.select(*[F.col(c) for c in columns]).mapInArrow(run, schema)


def text_parts(batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``batch_bytes`` in the last column."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes) // batch_bytes
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
