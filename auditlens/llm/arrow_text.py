"""Arrow helpers shared by the operators that read whole texts.

Spark hands a task its rows as Arrow batches.  The operators work on slices
of a batch whose texts stay under a byte budget, so a run of very long
documents costs more slices, not more memory.  Only ``doc_id`` and ``text``
are read: other columns of the input, whatever their names, play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
_RESOURCES: dict[str, object] = {}


def per_worker(key: str, build: Callable[[], object]) -> object:
    """A model or automaton kept by a Python worker for its later tasks; one at a time."""
    if key not in _RESOURCES:
        _RESOURCES.clear()
        _RESOURCES[key] = build()
    return _RESOURCES[key]


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(ids, texts) pieces of a batch; null texts become empty ones."""
    texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.column(0).slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and the offsets where each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def map_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array, pa.Array], dict]],
              schema: str, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Applies a per-slice function to (doc_id, text) inside the tasks.

    ``start`` runs once per task and returns the function, which takes ids
    and texts and returns the output columns by position.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for ids, texts in slices(batch, max_bytes):
                yield pa.RecordBatch.from_pydict(step(ids, texts))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(run, schema))
