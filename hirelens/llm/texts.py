"""Running a Python function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handed to the function at once; a longer text comes alone.
SLICE_BYTES = 4_000_000


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of consecutive runs holding about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]]) if len(runs) else np.empty(0, int)
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(runs)]):
        yield start, stop - start


def per_text(docs: DataFrame, digest: Callable[[list[str]], list[tuple]], columns: str) -> DataFrame:
    """``doc_id`` and the ``columns`` (as DDL) that ``digest`` gives for each text.

    ``digest`` gets a list of texts, NULL as the empty text, and returns one
    tuple for each.  No row moves between tasks, repeated rows stay, and other
    columns of ``docs`` are not read.
    """
    kept = docs.select("doc_id", "text")
    schema = StructType([kept.schema["doc_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            ids, texts = batch.columns
            for start, count in slices(texts):
                rows = digest([t or "" for t in texts.slice(start, count).to_pylist()])
                values = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([ids.slice(start, count), *values], schema=arrow)

    return kept.mapInArrow(run, schema)
