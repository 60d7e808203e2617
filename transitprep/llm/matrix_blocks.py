"""Tables of whole-number vectors kept as blocks: one row holds some thousand vectors as a matrix.

Tasks multiply a block at once instead of going through its vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitprep.io import write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2 << 20


def finite(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def store_blocks(vectors: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store (id long, label long, vector array<long>) as blocks below ``path``; also returns the longest vector's length.

    Within a block the rows stand by id.  Shorter vectors are filled up with zeros.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = vectors.select("id", "label", "vector")
    return write_table(rows.mapInArrow(_blocks(width), "ids binary, labels binary, matrix binary"), path), width


def _blocks(width: int):
    capacity = max(1, BLOCK_BYTES // (8 * max(width, 1)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, capacity):
                part = batch.slice(start, capacity)
                held.append(part)
                size += part.num_rows
                if size >= capacity:
                    yield pack(pa.Table.from_batches(held), width)
                    held, size = [], 0
        if size:
            yield pack(pa.Table.from_batches(held), width)

    return packed


def pack(rows: pa.Table, width: int) -> pa.RecordBatch:
    """Rows of (id, label, vector) as one block."""
    ids, labels = (rows.column(i).to_numpy().astype(np.int64) for i in (0, 1))
    vectors = rows.column(2).combine_chunks()
    vectors = vectors if isinstance(vectors, pa.Array) else pa.concat_arrays(vectors.chunks)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return pa.RecordBatch.from_pydict({name: pa.array([part[order].tobytes()], pa.binary())
                                       for name, part in (("ids", ids), ("labels", labels), ("matrix", matrix))})


def unpacked(ids: bytes, labels: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids, labels and vectors."""
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(labels, np.int64), np.frombuffer(matrix, np.int64).reshape(len(ids), -1)
