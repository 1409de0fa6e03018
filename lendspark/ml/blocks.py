"""Rows packed into matrices, for fits that pass over them many times.

Handing feature arrays to Python row by row costs more than a fit's own arithmetic. Rows are
therefore packed once, an Arrow batch to a block, and every pass reads the blocks. Most
features are indicators, so a compressed block is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "rows int, width int, data binary"


def pack_rows(df: DataFrame, features: str, *numbers: Column, dtype: str = "float64") -> DataFrame:
    """Blocks of ``df`` in its partitions: a row's features, then its ``numbers``, all as ``dtype``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                values = np.asarray(batch.column(0).flatten()).reshape(n, -1)
                rest = [c.to_numpy(zero_copy_only=False)[:, None] for c in batch.columns[1:]]
                block = np.hstack([values, *rest], dtype=dtype, casting="unsafe")
                data = pa.compress(block.tobytes(), codec="lz4", asbytes=True)
                yield pa.RecordBatch.from_pydict({"rows": pa.array([n], pa.int32()), "data": [data],
                                                  "width": pa.array([block.shape[1]], pa.int32())}).select(
                                                      ["rows", "width", "data"])

    columns = [F.col(features).cast("array<double>"), *[c.cast("double") for c in numbers]]
    return df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(pack, BLOCK_SCHEMA)


def unpack(block, dtype: str = "float64") -> np.ndarray:
    """The matrix of a block."""
    size = block["rows"] * block["width"] * np.dtype(dtype).itemsize
    data = pa.decompress(bytes(block["data"]), decompressed_size=size, codec="lz4", asbytes=True)
    return np.frombuffer(data, dtype=dtype).reshape(block["rows"], block["width"])
