"""Embeddings as whole numbers, so that sums, products and ties are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOUND = ("vec_id is not null and size(embedding) > 0 and "
         "forall(embedding, x -> x is not null and abs(x) < double('inf'))")


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and whole: floor(scale * x) for each component x; other columns are ignored.

    Vectors that are null, empty, or hold null or non-finite components are left out.
    """
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding")).where(SOUND)
    return sound.selectExpr("vec_id", f"transform(embedding, x -> floor({scale}D * x)) as whole")


def common_size(vectors: DataFrame) -> int:
    """The number of components that most vectors have (the smaller one of equals); 0 for an empty table."""
    sizes = vectors.groupBy(F.size("whole").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sizes["size"] if sizes else 0


def rows_of(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of equally long lists as a matrix with one row for each list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def lists_of(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))
