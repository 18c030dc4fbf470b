"""Embeddings as whole numbers, on which scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, vector_column: str, multiple_of: int = 1) -> tuple[DataFrame, int]:
    """Each component as ``floor(scale * x)``, and the common length of all vectors.

    Rows whose vector is null, empty or holds a null or non-finite component are left
    out.  Shorter vectors are filled up with zeros to the longest, and all to a multiple
    of ``multiple_of``.
    """
    vector = F.col(vector_column)
    good = rows.where((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    longest = good.agg(F.max(F.size(vector))).first()[0] or 1
    length = -(-longest // multiple_of) * multiple_of
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    filled = F.when(F.size(vector) == length, numbers).otherwise(
        F.concat(numbers, F.array_repeat(F.lit(0).cast("long"), length - F.size(vector)))
    )
    return good.withColumn(vector_column, filled), length


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def exact(length: int, *matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in a type whose products and squared differences over ``length`` components are exact.

    That is ``float64``, which multiplies fast, or Python's integers for very large components.
    """
    most = max((int(abs(int(f(m)))) for m in matrices if m.size for f in (np.min, np.max)), default=0)
    kind = np.float64 if 4 * length * most * most < 1 << 53 else object
    return [m.astype(kind) for m in matrices]


def packed(m: np.ndarray) -> bytes:
    """Integers in the smallest type that holds them, whose code comes first."""
    for kind in "bhiq":
        if not m.size or (np.iinfo(kind).min <= m.min() and m.max() <= np.iinfo(kind).max):
            return kind.encode() + m.astype(kind).tobytes()
    raise OverflowError("integers of more than 64 bits")


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, data[:1].decode(), offset=1).astype(np.int64)
