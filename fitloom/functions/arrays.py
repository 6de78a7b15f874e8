"""Vectorised conversion of row batches between Spark and NumPy, with no per-value Python loops."""

import io
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat
from pyspark.sql.types import ArrayType

from fitloom.cluster import settle_worker, ship_package
from fitloom.errors import InputError
from fitloom.functions.expressions import quote


def assemble_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate numeric and array columns, in order, into a single array column."""
    exprs = [col(quote(name)) for name in columns]
    array_flags = [isinstance(df.schema[name].dataType, ArrayType) for name in columns]
    if not any(array_flags):
        return F.array(*(expr.cast("double") for expr in exprs))
    parts = [
        expr if is_array else F.array(expr.cast("double"))
        for expr, is_array in zip(exprs, array_flags)
    ]
    return parts[0] if len(parts) == 1 else concat(*parts)


def to_vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    lengths = pc.min_max(pc.list_value_length(lists)).as_py()
    if lists.null_count or lengths["min"] != lengths["max"]:
        raise InputError("Array features must be present and equally long in every row")
    return to_vector(pc.list_flatten(lists)).reshape(len(lists), lengths["max"] or 0)


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with the first axis as rows and the remaining axes as nested lists."""
    result = pa.array(values.ravel())
    for axis in range(values.ndim - 1, 0, -1):
        n_lists = int(np.prod(values.shape[:axis]))
        result = pa.ListArray.from_arrays(
            np.arange(n_lists + 1, dtype=np.int32) * values.shape[axis], result
        )
    return result


def to_ragged_list_array(
    parent_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.Array:
    """Group ``values`` into lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def pack_arrays(*arrays: np.ndarray | float) -> bytes:
    """Serialise arrays and scalars into a single compressed binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def unpack_arrays(content: bytes) -> list:
    """Deserialise the output of ``pack_arrays``."""
    n_bytes, arrays = int.from_bytes(content[:8]), []
    buffer = io.BytesIO(pa.decompress(content[8:], n_bytes, "zstd", asbytes=True))
    while buffer.tell() < n_bytes:
        arrays.append(np.load(buffer))
    return [array if array.ndim else array.item() for array in arrays]


def map_batches(
    df: DataFrame, function: Callable[[Iterator], Iterator], schema
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    ship_package(df.sparkSession)

    def apply(batches: Iterator) -> Iterator:
        settle_worker()
        return function(batches)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], function: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Run ``applyInArrow`` with this package available on the executors. Group sizes must be bounded."""
    ship_package(df.sparkSession)

    def apply(group):
        settle_worker()
        return function(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def apply_batch_udf(
    function: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``function`` to batches of ``column`` as an Arrow UDF."""
    ship_package(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        settle_worker()
        return function(values)

    return arrow_udf(apply, result_type)(column)


def apply_matrix_udf(
    function: Callable[[np.ndarray], np.ndarray], vector: Column, result_type: str
) -> Column:
    """Apply ``function`` to each batch as a NumPy matrix. Rows with null or non-finite values return null."""

    def apply(lists: pa.Array) -> pa.Array:
        is_valid = to_vector(lists.is_valid()).copy()
        matrix = to_matrix(lists.drop_null())
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid[is_valid.copy()] = is_finite
        if not is_valid.any():
            return pa.nulls(len(lists))
        if is_valid.all():
            return to_list_array(function(matrix))
        return to_list_array(function(matrix[is_finite])).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return apply_batch_udf(apply, vector, result_type)


def expit(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def class_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert per-class scores, or the log odds of the positive class in the binary case, to probabilities."""
    if scores.shape[-1] == 1:
        scores = np.concatenate([np.zeros_like(scores), scores], axis=-1)
    return softmax(scores)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, trading some precision for speed."""
    origin = y.mean(axis=0)
    x, y = x - origin, y - origin
    x_augmented = np.column_stack([x, np.einsum("ij,ij->i", x, x), np.ones(len(x))])
    y_augmented = np.column_stack(
        [-2 * y, np.ones(len(y)), np.einsum("ij,ij->i", y, y)]
    )
    sq_distances = x_augmented @ y_augmented.T
    return np.maximum(sq_distances, 0, out=sq_distances)


def chunks(n_rows: int, size: int) -> Iterator[slice]:
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, n_rows, size))
