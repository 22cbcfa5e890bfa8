"""Run NumPy kernels over Arrow batches inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salescube.runtime.files import TemporaryFolder
from salescube.runtime.scratch import shared_folder

# A kernel returns one sequence per output column, in schema order.
Kernel = Callable[..., Sequence]

_CHUNK_BYTES = 1 << 20

_shipped_applications: set[str] = set()
_ship_lock = threading.Lock()


def make_text_udf(
    kernel: Kernel, schema: str, chunk_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap a kernel in an Arrow UDF that takes a text column plus extra columns and returns one struct per row.

    Each kernel call receives about ``chunk_bytes`` of whole texts as a list of UTF-8 ``bytes`` (empty
    for null), followed by the extra columns as Arrow arrays.
    """
    _ship_package(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [
            _build_struct_array(
                kernel(
                    as_bytes(texts[chunk]), *(array[chunk] for array in extra_arrays)
                ),
                arrow_type,
            )
            for chunk in _chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    udf = arrow_udf(apply, spark_schema)
    return lambda text_col, *extra_cols: udf(col(text_col).cast("string"), *extra_cols)


def map_batches(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``partition_func`` to each partition's Arrow batches; it must yield sequences of output columns."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_struct_array(_build_struct_array(columns, arrow_type))
            for columns in partition_func(batches)
        )

    return df.mapInArrow(apply, spark_schema)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, payload_col: str = "text"
) -> DataFrame:
    """Apply a kernel to record batches, chunked by the byte size of ``payload_col``."""
    return map_batches(
        df, lambda batches: map(kernel, iter_chunks(batches, payload_col)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Repartition by an integer ``key`` and apply a kernel to record batches of whole groups, sorted by key.

    Small groups are packed into batches of about ``chunk_bytes``. The caller must bound the group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return map(kernel, _rebatch_by_group(batches, key, chunk_bytes))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], payload_col: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each hold about ``chunk_bytes`` of the string or binary column ``payload_col``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_slices(batch[payload_col], chunk_bytes)
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    return [value or b"" for value in values.cast(pa.large_binary()).to_pylist()]


def build_struct_list_array(counts: np.ndarray, **fields: Sequence) -> pa.Array:
    """Build an array-of-structs column from flat fields, where row ``i`` takes the next ``counts[i]`` entries."""
    entries = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), entries
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.unique(
        np.concatenate(
            [[0, len(values)], np.flatnonzero(values[1:] != values[:-1]) + 1]
        )
    )


def _chunk_slices(values: pa.Array, chunk_bytes: int) -> list[slice]:
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds(np.cumsum(lengths) // chunk_bytes).tolist())
    ]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_bounds(batch[key].to_numpy())[:-1]
        split_points = group_starts[
            run_bounds(group_starts * batch.nbytes // len(batch) // chunk_bytes)[:-1]
        ].tolist()
        yield from (batch[start:end] for start, end in pairwise(split_points))
        pending = [batch[split_points[-1] :]]
    yield from pending


def _build_struct_array(columns: Sequence, arrow_type: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if sc.applicationId not in _shipped_applications and package_dir.is_dir():
            folder = TemporaryFolder(spark, f"{shared_folder(spark)}/salescube")
            archive_name = f"{package_dir.name}-modules.zip"
            folder.create(archive_name, _zip_package(package_dir))
            sc.addPyFile(f"{folder.path}/{archive_name}")
            _shipped_applications.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
