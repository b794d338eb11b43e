"""Run this package's array code in Spark tasks, on Arrow slices that fit in worker memory."""

import functools
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from railboard.session import MAX_ARROW_BATCH_BYTES, ARROW_BATCH_BYTES_KEY, new_work_dir
from railboard.sources.files import Folder

SLICE_BYTES = 2 * 2**20

Columns = Mapping[str, Any]
Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def split_batches(
    batches: Iterable[Sliceable], max_bytes: int = SLICE_BYTES
) -> Iterator[Sliceable]:
    """Halve batches until each slice fits in ``max_bytes`` or has one row. Skip empty batches."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif len(batch):
            yield batch


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's batches. Its output columns must match ``schema``."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_partitions``, for a function that processes each slice independently."""
    return map_partitions(
        rows, lambda batches: map(function, split_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group rows by integer keys and apply a function per group. The caller must limit group size.

    Many groups share one Arrow batch, so small groups cost far less than with ``applyInArrow``.
    """

    def flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Concatenate and clear the buffer, so a group is not held in memory twice while processed."""
        group = pa.concat_batches(buffer)
        buffer.clear()
        return group

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, current_key = [], None
        for batch in split_batches(batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
                if buffer and key_values[start].tolist() != current_key:
                    yield flush_buffer(buffer)
                buffer.append(batch.slice(start, end - start))
                current_key = key_values[start].tolist()
        if buffer:
            yield flush_buffer(buffer)

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_partitions(
        sorted_df, lambda batches: map(function, iter_groups(batches)), schema
    )


def map_column(
    column: Column, function: Callable[[pa.Array], Any], result_type: str
) -> Column:
    """Apply ``function`` to a column as a scalar Arrow UDF, one slice at a time."""
    _prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(values: pa.Array) -> pa.Array:
        results = [
            pa.array(function(chunk), arrow_type) for chunk in split_batches([values])
        ]
        _release_memory()
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(run, result_type)(column)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size, unless already configured.

    Transferring a batch to a worker keeps several copies of it in memory, all outside the JVM heap.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise retain it.

    The system pool covers the C heap, which NumPy and the tokenizer also use.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@functools.lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Zip the library's source and distribute it to the executors, once per application."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("railboard"), "railboard"
        ):
            archive.writestr(name, source)
    spark = SparkSession.active()
    name = f"railboard-{uuid.uuid4().hex}.zip"
    staging_dir = Folder(spark, new_work_dir(spark, "code"))
    staging_dir.write_new_bytes(name, buffer.getvalue())
    staging_dir.remove_on_exit()
    context.addPyFile(staging_dir / name)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
