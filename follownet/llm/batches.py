"""Small helpers shared by the operators that work on Arrow record batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_shipped: set[str] = set()  # applications whose workers have this package


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which may run on machines that lack it."""
    if spark.sparkContext.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(spark.sparkContext.applicationId)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def with_field(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """``schema`` with ``name`` as its last field; a field that had the name is replaced."""
    return T.StructType([f for f in schema.fields if f.name != name] + [T.StructField(name, kind)])


def with_array(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The Arrow counterpart of :func:`with_field`."""
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], names=[*names, name])


def by_text_size(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = 4_000_000, rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        sizes = batch.column(column)
        lengths = [0 if n is None else n for n in pc.binary_length(sizes).to_pylist()]
        start, total = 0, 0
        for i, n in enumerate(lengths):
            if i > start and (total + n > limit or i - start >= rows):
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if len(lengths) > start:
            yield batch.slice(start)


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size estimate for ``df``: for a stored table, the bytes of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
