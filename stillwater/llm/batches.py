"""Running text functions over Arrow batches of bounded size on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from stillwater.session import ship_package

# Text handed to a function at once; functions build some 50 bytes for each byte, and a worker keeps what it once took.
SLICE_BYTES = 500_000
# Rows that Spark sends to a worker at once. Both sides hold several copies of them.
_BATCH_BYTES = 4_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Makes this package importable by Python workers and bounds the batches they get by size, however long the texts are."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))


def unused_column(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def sliced(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; one long text may exceed it alone."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch[text]).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)


def add_from_text(
    df: DataFrame, make: Callable[[], Callable[..., pa.Array]], kind: str, into: str, text: str = "text", other: str | None = None
) -> DataFrame:
    """Adds column ``into`` of SQL type ``kind``, computed from the whole texts.

    ``make`` runs once in each task and returns the function that turns a list
    of texts, and the Arrow array of column ``other`` if one is named, into an
    Arrow array. A column that is already called ``into`` is
    an error; see :func:`unused_column`.
    """
    if into.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the input already has a column {into}")
    prepare_workers(df.sparkSession)
    schema = StructType([*df.schema.fields, StructField(into, _parse_datatype_string(kind))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in sliced(batches, text):
            made = apply(texts_of(batch[text]), *([batch[other]] if other else []))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, into])

    return df.mapInArrow(run, schema)
