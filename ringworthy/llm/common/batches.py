"""Process text with NumPy inside Spark tasks, in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringworthy.llm.common import ragged
from ringworthy.llm.common.documents import text_or_empty
from ringworthy.runtime.workers import ship_library

CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert text to the non-null, valid UTF-8 that workers expect."""
    return F.make_valid_utf8(text_or_empty(column)).alias("text")


def chunk_batches(
    batches: Batches, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``piece_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (
            batch[row_slice] for row_slice in ragged.slice_by_size(sizes, piece_bytes)
        )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library so workers can import it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by applying ``func`` to it."""
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])

    def process(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, piece_bytes):
            columns = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.record_batch(columns, output_schema.names)

    return map_batches(
        df.select(*passthrough_schema.names, sanitize_text()), process, output_schema
    )
