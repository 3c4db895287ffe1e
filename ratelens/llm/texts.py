"""Helpers shared by the text operators.

Texts travel to Python as UTF-8 bytes in Arrow batches. Bytes split on ASCII
white space with ``bytes.split()``, and ``bytes.translate`` maps whole texts in
one call, so no per-character Python code runs. A batch is worked through in
slices of bounded size: the word lists of one slice are the largest thing a
task holds, whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.sources.inputs import table_path

SLICE_BYTES = 2 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes together; a longer text is a range of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, work: Callable[[list[bytes]], dict[str, object]], columns: dict[str, pa.DataType],
              schema: str, with_row: bool = False) -> DataFrame:
    """One output row per document: its id and the columns ``work`` returns for a slice of texts.

    Only the id and the text are read from ``docs``; a NULL text is an empty one.
    ``columns`` are the Arrow types of the returned columns, ``schema`` their Spark
    DDL. ``with_row`` reads all columns and returns them too, in a struct named
    ``row``, so that documents can be filtered without a join.
    """
    picked = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), *[F.struct("*").alias("row")] * with_row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts):
                out = work(texts[start:end])
                arrays = [batch.column(0).slice(start, end - start)]
                arrays += [pa.array(out[name], type=kind) for name, kind in columns.items()]
                arrays += [c.slice(start, end - start) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", *columns, *batch.schema.names[2:]])

    given = T.StructType([picked.schema["id"], *T.StructType.fromDDL(schema).fields, *picked.schema.fields[2:]])
    return picked.mapInArrow(run, given).withColumnRenamed("id", "doc_id")


def ranges(counts: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive groups of the given sizes, with the total at the end."""
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def group_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each group; ``starts`` as ``ranges`` gives them, groups may be empty."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def expand(starts: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The members of the picked groups, one group after the other; ``starts`` as ``ranges`` gives them."""
    sizes = (starts[1:] - starts[:-1])[picked]
    return np.arange(sizes.sum()) + np.repeat(starts[picked] - ranges(sizes)[:-1], sizes)
