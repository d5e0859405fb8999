"""Helpers shared by the text operators: whole-text mapping in Arrow batches and folds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows turned into Python objects at a time, which bounds a worker's memory.
SLICE_ROWS = 512


def map_texts(docs: DataFrame, keep: list[str], text: str, columns: str,
              compute: Callable[[list[str | None]], dict[str, Iterable]]) -> DataFrame:
    """The ``keep`` columns of ``docs``, then ``columns`` (a DDL list) computed from whole texts.

    ``compute`` gets the texts of some rows and returns one sequence per column.  The
    kept columns pass through as Arrow data, so they may hold anything, nulls included;
    all other columns are left out before anything is sent to Python.
    """
    kept = docs.select(*keep, F.col(text).cast("string"))
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([*kept.schema.fields[:-1], *added.fields])
    kinds = {f.name: to_arrow_type(f.dataType) for f in added.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = compute(part.columns[-1].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(made[n], type=k) for n, k in kinds.items())],
                    names=schema.names)

    return kept.mapInArrow(run, schema)


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of ids whose CRC-32 (of the id as text) is divisible by 5."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of the columns and a seed."""
    return F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 11) / F.lit(float(2**53))


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
