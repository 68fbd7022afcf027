"""Runs a function over whole texts inside Spark tasks, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS = 256


def add_columns(
    docs: DataFrame, source: str, schema: str, make: Callable[[], Callable[[list], list[tuple]]], keep_source: bool = True
) -> DataFrame:
    """Adds the columns of `schema`, computed from the column `source`.

    `make` is called once per task and returns a function from a list of values to one tuple per value.
    Output leaves in slices of 256 rows, so a task holds few results at once. Existing columns of the
    same names are replaced. Without `keep_source` the source column goes."""
    added = StructType.fromDDL(schema)
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in added.names or c == source))
    kept = [c for c in docs.columns if c not in added.names and (keep_source or c != source)]
    out = StructType([docs.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, function = to_arrow_schema(added), make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = function(part.column(source).to_pylist())
                columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(types)]
                old = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays(old + columns, [*kept, *added.names])

    return docs.mapInArrow(run, out)
