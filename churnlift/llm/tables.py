"""Input tables and per-document Arrow functions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts turned into Python strings at a time, so that a batch of very long texts
#: never stands in memory twice.
SLICE = 256


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id and the whole text."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def map_text(rows: DataFrame, build: Callable[[], Callable[[str | None], tuple]],
             new: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Apply a function to the ``text`` of every row.

    ``build`` runs once per task and returns the function; that gives one value
    per field of ``new``.  The columns ``keep`` (all but text if not given)
    are passed through in front of the new ones.  A new field named like a kept
    column replaces it in place.
    """
    keep = [c for c in rows.columns if c != "text"] if keep is None else keep
    added = {f.name: f for f in new.fields}
    fields = [added.get(c, rows.schema[c]) for c in keep]
    fields += [f for f in new.fields if f.name not in keep]
    schema = T.StructType(fields)
    names, kinds = [f.name for f in new.fields], [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                results = [function(text) for text in part.column("text").to_pylist()]
                made = {name: pa.array([r[i] for r in results], kind)
                        for i, (name, kind) in enumerate(zip(names, kinds))}
                yield pa.RecordBatch.from_arrays(
                    [made[f.name] if f.name in made else part.column(f.name) for f in fields],
                    names=[f.name for f in fields])

    inputs = list(dict.fromkeys(["text", *[c for c in keep if c not in added or c == "text"]]))
    return rows.select(*inputs).mapInArrow(run, schema)
