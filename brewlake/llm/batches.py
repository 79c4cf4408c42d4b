"""Small helpers to run Python over column batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.session import ship_package


#: Rows that are handed to Python together take no more than this, unless it is one row.
MOST_BYTES = 2_000_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Only the named columns, with a missing text as the empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[F.col(c) for c in more])


def map_rows(df: DataFrame, schema: str, work: Callable[[Iterator[list[tuple]]], Iterator[list[tuple]]],
             rows: int = 500) -> DataFrame:
    """``work`` turns lists of at most ``rows`` input rows into lists of output rows, task by task.

    Lists of large rows are shorter, so that their memory is bounded; a single row may be of any size.
    """
    ship_package(df.sparkSession)
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)

        def halves(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            if part.num_rows > 1 and part.nbytes > MOST_BYTES:
                yield from halves(part.slice(0, part.num_rows // 2))
                yield from halves(part.slice(part.num_rows // 2))
            else:
                yield part

        def lists() -> Iterator[list[tuple]]:
            for batch in batches:
                for at in range(0, batch.num_rows, rows):
                    for part in halves(batch.slice(at, rows)):
                        yield list(zip(*[c.to_pylist() for c in part.columns], strict=True))

        for out in work(lists()):
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, target)
