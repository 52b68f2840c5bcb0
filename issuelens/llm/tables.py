"""Reading document tables and handing rows to batch functions.

Operators take any DataFrame with an integer id and a text column. They select
those two under internal names first, so extra columns never clash."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuelens.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, body): the id as a long and the text as its UTF-8 bytes."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("body")
    )


def matching(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, or with "left_anti"
    the others. All columns of ``docs`` stay, whatever their names."""
    return docs.alias("d").join(ids.alias("i"), F.col("d.doc_id") == F.col("i.doc_id"), how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work storage and read from
    there, so later steps do not compute it again when an executor is lost."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``rows`` to the stream of rows of each partition. It yields
    columns, as a dict of equally long arrays or lists for any number of rows."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        for columns in rows(each()):
            arrays = [pa.array(columns[f.name], type=f.type) for f in target]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, schema)
