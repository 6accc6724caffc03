"""Reading the document tables and small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a split of documents
    into folds that does not depend on the order or number of rows."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def by_id_and_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` where ``doc_id`` is a struct that also tells apart texts
    with the same id or none.  It sorts by id, nulls last."""
    key = F.struct(
        F.isnull("doc_id").alias("_unnamed"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_version")
    )
    return docs.select(key.alias("doc_id"), "text")


def same_document(docs: DataFrame) -> Column:
    """Joins ``docs`` to the fields of the struct that ``by_id_and_text`` made."""
    return docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version"))


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that Python objects made from one
    batch stay small however many rows Spark sends at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def extended(schema: StructType, **columns: DataType) -> StructType:
    """A new schema: ``schema`` followed by ``columns``."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in columns.items())])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and inside
    whichever nested function ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def add_from_text(
    docs: DataFrame, name: str, kind: StructType, compute: Callable[..., list[dict]], *others: str
) -> DataFrame:
    """``docs`` with a struct column ``name`` that ``compute`` derives from lists of
    the values of ``text`` and the ``others``."""
    places = [docs.columns.index(column) for column in ("text", *others)]
    arrow_kind = to_arrow_type(kind)
    names = [*docs.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = pa.array(compute(*(batch.column(at).to_pylist() for at in places)), arrow_kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names)

    return docs.mapInArrow(run, extended(docs.schema, **{name: kind}))
