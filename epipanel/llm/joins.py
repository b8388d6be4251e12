"""Joins of wide documents with narrow lists of rows to find or to drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import cut_and_measure
from ..sources import run_folder

BROADCAST_BYTES = 16 << 20


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores before it until no column is called so in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def narrow(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, and sent to every task if their values take at most ``BROADCAST_BYTES``.

    Beyond that Spark shuffles both sides of a join with them.
    """
    values = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(1)) for c in rows.columns), F.lit(8))
    kept, size = cut_and_measure(rows, F.sum(values.cast("long")).alias("bytes"))
    return F.broadcast(kept) if (size["bytes"] or 0) <= BROADCAST_BYTES else kept


def located(docs: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, and the name of that column.

    That is ``id_column`` if no id is null or repeated, so the documents are
    not copied. Other tables are written once with row numbers that rise with
    the id, rows without one last.
    """
    ids = docs.groupBy(F.col(id_column).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    if ids.where("id is null or rows > 1").isEmpty():
        return docs, id_column
    key, tie = free_name(docs.columns, "_row"), free_name(docs.columns, "_tie")
    order = [F.col(id_column).asc_nulls_last(), F.col(tie)]
    spread = docs.withColumn(tie, F.xxhash64(F.monotonically_increasing_id()))  # one id may have very many rows
    folder = run_folder(docs.sparkSession, "located")
    (spread.repartitionByRange(*order).sortWithinPartitions(*order).drop(tie)
     .withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    return docs.sparkSession.read.parquet(f"{folder}/rows"), key


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``dropped``, with their columns."""
    return docs.join(narrow(dropped.select(key).distinct()), key, "left_anti").select(docs.columns)
