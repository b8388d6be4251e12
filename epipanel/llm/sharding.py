"""Reproducible shuffle of a table into shards.

Rows get global numbers 0..n-1 in the order of their key, and a keyed Feistel
permutation with cycle walking maps each number to a place in the shuffled
order. Shard and slot are computed from the place alone, so the layout of any
row can be recomputed from its number, the row count, the seed and the number
of shards. Shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lineage import cut_lineage
from ..sources import read_table
from .joins import free_name

ROUNDS = 6


def mix(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of unsigned integers (multiply and xor-shift)."""
    x = (values + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A permutation of 0..size-1, applied to ``numbers``.

    The Feistel network permutes the smallest even-bit domain that holds
    ``size``; values that leave 0..size-1 are permuted again until they return.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [int(k) for k in mix(np.arange(1, ROUNDS + 1, dtype=np.uint64), seed % 2**64)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right, key) & mask)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def number_rows(df: DataFrame, keys: list[str], number: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with a gapless ``number`` from 0 in the order of ``keys``, and the row count.

    Only one row per partition reaches the driver. Rows that agree in every
    key may be numbered in any order among themselves, so a key shared by very
    many rows can still be spread over several partitions. A column of ``df``
    called ``number`` is replaced.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    tie, place, part, start = (free_name([*df.columns, number], c) for c in ("_tie", "_place", "_part", "_start"))
    spread = df.withColumn(tie, F.xxhash64(F.monotonically_increasing_id()))
    placed = cut_lineage(spread.repartitionByRange(*order, F.col(tie)).sortWithinPartitions(*order, tie).drop(tie)
                         .withColumn(place, F.monotonically_increasing_id())  # the partition, then 33 bits for the row
                         .withColumn(part, F.shiftright(place, 33)))
    starts, total = [], 0
    for at, rows in sorted(tuple(r) for r in placed.groupBy(part).count().collect()):
        starts.append((at, total))
        total += rows
    schema = T.StructType([T.StructField(part, T.LongType()), T.StructField(start, T.LongType())])
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, schema))  # one row per partition
    numbered = placed.join(offsets, part).withColumn(number, F.col(start) + F.col(place).bitwiseAND(2**33 - 1))
    return numbered.drop(part, place, start), total


def assign_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (int) and ``slot`` (long) of every row.

    Slots run from 0 without gaps in each shard. The same rows, keys, seed and
    shard count give the same layout whatever the partitioning. Null keys sort
    first; repeated rows each get a place of their own; an empty table gives an
    empty result. Columns named ``shard`` or ``slot`` are replaced, all others
    keep their values.
    """
    number = free_name([*df.columns, "shard", "slot"], "_number")
    numbered, total = number_rows(df.drop("shard", "slot"), keys, number)

    @F.pandas_udf(T.LongType())
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = numbered.withColumn(number, place(number))
    return placed.withColumns({"shard": (F.col(number) % shards).cast("int"),
                               "slot": F.floor(F.col(number) / shards)}).drop(number)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard 0 to 15 and slot of every document, with its size in bytes and the checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "size", "text_crc32"], 16, seed=2025).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
