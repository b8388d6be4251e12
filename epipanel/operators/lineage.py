"""Lineage cutting for iterative jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from ..sources.store import shared_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and return it.

    Iterative jobs call this each round so the plan stays short and a lost
    executor recomputes from the last checkpoint, not from the first round.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_and_measure(df: DataFrame, *measures: Column) -> tuple[DataFrame, dict]:
    """``df`` as ``cut_lineage`` returns it, and named aggregates over its rows.

    They are taken while the rows are written. Every job and shuffle leaves
    threads and buffers in Spark's driver for a while, which add up where many
    short ones follow one another.
    """
    seen = Observation()
    kept = cut_lineage(df.observe(seen, *measures))
    return kept, seen.get
