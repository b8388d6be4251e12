"""Exact deduplication of documents with a stateful stream.

For every document the SHA-256 of its normalised text is landed, with a locator
of its row but without the text. A stream over that table keeps one entry per
digest in disk-backed (RocksDB) state that never expires: the digest, the
smallest document id, its locator and the number of copies. Wherever a digest
was hit more than once, the full texts are compared with the text of the
located row, so two different texts with one digest stay apart.

Everything on this path is a DataFrame or SQL operation. A digest shared by a
third of all rows is reduced to one row per task before it reaches the state,
and the joins either send a short list to every task or can be split by
adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table, run_folder
from .joins import free_name, located, narrow, without

# State on disk, without space reserved ahead: a shuffle has many small stores, which share a little memory.
# Each is closed when its task ends; open ones would keep threads and native memory in the executors.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
BLANKS = "[\\x20\\x09-\\x0D]+"


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def stream_digests(spark: SparkSession, landed: str, state: str) -> DataFrame:
    """Run the landed rows through the keyed state and return its entries.

    One row per digest: ``_digest``, ``_keep`` (smallest id, then locator) and
    ``_copies``. Running it again on the same ``state`` folder takes in only
    files landed since, so an archive can be extended.
    """
    rows = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
    entries = rows.groupBy("_digest").agg(F.min(F.struct("_id", "_row")).alias("_keep"),
                                          F.count(F.lit(1)).alias("_copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        (entries.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    stored = spark.read.format("statestore").load(state)
    # The value holds the aggregation buffers in the order of the aggregates.
    keep, copies = stored.schema["value"].dataType.names
    return stored.select(F.col("key._digest").alias("_digest"), F.col("value")[keep].alias("_keep"),
                         F.col("value")[copies].alias("_copies"))


def repeated_rows(rows: DataFrame, key: str, id_column: str, text_column: str, digest) -> tuple[DataFrame, DataFrame]:
    """The digest of every located row, and the groups of repeated texts.

    The first table has ``_row`` (the ``key`` of the row), ``_id`` and
    ``_digest``. The second has one row per row whose text occurs more than
    once: ``_row``, the ``_group`` that stays (``_id``, ``_row``) and its ``_size``.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "exact-dedup")
    texts = rows.select(F.col(key).alias("_row"), F.col(id_column).alias("_id"), normalised(F.col(text_column)).alias("_text")
                        ).withColumn("_digest", digest(F.col("_text")))
    texts.drop("_text").write.parquet(f"{folder}/landed")
    landed = spark.read.parquet(f"{folder}/landed")
    entries = narrow(stream_digests(spark, f"{folder}/landed", f"{folder}/state").where("_copies > 1")
                     .select("_digest", F.col("_keep._row").alias("_first_row")))

    # Only texts that were hit leave their task.
    hits = texts.join(entries, "_digest")
    firsts = narrow(hits.where("_row = _first_row").select("_digest", F.col("_text").alias("_first")))
    # Equal texts share the empty variant; a text that only shares the digest is a variant of its own.
    (hits.join(firsts, "_digest")
     .select("_digest", "_id", "_row",
             F.when(F.col("_text") == F.col("_first"), F.lit("")).otherwise(F.col("_text")).alias("_variant"))
     .write.parquet(f"{folder}/checked"))
    checked = spark.read.parquet(f"{folder}/checked")
    groups = narrow(checked.groupBy("_digest", "_variant").agg(F.min(F.struct("_id", "_row")).alias("_group"),
                                                               F.count(F.lit(1)).alias("_size")))
    return landed, checked.join(groups, ["_digest", "_variant"]).select("_row", "_group", "_size")


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    digest=sha256) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_digest``.

    Rows are equal when their normalised texts are. Of equal rows the one with
    the smallest id stays (a null id sorts first; of rows that also share the
    id, exactly one stays). Null and empty texts are equal to each other.
    Columns of ``docs`` with one of the four added names are replaced, all
    others keep their values; an empty table gives an empty result. ``digest``
    maps a text column to its digest.
    """
    rows, key = located(docs, id_column)
    landed, copies = repeated_rows(rows, key, id_column, text_column, digest)
    added = {"keep_id": F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_group._id")),
             "group_size": F.coalesce("_size", F.lit(1).cast("long")),
             "kept": F.coalesce(F.col("_row") == F.col("_group._row"), F.lit(True)),
             "text_digest": F.col("_digest")}
    at = free_name([*rows.columns, *added], "_at")
    marks = landed.join(copies, "_row", "left").select(F.col("_row").alias(at), *[v.alias(k) for k, v in added.items()])
    given = rows.withColumn(at, F.col(key)).drop(*added, *([key] if key != id_column else []))
    return given.join(marks, at).drop(at)


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with the columns of ``docs``."""
    rows, key = located(docs, id_column)
    _, copies = repeated_rows(rows, key, id_column, text_column, sha256)
    return without(rows, copies.where("_row != _group._row").select(F.col("_row").alias(key)), key).select(docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document that stays for its text, the number of copies and the text's digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (mark_duplicates(docs).withColumnRenamed("text_digest", "text_sha256")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
