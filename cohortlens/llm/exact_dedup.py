"""Exact deduplication as a stream with keyed state that never expires.

A stream over the table's files keeps, for every digest of a normalised text,
the smallest id that carried it, a locator of that row (a hash of its file and
its position there) and the number of rows. The state lives in RocksDB on the
executors' disks and is saved in the shared folder after every micro-batch, so
it may outgrow memory and survives lost executors.

A digest that came more than once is a hit. Hits are confirmed on the full
bytes of their texts; texts that share a digest but differ are then told apart
by the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import run_dir, session_with

#: Runs of ASCII white space, which count as one space when texts are compared.
WHITE_SPACE_RUNS = r"[\x20\x09-\x0D]+"
_LAST = (1 << 63) - 1
#: State on disk, whose files take no more room than they hold.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUNS, " ")


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(table: DataFrame, id_column: str, text_column: str, digest) -> DataFrame:
    text = normalised_text(F.col(text_column))
    return table.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("id"),
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("locator"),
        digest(text).alias("digest"),
        text.alias("text"),
    )


def keyed_state(
    spark: SparkSession, path: str, id_column: str, text_column: str, digest, bytes_per_batch: int
) -> DataFrame:
    """Stream all files of ``path`` through the state and return it: one row
    per digest with the first id, its locator and the number of rows."""
    home = run_dir(spark, "exact_dedup")
    folder, _, name = path.rstrip("/").rpartition("/")
    session = session_with(spark, _STATE_STORE)
    files = (
        session.readStream.schema(spark.read.parquet(path).schema)
        .option("maxBytesPerTrigger", int(bytes_per_batch))
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}/{{{name}}}")  # the source takes folders and patterns, not a single file
    )
    state = (
        _rows(files, id_column, text_column, digest)
        .groupBy("digest")
        .agg(F.min("id").alias("keep"), F.min_by("locator", "id").alias("keep_locator"), F.count("*").alias("n"))
    )
    query = (
        state.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{home}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    saved = session.read.format("statestore").load(f"{home}/stream")
    first, locator, _, count = saved.schema["value"].dataType.names  # the aggregates' buffers, in order
    state = saved.select(
        "key.digest",
        F.col("value")[first].alias("keep"),
        F.col("value")[locator].alias("keep_locator"),
        F.col("value")[count].alias("n"),
    )
    state.write.parquet(f"{home}/state")
    return spark.read.parquet(f"{home}/state")


def differing_texts(rows: DataFrame) -> DataFrame:
    """Digests whose rows do not all have the same bytes. The least and the
    greatest text of a digest are taken per task first, so a text with very
    many copies moves once per task."""
    return (
        rows.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most")
    ).select("digest")


def deduplicate_exact(
    spark: SparkSession,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest=text_digest,
    bytes_per_batch: int = 1 << 38,
) -> DataFrame:
    """One row per row of the Parquet table at ``path``: doc_id, keep_id (the
    smallest id among rows with an equal text), group_size, kept (true for the
    one row that stays) and digest.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; a null text is an empty one. A null id counts as
    larger than all others, and of rows that repeat an id and its text one is
    kept. An empty table gives no rows. Other columns are not read.
    ``bytes_per_batch`` bounds what one micro-batch of the stream reads.
    """
    state = keyed_state(spark, path, id_column, text_column, digest, bytes_per_batch)
    rows = _rows(spark.read.parquet(path), id_column, text_column, digest)
    differing = differing_texts(rows)
    if differing.isEmpty():
        grouped = rows.drop("text").join(state, "digest")
    else:
        rows = rows.join(differing.withColumn("differs", F.lit(True)), "digest", "left")
        rows = rows.withColumn("text", F.when(F.col("differs"), F.col("text")).otherwise(F.lit("")))
        groups = rows.groupBy("digest", "text").agg(
            F.min("id").alias("keep"), F.min_by("locator", "id").alias("keep_locator"), F.count("*").alias("n")
        )
        grouped = rows.join(groups, ["digest", "text"])
    return grouped.select(
        F.nullif(F.col("id"), F.lit(_LAST)).alias("doc_id"),
        F.nullif(F.col("keep"), F.lit(_LAST)).alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("locator") == F.col("keep_locator")).alias("kept"),
        "digest",
    )
