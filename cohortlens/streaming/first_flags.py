"""Each person's conditions, reported once, as yearly rows arrive.

Unlike the reports, which are published anew after each batch, this stream only
appends: a person and condition is written when first seen and never again. The
state has one entry per person, with the times of the first and the latest
batch that held each condition; it is new when both are the current batch. The
state is kept in RocksDB, so it may outgrow an executor's memory, and saved
with the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import flag_true
from cohortlens.operators.unpivot import wide_name
from cohortlens.schema import CONDITIONS
from cohortlens.session import session_with
from cohortlens.sources.parquet import count_present, stream_beneficiary

OUTPUT = "bene_id string, condition string, year int"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


#: Rows whose flags one task may have to hold at once: a few hundred MB.
ROWS_PER_PARTITION = 500_000


def state_partitions(spark: SparkSession, source: str, rows_each: int = ROWS_PER_PARTITION) -> int:
    """The session's shuffle partitions, or more if the files present have over
    ``rows_each`` rows for each. A restarted stream keeps its first number."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-count_present(spark, source) // rows_each))


def first_flags(rows: DataFrame) -> DataFrame:
    """From streamed beneficiary rows with a ``year``: ``bene_id, condition,
    year`` for each person and condition that no earlier batch had, with the
    earliest year of this batch. Run it in update mode.

    A condition was seen in this batch only when the first and the latest batch
    time are this one's, so the least year is then one of this batch. The time
    is saved with the batch, and stays the same when it is run again.

    Rows are dealt out before they are grouped: a person is seldom twice in one
    file, so grouping each file first would only hold all of it in memory.
    """
    flags = sum((F.when(flag_true(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(CONDITIONS)), F.lit(0))
    now = F.current_timestamp()
    stamped = rows.select("bene_id", "year", flags.alias("flags"), now.alias("batch_time"))
    # Rows without flags are looked at for their year too: a file without one fails the batch.
    flagged = stamped.where((F.col("flags") > 0) | F.col("year").isNull())
    seen, new = [], []
    for i, c in enumerate(CONDITIONS):
        has = F.col("flags").bitwiseAND(F.lit(1 << i)) != 0
        year, first, latest = (wide_name(name, c) for name in ("year", "first", "latest"))
        seen += [
            F.min(F.when(has, F.col("year"))).alias(year),
            F.min(F.when(has, F.col("batch_time"))).alias(first),
            F.max(F.when(has, F.col("batch_time"))).alias(latest),
        ]
        found = F.struct(F.lit(c).alias("condition"), F.col(year).alias("year"))
        new.append(F.when((F.col(first) == now) & (F.col(latest) == now), found))
    persons = flagged.repartition("bene_id").groupBy("bene_id").agg(*seen)
    return persons.select("bene_id", F.inline(F.array(*new))).where("condition IS NOT NULL")


def run_first_flags(
    spark: SparkSession, source: str, result_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the first flags of all files that have arrived at ``source`` to
    the table at ``result_path``, and return that whole table.

    A file belongs to the year after ``bene_`` in its path, and years must
    arrive in order; a file without a year fails the batch. Run again with the
    same folders, it goes on where it stopped. Each batch has a folder of its
    own, which a repeated batch replaces, so none is lost or written twice.
    """
    partitions = {"spark.sql.shuffle.partitions": str(state_partitions(spark, source))}
    session = session_with(spark, _STATE_STORE | partitions)
    year = F.regexp_extract(F.col("_metadata.file_path"), r".*bene_(\d{4})", 1)
    unknown = F.raise_error(F.concat(F.lit("no year in the name of "), F.col("_metadata.file_path")))
    rows = stream_beneficiary(session, source, max_files_per_trigger)
    rows = rows.withColumn("year", F.when(year != "", year.try_cast("int")).otherwise(unknown.cast("int")))

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch={number}")

    query = (
        first_flags(rows)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .foreachBatch(append)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(OUTPUT).parquet(result_path).select("bene_id", "condition", "year")
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], OUTPUT)
