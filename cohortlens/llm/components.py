"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Settings of a write by ``saved``: Spark drops the shuffle files at its end, and
#: rows go to Python and back in batches of some megabytes, however long they are.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def saved(table: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later jobs
    start from it, also after an executor is lost. Nothing needs the shuffle
    files of the write then, so Spark drops them at its end instead of when the
    driver next collects garbage."""
    conf = table.sparkSession.conf
    before = {name: conf.get(name) for name in _WRITING}
    for name, value in _WRITING.items():
        conf.set(name, value)
    try:
        table.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """For links (a, b), each node with the smallest node it can reach, as
    (node, component). ``folder`` is a new folder for intermediate tables.

    Every round takes the least label among a node's neighbours, then the
    label of that label, so labels travel twice as far each round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = saved(both, f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = saved(labels.select("node", F.least("node", "near").alias("component")), f"{folder}/labels0")
    step = 0
    while True:
        step += 1
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
            .join(labels, "node")
            .select("node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        )
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("ahead"))
        moved = near.join(ahead, "near", "left").select("node", "old", F.least("near", "ahead").alias("component"))
        moved = saved(moved, f"{folder}/labels{step}")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
