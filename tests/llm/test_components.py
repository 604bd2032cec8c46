"""Tables saved between the steps of a job."""

import pyarrow as pa

from cohortlens.llm.components import saved


def test_long_texts_go_to_python_in_small_batches(spark, scratch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    texts = spark.range(0, 8000, numPartitions=1).selectExpr("repeat(cast(id as string), 1000) as text")
    found = saved(texts.mapInArrow(sizes, "rows long, bytes long"), f"{scratch}/sizes").collect()
    assert sum(r["rows"] for r in found) == 8000
    assert max(r["bytes"] for r in found) < 9 << 20
    assert spark.conf.get(limit) == before
