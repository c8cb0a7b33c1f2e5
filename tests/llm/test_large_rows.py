"""Stored rows of several megabytes each."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mentionflow.llm.tables import saved


def test_few_large_rows_share_a_row_group(spark):
    """A task that writes or reads the file holds one row group, so its memory must not grow with the file."""
    rows = spark.range(0, 24, 1, 1).select("id", F.expr("array_join(transform(sequence(1, 60000), k -> sha2(concat(id, '-', k), 256)), '')").cast("binary").alias("data"))
    files = saved(rows, "large-rows", large_rows=True)
    groups = pq.ParquetFile(files.inputFiles()[0].removeprefix("file:")).metadata
    assert max(groups.row_group(k).num_rows for k in range(groups.num_row_groups)) <= 8
    assert files.where("length(data) = 3840000").count() == 24


def test_workers_get_few_bytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64())})

    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 3_000, 1, 1).select(F.repeat(F.lit("x"), F.lit(2_000)).alias("text"))
    got = [r.rows for r in saved(texts.mapInArrow(sizes, "rows LONG"), "sizes", batch_bytes=1 << 20).collect()]
    assert sum(got) == 3_000 and max(got) <= 600
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limit
