"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from motorbook.llm.workers import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_workers


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes], "rows": [len(batch)]})

    session = spark.newSession()
    prepare_workers(session)
    texts = session.range(300, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    max_bytes, n_rows = (
        texts.mapInArrow(measure_batches, "bytes bigint, rows bigint")
        .select(F.max("bytes"), F.sum("rows"))
        .first()
    )
    assert n_rows == 300 and max_bytes < BATCH_BYTES + 101_000


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, 12_345)
    prepare_workers(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
