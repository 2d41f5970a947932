"""Test the size limit on Arrow batches of text sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from barloom.llm.frames import BATCH_SETTING, TEXT_BATCH_BYTES, limit_arrow_batch_size


def test_limits_batch_size_for_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    texts = (
        spark.newSession()
        .range(2000, numPartitions=1)
        .select(F.repeat(F.lit("x"), 20_000))
    )
    batches = (
        limit_arrow_batch_size(texts.toDF("text"))
        .mapInArrow(measure_batch_sizes, "bytes long")
        .collect()
    )
    assert max(batch.bytes for batch in batches) < 1.1 * TEXT_BATCH_BYTES


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "1000000")
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(BATCH_SETTING) == "1000000"
