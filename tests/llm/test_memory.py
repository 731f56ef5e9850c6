"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from pennantry.llm.memory import ARROW_BATCH_SETTING, BATCH_BYTES, limit_arrow_batches
from pennantry.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df
from tests.support import rows, settings


def test_batch_limit_applies_to_arrow_udf_and_map_in_arrow(spark):
    @arrow_udf("long")
    def column_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def batch_bytes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(0, 4000, numPartitions=1).selectExpr(
        "lpad(id, 2000, 'x') AS text"
    )
    with settings(spark, {ARROW_BATCH_SETTING: "64m"}):
        limit_arrow_batches(spark)
        assert max(rows(docs_df.select(column_bytes("text")))) <= (BATCH_BYTES,)
        assert max(rows(docs_df.mapInArrow(batch_bytes, "bytes long"))) <= (
            BATCH_BYTES,
        )


def test_operator_does_not_modify_session_config(spark):
    with settings(spark, {ARROW_BATCH_SETTING: "64m"}):
        count_tokens(make_documents_df(spark, []))
        assert spark.conf.get(ARROW_BATCH_SETTING) == "64m"


def test_preserves_existing_lower_limit(spark):
    with settings(spark, {ARROW_BATCH_SETTING: "1k"}):
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "1k"
