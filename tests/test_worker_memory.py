"""Tests that response hashing limits Python worker memory usage. Response bodies are synthetic."""

import hashlib

from railboard import session
from railboard.plans import bronze
from tests.builders import response, responses, collect_sorted


def test_content_hashing_limits_arrow_batch_size_and_omits_canonical_text(spark):
    isolated_spark = spark.newSession()
    bodies = [None, "[]", '{ "b": "x", "Lines": [2.0] }']
    responses_df = responses(
        isolated_spark, *[response("lines", i, body) for i, body in enumerate(bodies)]
    )
    hashed_df = bronze.with_content_metadata(responses_df)
    assert "canonical_text" not in hashed_df.columns
    assert isolated_spark.conf.get(session.ARROW_BATCH_BYTES_KEY) == str(
        session.MAX_ARROW_BATCH_BYTES
    )

    expected_hash = hashlib.sha256(b'{"Lines":[2.0],"b":"x"}').hexdigest()
    for result_df in (
        hashed_df,
        bronze.with_content_metadata(responses_df, keep_text=True),
    ):
        assert collect_sorted(result_df, "content_hash", "record_count") == [
            (None, None)
        ] * 2 + [(expected_hash, 1)]
