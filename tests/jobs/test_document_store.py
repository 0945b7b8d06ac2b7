"""Tests for applying anonymization settings to raw JSON documents. All PII is synthetic."""

import json
from dataclasses import replace

import pytest

from tests.support.samples import assert_same_rows, create_df
from understudy.jobs.document_store import anonymize_document_store
from understudy.jobs.settings import Passes
from understudy.operators.documents import LINES_SCHEMA
from understudy.plans.policy import Policy
from understudy.plans.treatments import AS_NAME, AS_PHONE, KEEP
from understudy.streaming.documents import (
    DocumentAnonymizationJob,
    save_field_classifications,
)

DOCUMENT = {
    "_id": {"$oid": "652912345678901234567890"},
    "at": {"$date": {"$numberLong": "1700000000002"}},
    "sum": {"$numberDecimal": "1234567.89"},
    "hotel": "912 345 678",
    "who": "ana da paz",
    "calls": [912345678, {"$numberLong": "912345678"}, 1.5, 12],
    "other": 912345678,
    "memo": "ana da paz paid for all of it with 4111 1111 1111 1111 from 10.0.0.1",
}
POLICY = Policy(
    {("c", "hotel"): KEEP, ("c", "who"): AS_NAME, ("c", "calls[]"): AS_PHONE}
)


@pytest.fixture(scope="module")
def lines(spark):
    return create_df(spark, LINES_SCHEMA, (1, "c", json.dumps(DOCUMENT)))


def test_batch_and_streaming_apply_settings_consistently(
    spark, lines, settings, tmp_path
):
    config = replace(
        settings, policy=POLICY, extended_json=True, extended_patterns=True
    )
    result = anonymize_document_store(lines, str(tmp_path / "out"), config)
    body = spark.read.text(result.target).first().value
    output = json.loads(body)
    assert {key for key in DOCUMENT if output[key] != DOCUMENT[key]} == {
        "who",
        "calls",
        "memo",
    }
    number = output["calls"][0]
    assert output["calls"] == [number, {"$numberLong": str(number)}, 1.5, 12]
    assert 10**8 <= number < 10**9
    assert (
        output["memo"].startswith(output["who"]) and "4111 1111" not in output["memo"]
    )
    assert_same_rows(
        result.report(),
        [("c", "who", 1, 1), ("c", "calls[]", 3, 2), ("c", "memo", 1, 1)],
    )

    save_field_classifications(str(tmp_path / "classes"), lines, config)
    stream = DocumentAnonymizationJob(
        spark, str(tmp_path / "job"), str(tmp_path / "classes"), config
    )
    stream.process(lines, "batch-0")
    assert stream.result().first().new_body == body


def test_structured_pass_skips_free_text(spark, lines, settings, tmp_path):
    config = replace(settings, passes=Passes.STRUCTURED, extended_json=True)
    result = anonymize_document_store(lines, str(tmp_path / "out"), config)
    assert_same_rows(result.report(), [("c", "hotel", 1, 1)])
