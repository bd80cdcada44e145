"""Tests that request parsing preserves the source file column."""

from pitchlab.jobs import answers
from tests.builders import make_df
from tests.costs import bucketing_session, shuffled


def test_parsing_preserves_source_file_without_shuffle(spark):
    session = bucketing_session(spark, 4000)
    rows = [(1, '{"req_type": 2, "name": "A"}', "a.json"), (2, None, "b.json")]
    requests_df = make_df(session, "request_id bigint, body string, file string", rows)
    with shuffled(session) as shuffle_metrics:
        parsed = (
            answers._parse_requests(requests_df)
            .select("request_id", "kind", "file")
            .collect()
        )
    assert sorted(parsed) == [(1, "profile", "a.json"), (2, "malformed", "b.json")]
    assert shuffle_metrics["rows"] == 0
