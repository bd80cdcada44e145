"""Test secret candidate extraction, features and the forest classifier. All credentials are fake."""

import base64
import random
import re
import string
import time

import pyarrow.parquet as pq
import pytest

from pitchlab.llm import queries, secret_scan
from pitchlab.llm.labelled_findings import generate_labelled_findings
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    prose,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
WORDS = ["load", "user", "account", "factory", "default", "window", "manager"]
TOKEN = "q8Zr2LmX0vB7tK4pWn5C"
# Templates for leaks and non-secrets that do not appear in the library's labelled findings.
UNSEEN_LEAKS = [
    "password  =  {}",
    "'password' => '{}'",
    "mysql --password {} -v",
    "<password>{}</password>",
    "export DB_PASS={}",
    '"apiKey": "{}",',
    "secret := `echo`; auth:\t{}",
]
UNSEEN_NON_SECRETS = [
    "<etag>{}</etag>",
    "git checkout --revision {}",
    "video?v={}",
    "token: Optional[str] = None",
    "password = os.environ.get('PW')",
    "password: required",
    "Note: see {} below",
]


def make_labelled_findings(seed, num_pairs):
    """Yield secrets and false positives that differ only in dictionary words, context or path."""
    rng = random.Random(seed)
    for _ in range(num_pairs):
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 30))
        )
        before = prose(rng.random(), 3)
        after = " " + prose(rng.random(), 3)
        yield token, f"{before} token = ", after, rng.choice(
            ["app/main.py", None]
        ), True
        yield rng.choice(
            [
                (token, f"{before} checksum = ", after, "app/main.py", False),
                (token, f"{before} token = ", after, "tests/fixtures/a.py", False),
                (
                    "".join(rng.sample(WORDS, 4)),
                    f"{before} token = ",
                    after,
                    None,
                    False,
                ),
            ]
        )


@pytest.fixture(scope="module")
def forest(spark):
    rows = [
        *make_labelled_findings(1, 300),
        (None, None, None, None, False),
        ("x", "", "", "", None),
    ]
    return secret_scan.fit_secret_forest(make_df(spark, FINDINGS_SCHEMA, rows), WORDS)


def test_finds_candidates_with_correct_offsets_and_context(spark):
    values = ["hunter2!x", TOKEN, "p4ssword", "-----BEGIN PRIVATE KEY-----", TOKEN]
    text = (
        "🙂 pwd: '{}' and {}, see db://me:{}@host or https://a.example/b\n{} {}".format(
            *values
        )
    )
    candidates = collect_rows(
        secret_scan.find_candidates(documents(spark, [(1, text)])).orderBy("start")
    )
    assert [row["value"] for row in candidates] == values
    assert all(
        text[row["start"] :].startswith(row["value"] + row["after"])
        for row in candidates
    )
    assert candidates[0]["before"] == "🙂 pwd: '" and candidates[-1]["start"] == len(
        text
    ) - len(TOKEN)


def test_detects_secret_assigned_to_long_variable_name(spark, forest):
    docs_df = documents(spark, [(1, f"default_account_token={TOKEN}")])
    assert (
        count_by_columns(secret_scan.scan_secrets(docs_df, forest), "start", "length")[
            22, 20
        ]
        == 1
    )


def test_features_match_hand_computed_values(spark):
    finding_df = make_df(
        spark, FINDINGS_SCHEMA, [("LoaDefault_9", "my api key: ", None, "x/.env", True)]
    )
    features = collect_rows(secret_scan.with_features(finding_df, WORDS))[0]["features"]
    assert {name: value for name, value in features.items() if value} == pytest.approx(
        {
            "length": 12,
            "transitions": 5 / 12,
            "digits": 1 / 12,
            "capitals": 2 / 12,
            "symbols": 1 / 12,
            "dictionary_coverage": 10 / 12,
            "sensitive_path": 1,
            "named_credential": 1,
            "near_credential": 1,
        }
    )


def test_common_words_are_ranked_by_document_frequency(spark):
    rows = [
        (1, "The cat cat cat"),
        (2, "the dog, a dog"),
        (3, "Dog the überall x1abc"),
        (4, None),
    ]
    assert secret_scan.find_common_words(documents(spark, rows), 9) == [
        "the",
        "dog",
        "cat",
    ]


def test_classifies_held_out_findings_accurately(spark, forest):
    scored = collect_rows(
        forest.scored(
            make_df(spark, FINDINGS_SCHEMA, list(make_labelled_findings(2, 200)))
        )
    )
    assert sum(
        (row["score"] >= 0.5) == row["is_secret"] for row in scored
    ) >= 0.98 * len(scored)


def test_scans_edge_case_rows_without_python_udfs(spark, forest):
    leak = f"token = {TOKEN} checksum = {TOKEN[::-1]}"
    rows = [
        *EDGE_CASE_ROWS,
        (None, leak),
        (8, leak),
        (8, leak),
        (9, f"{LONG_TEXT} {leak}"),
        (10, "z" * 99_999),
    ]
    secrets_df = secret_scan.scan_secrets(documents(spark, rows), forest, path="source")
    assert not re.search("Python|InPandas|InArrow", get_executed_plan(secrets_df))
    assert count_by_columns(secrets_df, "doc_id", "start", "length", "hint") == {
        (None, 8, 20, "q8Zr"): 1,
        (8, 8, 20, "q8Zr"): 1,
        (9, len(LONG_TEXT) + 9, 20, "q8Zr"): 1,
    }


def test_empty_input_and_empty_training_set(spark, nothing):
    untrained_model = secret_scan.fit_secret_forest(
        make_df(spark, FINDINGS_SCHEMA, []), secret_scan.find_common_words(nothing)
    )
    assert secret_scan.scan_secrets(nothing, untrained_model).isEmpty()
    assert (
        secret_scan.scan_secrets(
            documents(spark, [(1, TOKEN)]), untrained_model
        ).count()
        == 1
    )


def test_generalizes_to_unseen_templates(spark):
    rng = random.Random(1)
    templates = [
        template for template in UNSEEN_LEAKS + UNSEEN_NON_SECRETS for _ in range(20)
    ]
    alphabet = string.ascii_letters + string.digits
    image = base64.b64encode(rng.randbytes(900))
    texts = [
        template.format("".join(rng.choices(alphabet, k=rng.randint(7, 20))))
        for template in templates
    ]
    texts.append(f'<img src="data:image/png;base64,{image.decode()}">')
    baseline_model = secret_scan.fit_secret_forest(
        generate_labelled_findings(spark, WORDS), WORDS
    )
    secrets_df = secret_scan.scan_secrets(
        documents(spark, list(enumerate(texts))), baseline_model
    )
    flagged_ids = {row["doc_id"] for row in collect_rows(secrets_df)}
    leak_ids = range(20 * len(UNSEEN_LEAKS))
    true_positives = len(flagged_ids.intersection(leak_ids))
    assert true_positives >= 0.95 * max(len(flagged_ids), len(leak_ids))


def test_featurizes_entire_multi_megabyte_token_within_time_limit(spark):
    finding_df = make_df(
        spark, FINDINGS_SCHEMA, [("9account" * 600_000, None, None, None, None)]
    )
    start = time.monotonic()
    features = secret_scan.with_features(finding_df, WORDS).select("features.*").first()
    assert (features["length"], features["dictionary_coverage"]) == (4_800_000, 7 / 8)
    assert time.monotonic() - start < 120


def test_query_has_high_precision_and_recall_on_sample_data(spark, data_root):
    leak_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|(?i:(?<=password=)|(?<=token = "))[0-9a-fA-F]{16,}'
    )
    expected = {
        (row["doc_id"], match.start())
        for row in pq.read_table(f"{data_root}/sf0.1/documents.parquet").to_pylist()
        for match in leak_pattern.finditer(row["text"])
    }
    actual = set(
        count_by_columns(
            queries.leaked_secrets(spark, f"{data_root}/sf0.1"), "doc_id", "start"
        )
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected), 1)


def test_query_handles_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, f"password={TOKEN}")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    secrets_df = queries.leaked_secrets(spark, str(tmp_path))
    assert count_by_columns(secrets_df, "doc_id", "start") == {(None, 9): 1}
