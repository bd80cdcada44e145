"""Scanning text for leaked credentials, with built-in functions only.

A generous pattern proposes candidates, and a random forest that was trained on reviewed
findings removes the false positives. MLlib grows the trees, which then become one SQL
expression, so the scan never leaves the JVM.

A finding is a ``value``, the text just ``before`` and ``after`` it, and the ``path`` of its file.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm.documents import TEXT_SQL, doc_key
from pitchlab.llm.trees import tree_to_sql
from pitchlab.plans.scratch import materialize

THRESHOLD = 0.5
# The bound of the training sample.
MAX_FINDINGS = 20_000
NUM_TREES = 15
MAX_DEPTH = 8
CONTEXT_CHARACTERS = 40
DICTIONARY_WORDS = 4000
SHORTEST_WORD, LONGEST_WORD = 3, 8
# Each look at a value's characters copies it, so a long one is looked at in pieces.
PIECE_CHARACTERS = 64

# What a match may hold before its value: a command-line option, or the rest of an assignment.
_OPTION = r"--[a-zA-Z][\w-]*+[ \t]++"
_ASSIGNMENT = r">?+[ \t]*+"
_QUOTE = r"[\"']?+"
PREFIX_PATTERN = f"^(?:{_OPTION}|{_ASSIGNMENT}){_QUOTE}"
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    # The password in a URL, a signed web token, and the only word in an element.
    r"|(?<=:)[^\s:@/]++(?=@)"
    r"|eyJ[\w-]{8,}+(?:\.[\w-]++){0,2}"
    r"|(?<=>)[^\s<>\"']++(?=</)"
    # A value of any length that is assigned or follows an option, and any long token.
    rf"|(?:(?<=[:=]){_ASSIGNMENT}|{_OPTION}(?!-)){_QUOTE}(?!//|[:=]|-----)[^\s\"'`,;]++"
    r"|[\w+/-]{16,}+={0,2}"
    r")"
)
# How credentials of well-known public formats begin.
KNOWN_FORMAT_PATTERN = (
    r"^(?:A[KS]IA[0-9A-Z]{16}$|gh[pousr]_|xox[abprs]-|[sr]k[-_]|AIza|eyJ|-----BEGIN )"
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|your|change.?me|dummy|sample|redacted|xxxx|\*\*\*|^[$<{%]"
)
CODE_PATTERN = r"^[A-Za-z_][\w.]*+[(\[<]|^[a-z_]++\.[A-Za-z_.]++$"
CREDENTIAL_WORDS_PATTERN = (
    r"pass(?:w(?:or)?d|phrase)?|pwd|secret|token|credential|bearer|auth|key"
)
HARMLESS_WORDS_PATTERN = (
    r"sha\d*|md5|commit|checksum|digest|etag|uuid|id|revision|integrity|example"
)
SENSITIVE_PATH_PATTERN = r"(?i)\.env|conf|credential|secret|deploy|settings|\.pem$"
HARMLESS_PATH_PATTERN = r"(?i)test|fixture|example|sample|docs?/|readme|lock|\.sum$"


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every finding that might be a secret, with its ``doc_id`` and its ``start`` in characters.

    Args:
        path: The column that says where a document came from, if there is one.
    """
    text = F.expr(TEXT_SQL)
    texts = docs.select(
        doc_key(),
        *alias_columns(
            path=F.col(path).cast("string") if path else "string(NULL)",
            text=text,
            values=evaluate_once(
                F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
            ),
        ),
    )
    # A long name is itself a candidate, so the context reaches back over the one before.
    lead_in = "concat_ws('', get(values, i - 1), gaps[i], leads[i])"
    leads = F.transform(
        "values", lambda value: F.regexp_extract(value, PREFIX_PATTERN, 0)
    )
    finding = f"""struct(
        substr(value, length(leads[i]) + 1), length(gaps[i]) + length(leads[i]),
        right({lead_in}, {CONTEXT_CHARACTERS}), left(gaps[i + 1], {CONTEXT_CHARACTERS}))"""
    findings = (
        texts.filter("size(values) > 0")
        .withColumn("gaps", evaluate_once(F.split("text", CANDIDATE_PATTERN)))
        .withColumn("leads", evaluate_once(leads))
        .selectExpr(
            "doc_key",
            "path",
            f"posexplode_outer(transform(values, (value, i) -> {finding}))",
        )
        .select("doc_key", "path", "pos", "col.*")
        .toDF("doc_key", "path", "place", "value", "gap", "before", "after")
        .distinct()
    )
    so_far = Window.partitionBy("doc_key", "path").orderBy("place")
    start = F.sum(F.col("gap") + F.length("value")).over(so_far) - F.length("value")
    return findings.select(
        "doc_key.doc_id",
        "path",
        *alias_columns(start=start),
        "value",
        "before",
        "after",
    )


def find_common_words(docs: DataFrame, how_many: int = DICTIONARY_WORDS) -> list[str]:
    """The dictionary: the short words of ASCII letters that occur in the most documents."""
    word = f"(?<![\\p{{L}}\\d])[a-zA-Z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![\\p{{L}}\\d])"
    words = F.array_distinct(F.regexp_extract_all(F.expr(TEXT_SQL), F.lit(word), 0))
    mentions = docs.select(F.explode_outer(words)).dropna()
    counts = mentions.groupBy(F.lower("col").alias("word")).count()
    return [
        row["word"] for row in counts.orderBy(F.desc("count"), "word").take(how_many)
    ]


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """The share of the characters of a value's ``pieces`` that lie inside some dictionary word."""
    plain = (word for word in dictionary if re.fullmatch("[a-z]+", word))
    cases = "".join(
        f"WHEN string(substring(piece, i, {n})) IN ({', '.join(map(repr, words))}) THEN {n} "
        for n, words in groupby(sorted(plain, key=len, reverse=True), len)
    )
    longest = f"CASE {cases} ELSE 0 END" if cases else "0"
    in_piece = f"transform(sequence(1, least(length(piece), {PIECE_CHARACTERS})), i -> {longest})"
    return F.expr(f"""aggregate(
            flatten(transform(pieces, piece -> {in_piece})),
            struct(0 AS ahead, 0 AS covered),
            (s, n) -> struct(
                greatest(s.ahead, n, 1) - 1, s.covered + int(greatest(s.ahead, n) > 0)),
            s -> s.covered / greatest(length(value), 1))""")


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = map(F.col, ("value", "before", "after", "path"))
    length = F.greatest(F.length(value), F.lit(1))
    around = F.concat_ws(" ", before, after)

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    return {
        "length": length,
        "transitions": share("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1 / length,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[^a-zA-Z0-9]"),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        "known_format": value.rlike(KNOWN_FORMAT_PATTERN),
        "placeholder": value.rlike(PLACEHOLDER_PATTERN),
        "code": value.rlike(CODE_PATTERN),
        "sensitive_path": path.rlike(SENSITIVE_PATH_PATTERN),
        "harmless_path": path.rlike(HARMLESS_PATH_PATTERN),
        "named_credential": before.rlike(
            rf"(?i)(?:{CREDENTIAL_WORDS_PATTERN})\W+$|://[^\s/]+:$"
        ),
        "named_harmless": before.rlike(
            rf"(?i)(?<![a-z])(?:{HARMLESS_WORDS_PATTERN})\W+$"
        ),
        "near_credential": around.rlike(f"(?i){CREDENTIAL_WORDS_PATTERN}"),
        "near_harmless": around.rlike(rf"(?i)\b(?:{HARMLESS_WORDS_PATTERN})\b"),
    }


def with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add ``features``, a struct of numbers. Null parts of a finding count as empty."""
    numbers = {
        name: F.coalesce(feature.cast("double"), F.lit(0.0))
        for name, feature in _feature_columns(dictionary).items()
    }
    letters = F.lower(F.regexp_replace("value", "[^a-zA-Z]", " "))
    overlapping = (
        f"(?=(.{{1,{PIECE_CHARACTERS + LONGEST_WORD - 1}}})).{{1,{PIECE_CHARACTERS}}}"
    )
    pieces = F.regexp_extract_all(letters, F.lit(overlapping)).cast("array<binary>")
    return (
        findings.withColumn("pieces", pieces)
        .withColumn("features", evaluate_once(F.struct(*alias_columns(**numbers))))
        .drop("pieces")
    )


@dataclass(frozen=True)
class SecretForest:
    """The ``dictionary`` of the features, and each tree's vote as SQL over ``features``."""

    dictionary: Sequence[str]
    trees: Sequence[str]

    def scored(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the share of trees that take a finding for a secret."""
        score = F.expr(f"({' + '.join(self.trees)}) / {len(self.trees)}")
        described = with_features(findings, self.dictionary)
        return described.withColumn("score", evaluate_once(score)).drop("features")


def fit_secret_forest(
    reviewed: DataFrame, dictionary: Sequence[str], max_findings: int = MAX_FINDINGS
) -> SecretForest:
    """Train on a repeatable random sample of at most ``max_findings`` distinct findings.

    Args:
        reviewed: Findings with ``is_secret``. Those where it is null are left out, and
            without any the forest lets every candidate pass.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    distinct = reviewed.select(columns).dropna(subset="is_secret").distinct()
    drawn = distinct.orderBy(F.xxhash64(*columns)).limit(max_findings)
    sample = materialize(
        with_features(drawn, dictionary).selectExpr(
            "double(is_secret) AS label", "features.*"
        )
    )
    if sample.isEmpty():
        return SecretForest(dictionary, ["1"])
    names = sample.columns[1:]
    learner = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="0.5", seed=1
    )
    model = learner.fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    )
    features = [f"features.{name}" for name in names]
    return SecretForest(
        dictionary, [tree_to_sql(tree, features) for tree in model.trees]
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The candidates that score at least the threshold. The secrets themselves are not repeated.

    Texts of any length are scanned whole, and a null or empty one has no findings. A null id
    or path stays null. Rows with the same id, path and text are reported once. Other
    columns are ignored, and no rows give no rows.

    Returns:
        ``doc_id``, ``path``, the ``start`` from 0 and ``length`` in characters, the ``score``,
        a ``hint`` of at most the first four characters, and ``value_sha256``.
    """
    return (
        forest.scored(find_candidates(docs, path))
        .filter(F.col("score") >= threshold)
        .selectExpr(
            "doc_id",
            "path",
            "start",
            "length(value) AS length",
            "score",
            "left(value, int(least(length(value) div 4, 4))) AS hint",
            "sha2(value, 256) AS value_sha256",
        )
    )
