"""Synthetic labelled findings for training the secret scanner until you have labelled your own.

Examples combine a range of value formats and context prefixes. All credentials are fake.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.llm.secret_scan import CONTEXT_CHARACTERS

EXAMPLES_PER_KIND = 60

# SQL expressions that build values from the hex string ``noise``, integer ``n`` and array ``words``.
_hex_sql = "left(noise, {})".format
_alphanumeric_sql = (
    "left(regexp_replace(base64(unhex(noise)), '[^A-Za-z0-9]', ''), {})".format
)
KNOWN_FORMAT_SECRETS = (
    f"'AKIA' || upper({_alphanumeric_sql(16)})",
    f"'ghp_' || {_alphanumeric_sql(36)}",
    f"'xoxb-' || {_hex_sql(12)} || '-' || {_alphanumeric_sql(24)}",
    f"'eyJ' || {_alphanumeric_sql(30)} || '.' || {_hex_sql(40)}",
    "'-----BEGIN RSA PRIVATE KEY-----'",
)
RANDOM_VALUES = (
    _hex_sql("8 + n % 57"),
    _alphanumeric_sql("6 + n % 40"),
    "regexp_replace(left(noise, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
)
HUMAN_PASSWORDS = (
    "initcap(words[0]) || n || '#Q'",
    "words[0] || n % 100",
    f"{_alphanumeric_sql('6 + n % 12')} || '!'",
)
PLACEHOLDER_VALUES = (
    "'YOUR_' || upper(words[0]) || '_KEY_HERE'",
    "'${' || upper(words[0]) || '_PASSWORD}'",
    "repeat('x', 4 + n % 30)",
    "'settings.' || words[0] || '_' || words[1]",
    "words[0] || '_' || words[1] || '()'",
    "initcap(words[0]) || '[' || words[1] || ']'",
    "if(n % 2 = 0, words[0], initcap(words[0]))",
)
HARMLESS_VALUES = (
    f"'AKIA' || upper({_alphanumeric_sql(9)}) || 'EXAMPLE'",
    "translate(left(noise, 1 + n % 20), 'abcdef', '012345')",
    "'load' || initcap(words[0]) || initcap(words[1]) || 'Factory'",
    "'src/' || words[0] || '/' || words[1] || '_v' || n",
    *(
        f"{case_fn}(left(array_join(words, ''), 16 + n % 12))"
        for case_fn in ("lower", "initcap", "upper")
    ),
    "repeat(base64(unhex(left(noise, 96))), 2 + n % 20)",
)
CREDENTIAL_PREFIXES = (
    "password=",
    "db_pwd: ",
    'token = "',
    "Bearer ",
    "postgres://admin:",
)
HARMLESS_PREFIXES = "", "commit ", "sha256: ", "request_id=", "name: "
# Tuples of (prefix, value SQL, is_secret).
FINDING_KINDS = [
    *product(
        (*CREDENTIAL_PREFIXES, *HARMLESS_PREFIXES, ""), KNOWN_FORMAT_SECRETS, [True]
    ),
    *product(CREDENTIAL_PREFIXES, RANDOM_VALUES + HUMAN_PASSWORDS, [True]),
    *product(CREDENTIAL_PREFIXES, PLACEHOLDER_VALUES, [False]),
    *product(
        HARMLESS_PREFIXES,
        RANDOM_VALUES + HUMAN_PASSWORDS + HARMLESS_VALUES + PLACEHOLDER_VALUES[-2:],
        [False],
    ),
]
SECRET_PATHS = (
    "array(NULL, NULL, NULL, 'deploy/prod.env', 'app/settings.py', 'tests/db.py')"
)
HARMLESS_PATHS = (
    "array(NULL, NULL, NULL, 'docs/setup.md', 'app/settings.py', 'yarn.lock')"
)


def generate_labelled_findings(
    spark: SparkSession, dictionary: Sequence[str]
) -> DataFrame:
    """Generate synthetic findings labelled with ``is_secret``, using words from ``dictionary``."""
    value_exprs = list(dict.fromkeys(value_sql for _, value_sql, _ in FINDING_KINDS))
    kinds_sql = ", ".join(
        f"struct('{prefix}' AS lead, {value_exprs.index(value_sql)} AS shape, {is_secret} AS is_secret)"
        for prefix, value_sql, is_secret in FINDING_KINDS
    )
    # Reverse some words to simulate the out-of-vocabulary words found in real identifiers.
    known_word_sql = "known[pmod(hash(noise, i), size(known))]"
    word_sql = f"if(hash(noise) < 0, {known_word_sql}, reverse({known_word_sql}))"
    return (
        spark.range(EXAMPLES_PER_KIND)
        .selectExpr("id", f"posexplode(array({kinds_sql}))")
        .select(
            "col.*",
            *alias_columns(
                noise="sha2(concat(id, '/', pos), 512)",
                n="int(pmod(hash(id, pos), 1000))",
                known=F.split(F.lit(" ".join(dictionary) or "word"), " "),
            ),
        )
        .withColumn("words", F.expr(f"transform(sequence(0, 7), i -> {word_sql})"))
        .selectExpr(
            f"elt(shape + 1, {', '.join(value_exprs)}) AS value",
            f"right(concat_ws(' ', slice(words, 3, 6), lead), {CONTEXT_CHARACTERS}) AS before",
            "concat_ws(' ', '', slice(words, 3, 3)) AS after",
            f"if(is_secret, {SECRET_PATHS}, {HARMLESS_PATHS})[n % 6] AS path",
            "is_secret",
        )
    )
