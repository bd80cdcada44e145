"""Finding and removing benchmark passages in training text, with built-in functions only.

The normalised n-grams of the benchmark are broadcast as a hash set. Every window of words
in the corpus probes it where it lies, and a hit counts once the words themselves agree.
Only the hits are shuffled, and only a document's distinct ones look up their items.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm.documents import TEXT_SQL, doc_key, pack_rows, exclude_keys
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join

WINDOW_WORDS = 10
# Words are separated by every ASCII character that is neither a letter nor a digit. Java looks
# listed characters up in a table, which is three times as fast as trying ranges in turn.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
# A larger set of n-grams is broadcast in shares of about this size, one per pass over the corpus.
MAX_BROADCAST_BYTES = 128 << 20
# What an n-gram takes in the hash set beside its text.
ENTRY_BYTES = 128

_NGRAM_COLUMNS = ["ngram_hash", "ngram"]


def _words() -> Column:
    lowered = F.translate(
        F.expr(TEXT_SQL), string.ascii_uppercase, string.ascii_lowercase
    )
    return evaluate_once(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)).alias(
        "words"
    )


def _ngram_slice() -> Column:
    return F.expr("slice(words, start + 1, width)")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """A table of the distinct windows of each ``item_id``."""
    described = alias_columns(
        ngram=F.array_join(_ngram_slice(), " "),
        ngram_hash=F.xxhash64(_ngram_slice()),
        word="words[start]",
    )
    return materialize(
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("start", F.expr("explode(sequence(0, size(words) - width))"))
        .select(*described, "width", "item_id")
        .distinct()
    )


def _find_ngram_occurrences(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Where in which documents a set of n-grams of checked size occurs."""
    # A window is hashed only at a word that opens an n-gram, and only in such n-grams' widths.
    openings = ngrams.select("word", "width").distinct()
    # As a plain equality, the check of the words would become a join key and run for every window.
    return materialize(
        docs.select(doc_key(), _words())
        .selectExpr("*", "posexplode(words) AS (start, word)")
        .join(F.broadcast(openings), "word")
        .withColumn("ngram_hash", F.xxhash64(_ngram_slice()))
        .join(F.broadcast(ngrams.select(_NGRAM_COLUMNS)), "ngram_hash")
        .filter(F.array_contains(F.array("ngram"), F.array_join(_ngram_slice(), " ")))
        .select("doc_key", "start", "width", *_NGRAM_COLUMNS)
    )


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the documents in which ``window_words`` consecutive words of a benchmark item occur.

    Words are lower-cased from A to Z. An item of fewer words is one window, and a null or
    wordless text, on either side, matches nothing. An item with a null id matches but is not
    listed. Texts of any length are scanned whole. Repeated rows count once, other columns
    are ignored, and an empty table on either side gives no hits.

    Args:
        benchmark: ``item_id`` and ``text``.

    Returns:
        A table with the ``doc_key`` of each such document, the sorted places of its
        ``hit_words``, from 0, and the sorted ``item_ids`` whose windows occur in it.
    """
    item_ngrams = _build_benchmark_ngrams(benchmark, window_words)
    ngrams = materialize(item_ngrams.drop("item_id").distinct())
    total_bytes = (
        ngrams.selectExpr(f"sum({ENTRY_BYTES} + octet_length(ngram))").first()[0] or 1
    )
    passes = math.ceil(total_bytes / broadcast_bytes)
    shares = (
        ngrams.filter(f"pmod(ngram_hash, {passes}) = {turn}") for turn in range(passes)
    )
    found = reduce(
        DataFrame.union, (_find_ngram_occurrences(docs, share) for share in shares)
    )
    covered = "flatten(collect_set(sequence(start, start + width - 1)))"
    words = found.groupBy("doc_key").agg(
        *alias_columns(hit_words=f"sort_array(array_distinct({covered}))")
    )
    distinct_hits = found.select("doc_key", *_NGRAM_COLUMNS).distinct()
    items = (
        lookup_join(distinct_hits, item_ngrams, _NGRAM_COLUMNS, "inner", count_on=found)
        .groupBy("doc_key")
        .agg(*alias_columns(item_ids="sort_array(collect_set(item_id))"))
    )
    return materialize(words.join(items, "doc_key"))


def contamination_report(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``."""
    n_words = F.regexp_count(F.expr(TEXT_SQL), F.lit(WORD_PATTERN)).cast("bigint")
    counted = docs.select(doc_key(), *alias_columns(n_words=n_words))
    return lookup_join(counted, hits, ["doc_key"], costly=True).selectExpr(
        "doc_key.doc_id",
        "n_words",
        "bigint(coalesce(array_size(hit_words), 0)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "hit_words IS NOT NULL AS contaminated",
    )


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any of the ``benchmark_hits``, with all their columns."""
    return exclude_keys(docs, hits)


def remove_contaminated_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Every row of ``docs``, with each hit word and the separators after it cut from its text.

    A null or empty text stays as it is, and a long one is cut whole. Repeated rows are cut alike,
    other columns pass through whatever their names, and no rows give no rows.
    """
    text = F.col("row.text")
    opening = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0)
    is_hit = F.col("hit_words").isNotNull()
    clean = "transform(array_except(sequence(0, size(pieces) - 1), hit_words), i -> pieces[i])"
    rest = F.when(is_hit, F.concat(opening, F.array_join(F.expr(clean), ""))).otherwise(
        text
    )
    return (
        lookup_join(pack_rows(docs), hits, ["doc_key"])
        .withColumn("pieces", evaluate_once(F.when(is_hit, pieces)))
        .select(F.col("row").withField("text", rest).alias("row"))
        .select("row.*")
    )
