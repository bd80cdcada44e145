"""Byte-level BPE encoding, using a global shuffle of distinct words, and decoding.

1. Texts are split into words, one block of documents at a time. Each block is dictionary-encoded
   as its distinct words and a layout: the dictionary index of the word at each position.
2. The words are hash-partitioned, so all blocks' requests for a word go to the same shard,
   which encodes it once.
3. The token ids are joined back to the blocks and put in order using the layouts.

Even the most frequent word is shuffled once per block, not once per occurrence. The words that a
block sends to a shard are packed into one row, since a row is several times the size of a word.
Layouts are written to a bucketed table and are never shuffled.
"""

import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlab.functions import alias_columns
from pitchlab.llm.documents import TEXT_BYTES_SQL
from pitchlab.llm.tokenizer import Tokenizer
from pitchlab.plans.scratch import materialize_bucketed
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import GROUPS_PER_TASK

# Larger blocks shuffle fewer words but need more memory: about ten times this per task.
BLOCK_BYTES = 8 << 20
# Per-document overhead, so that empty texts also count towards the block size.
DOCUMENT_BYTES = 16
DECODE_BATCH_SIZE = 256
# This byte never occurs in valid UTF-8.
WORD_SEPARATOR = b"\xff"

# Computes a column from a batch of token id arrays.
ArrayTransform = Callable[[pa.Array], pa.Array]

BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int32()),
        "layout": pa.binary(),
        "word_shards": pa.binary(),
        "requests": pa.list_(pa.struct({"shard": pa.int32(), "words": pa.binary()})),
    }
)


def _to_byte_planes(values: array) -> bytes:
    """Split 32-bit integers into byte planes (all first bytes, and so on) to aid compression."""
    return np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(planes.as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
    )


class _DocumentBlock:
    """A block of consecutive documents whose words are dictionary-encoded."""

    def __init__(self):
        self.size = 0
        self._numbers = defaultdict(count().__next__)
        self._layout = array("I")
        self._doc_ids = []
        self._doc_ends = []

    def add(self, doc_id: int | None, words: list[str], text_bytes: int) -> None:
        self.size += DOCUMENT_BYTES + text_bytes
        self._layout.extend(map(self._numbers.__getitem__, words))
        self._doc_ids.append(doc_id)
        self._doc_ends.append(len(self._layout))

    def row(self, num_shards: int) -> pa.RecordBatch:
        word_shards = array("I")
        requests = defaultdict(list)
        for word in map(str.encode, self._numbers):
            shard = zlib.crc32(word) % num_shards
            word_shards.append(shard)
            requests[shard].append(word)
        values = (
            self._doc_ids,
            self._doc_ends,
            _to_byte_planes(self._layout),
            _to_byte_planes(word_shards),
            [(shard, WORD_SEPARATOR.join(words)) for shard, words in requests.items()],
        )
        return pa.record_batch([[value] for value in values], schema=BLOCK_SCHEMA)


def _split_into_blocks(
    docs: DataFrame, tokenizer: Tokenizer, num_shards: int, block_bytes: int
) -> DataFrame:
    """Group documents into blocks, returning one row per ``block``."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split = tokenizer.splitter()
        block = _DocumentBlock()
        for batch in batches:
            for doc_id, value in zip(
                batch["doc_id"].to_pylist(), batch["text"], strict=True
            ):
                text = value.as_py()
                block.add(doc_id, split(text), len(text))
                if block.size >= block_bytes:
                    yield block.row(num_shards)
                    block = _DocumentBlock()
        if block.size:
            yield block.row(num_shards)

    return (
        docs.select(*alias_columns(doc_id="bigint(doc_id)", text=TEXT_BYTES_SQL))
        .mapInArrow(split_into_blocks, from_arrow_schema(BLOCK_SCHEMA))
        .withColumn("block", F.monotonically_increasing_id())
    )


def _id_format(tokenizer: Tokenizer) -> tuple[str, int]:
    """Return the narrowest array typecode for the ids, and an end-of-word sentinel id."""
    sentinel = max(tokenizer.ranks.values()) + 1
    return "H" if sentinel < 1 << 16 else "I", sentinel


def _encode_words(blocks: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode the words of each ``block`` and ``shard`` as token ``ids``, preserving order."""
    id_type, sentinel = _id_format(tokenizer)
    encoders = []

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoders:
            encoders.append(tokenizer.word_encoder())
        encode_word = cache(
            lambda word: array(
                id_type, [*encoders[0](word.decode()), sentinel]
            ).tobytes()
        )
        for batch in batches:
            requests = (words.as_py().split(WORD_SEPARATOR) for words in batch["words"])
            ids = pa.array(
                (b"".join(map(encode_word, words)) for words in requests), pa.binary()
            )
            yield batch.drop_columns("words").append_column("ids", ids)

    requests = blocks.select("block", F.inline("requests"))
    return requests.groupBy("shard").applyInArrow(
        encode_shard, "block bigint, shard int, ids binary"
    )


def _reassemble_documents(
    encoded_blocks: DataFrame,
    tokenizer: Tokenizer,
    derived: Mapping[str, ArrayTransform],
) -> DataFrame:
    """Rebuild documents from each block's encoded words (``answers``), ordered by shard."""
    id_type, sentinel = _id_format(tokenizer)

    def build_output_batch(doc_ids: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        derived_columns = {name: derive(ids) for name, derive in derived.items()}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **derived_columns})

    def reassemble_block(block: pa.StructScalar) -> pa.RecordBatch:
        delimited_ids = np.frombuffer(b"".join(block["answers"].as_py() or []), id_type)
        word_ends = np.flatnonzero(delimited_ids == sentinel)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        word_ids = pa.ListArray.from_arrays(
            offsets, delimited_ids[delimited_ids != sentinel].astype(np.int32)
        )
        positions = np.empty(len(word_ends), np.int32)
        positions[np.argsort(_from_byte_planes(block["word_shards"]), stable=True)] = (
            np.arange(len(word_ends))
        )
        ordered_ids = word_ids.take(positions[_from_byte_planes(block["layout"])])
        doc_offsets = ordered_ids.offsets.take(np.append(0, block["doc_ends"].values))
        ids = pa.ListArray.from_arrays(doc_offsets, ordered_ids.values)
        return build_output_batch(block["doc_ids"].values, ids)

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(reassemble_block, batch.to_struct_array())

    empty_batch = build_output_batch(
        pa.array([], pa.int64()), pa.array([], pa.list_(pa.int32()))
    )
    return encoded_blocks.mapInArrow(
        reassemble_partition, from_arrow_schema(empty_batch.schema)
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    block_bytes: int = BLOCK_BYTES,
    **derived: ArrayTransform
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of every row, without special tokens.

    A null or empty text has no ids, and a text longer than ``block_bytes`` enlarges its block.
    Null ids and duplicate rows are encoded like any others, extra columns are ignored, and
    empty input gives empty output. A task holds one block, or the distinct words of one shard;
    the number of shards scales with the session's shuffle partitions.

    Args:
        derived: Extra columns, such as one from ``make_decoder``. They are computed in the same
            task as the ids; a UDF over the result would double each executor's Python workers.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    blocks = _split_into_blocks(
        docs, tokenizer, GROUPS_PER_TASK * num_partitions, block_bytes
    )
    blocks = materialize_bucketed(blocks, "block", num_partitions)
    encoded_words = (
        _encode_words(blocks, tokenizer)
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(*alias_columns(answers="sort_array(collect_list(struct(shard, ids))).ids"))
    )
    encoded_blocks = blocks.drop("requests").join(
        encoded_words.hint("merge"), "block", "left"
    )
    return _reassemble_documents(encoded_blocks, tokenizer, derived)


def make_decoder(tokenizer: Tokenizer) -> ArrayTransform:
    """Return a function that decodes arrays of token ids to bytes.

    An array decodes to null if it is null or contains a null or unknown id. The vocabulary has
    a fixed size, so every task looks up its ids in a local copy. This preserves their order,
    which a shuffle join would have to restore.
    """

    def decode(documents: pa.Array) -> pa.Array:
        token_ids = pa.array(tokenizer.ranks.values(), pa.int32())
        token_bytes = pa.array(tokenizer.ranks.keys(), pa.binary())
        texts = [pa.array([], pa.binary())]
        for start in range(0, len(documents), DECODE_BATCH_SIZE):
            batch = pa.concat_arrays([documents.slice(start, DECODE_BATCH_SIZE)])
            tokens = token_bytes.take(pc.index_in(batch.values, token_ids))
            by_document = pa.ListArray.from_arrays(
                batch.offsets, tokens, mask=batch.is_null()
            )
            texts.append(pc.binary_join(by_document, b""))
        return pa.concat_arrays(texts)

    return decode


def decode_ids(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode a column of token id arrays to bytes using ``make_decoder``."""
    return F.arrow_udf(make_decoder(tokenizer), "binary")(ids.cast("array<int>"))
