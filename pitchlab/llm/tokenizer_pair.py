"""Encode the same texts word by word with a byte-level BPE and a SentencePiece tokenizer.

Neither tokenizer lets a token span a word and the following space. Each batch of texts is
therefore split at those boundaries, and only words missing from the task's cache are encoded.
"""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

SPACE_MARK = "▁"
# A task clears its word cache once it exceeds this size.
CACHE_BYTES = 48 << 20
# Words concatenated into one tokenizer input, which is faster than encoding them individually.
WORDS_PER_BATCH = 32

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "a_ids": _TOKEN_IDS_TYPE, "b_ids": _TOKEN_IDS_TYPE}
)
# A byte that could be the final byte of a whitespace character never ends a word.
_ENDS_WORD = np.ones(256, bool)
_ENDS_WORD[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers A and B, small enough to include in a task closure."""

    byte_level_json: str
    piece_model: bytes


def load_tokenizer_pair(
    byte_level_file: str | Path, spm_file: str | Path
) -> TokenizerPair:
    """Load a ``tokenizers`` JSON file as tokenizer A and a SentencePiece model as tokenizer B."""
    pair = TokenizerPair(
        Path(byte_level_file).read_text("utf-8"), Path(spm_file).read_bytes()
    )
    pre_tokenizer = json.loads(pair.byte_level_json)["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        raise ValueError(f"{byte_level_file} is no byte-level BPE that splits at words")
    model = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)
    if any(
        SPACE_MARK in model.id_to_piece(i).lstrip(SPACE_MARK) for i in range(len(model))
    ):
        raise ValueError(f"{spm_file} has pieces that span words")
    return pair


def _byte_level_token_bytes(tokenizer: tokenizers.Tokenizer) -> list[bytes]:
    """Return each token id's bytes. Unprintable bytes are stored as code points from 256 up."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_token_bytes(
    model: sentencepiece.SentencePieceProcessor,
) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for i, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]


def _has_empty_encoding(sides: list[pa.ListArray]) -> np.ndarray:
    return np.minimum(*(side.value_lengths().to_numpy() for side in sides)) == 0


class PairEncoder:
    """Per-task encoder for both tokenizers. ``sizes`` holds each one's byte length per token id."""

    def __init__(self, pair: TokenizerPair):
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = tokenizers.Tokenizer.from_str(pair.byte_level_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)
        token_bytes = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in token_bytes]
        self.sizes = [pc.binary_length(vocab).to_numpy() for vocab in self._spellings]
        self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)

    def _encode_whole(self, runs: list[bytes]) -> list[pa.ListArray]:
        """Encode runs of words with each tokenizer. Encodings that fail to round-trip are empty."""
        texts = [run.decode(errors="replace") for run in runs]
        a_ids = [
            enc.ids
            for enc in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        sides = []
        for vocab, id_lists in zip(self._spellings, (a_ids, b_ids), strict=True):
            ids = pa.array(id_lists, _TOKEN_IDS_TYPE)
            tokens = pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values))
            is_lossless = pc.equal(
                pc.binary_join(tokens, b""), pa.array(runs, pa.binary())
            )
            sides.append(pc.if_else(is_lossless, ids, pa.scalar([], _TOKEN_IDS_TYPE)))
        return sides

    def _encode_words(self, words: pa.Array) -> list[pa.ListArray]:
        """Encode words in concatenated runs, then split each tokenizer's ids by word."""
        offsets = np.append(0, np.cumsum(pc.binary_length(words)))
        joined = words.buffers()[2].to_pybytes()
        ends_run = ~_ENDS_WORD[np.frombuffer(joined, np.uint8)[offsets[1:] - 1]]
        ends_run[::-WORDS_PER_BATCH] = True
        sides = self._encode_whole(
            [joined[a:b] for a, b in pairwise([0, *offsets[1:][ends_run]])]
        )
        if _has_empty_encoding(sides).any():
            return self._encode_whole(words.to_pylist())
        ends = (
            np.cumsum(sizes[ids.values])
            for sizes, ids in zip(self.sizes, sides, strict=True)
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(token_ends, offsets, "right"), ids.values
            )
            for token_ends, ids in zip(ends, sides, strict=True)
        ]

    def _look_up(self, words: pa.Array) -> list[pa.ListArray]:
        """Return each tokenizer's ids for distinct words, encoding and caching any cache misses."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        if len(hits) < len(words):
            misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
            encoded = pa.record_batch(
                [misses, *self._encode_words(misses)], _WORD_CACHE_SCHEMA
            )
            self._known, hits = (
                pa.concat_batches([old, encoded]) for old in (self._known, hits)
            )
        return hits.take(pc.index_in(words, hits["word"])).columns[1:]

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the A and B token ids of each text, encoded with a leading space.

        Both id lists are empty if the text is empty or either tokenizer fails to round-trip it.
        """
        joined = b"".join(b" " + text for text in texts if text)
        data = np.frombuffer(joined, np.uint8)
        text_offsets = np.cumsum([0, *(len(text) + bool(text) for text in texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _ENDS_WORD[data[:-1]]
        # B cannot encode a lone space, so a trailing space stays attached to the last word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        indexed = words.dictionary_encode()
        first_words = np.searchsorted(word_offsets, text_offsets)
        sides = self._look_up(indexed.dictionary)
        is_lossy = _has_empty_encoding(sides)
        if is_lossy.any():
            errors = np.diff(
                np.append(0, np.cumsum(is_lossy[indexed.indices]))[first_words]
            )
            return self.encode(
                [b"" if n else text for text, n in zip(texts, errors, strict=True)]
            )
        word_ids = (side.take(indexed.indices) for side in sides)
        a, b = (
            pa.ListArray.from_arrays(w.offsets.take(first_words), w.values)
            for w in word_ids
        )
        return a, b
