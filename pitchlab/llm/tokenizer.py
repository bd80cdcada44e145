"""A byte-level BPE tokenizer that pre-tokenizes text into words and encodes words as tokens."""

import base64
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import regex
import tiktoken

# The pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A fixed vocabulary, small enough to serialize in a task closure.

    Attributes:
        ranks: Maps each token to its id, which is also its merge rank.
        pattern: Regex matching the words (pre-tokens) within which merges are applied.
        unassigned: Characters that the pattern must not treat as letters or numbers.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    unassigned: frozenset[str] = frozenset()

    def splitter(self) -> Callable[[bytes], list[str]]:
        """Return a function that splits text into words. Invalid UTF-8 becomes U+FFFD."""
        word_re = regex.compile(self.pattern)
        replacements = dict.fromkeys(map(ord, self.unassigned), "\ufffd")

        def split(text_bytes: bytes) -> list[str]:
            text = text_bytes.decode(errors="replace")
            if text.isascii() or self.unassigned.isdisjoint(text):
                return word_re.findall(text)
            return [
                text[slice(*m.span())]
                for m in word_re.finditer(text.translate(replacements))
            ]

        return split

    def word_encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a single word as token ids."""
        encoding = tiktoken.Encoding(
            "word", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return encoding.encode_ordinary


@cache
def _chars_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and numbers in the newer Unicode tables of ``regex`` that tiktoken lacks."""
    alphanumeric = r"[\p{L}\p{N}]"
    chars = "".join(
        regex.findall(alphanumeric, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alphanumeric, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(chars) - frozenset(probe.decode(probe.encode_ordinary(chars)))


def load_tokenizer(rank_file: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a tokenizer from a ``.tiktoken`` file with one base64 token and its rank per line."""
    entries = map(bytes.split, Path(rank_file).read_bytes().strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return Tokenizer(ranks, pattern, _chars_unknown_to_tiktoken())
