"""Vectorised byte-pair encoding (BPE) token counts over all pre-tokens in a batch.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the lowest-ranked
pair in every sequence and drops sequences with no merges left. The remaining symbols are the tokens.
"""

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from cartcast.llm.documents import text_column
from cartcast.llm.ragged import counts_to_offsets, runs
from cartcast.schemas import LONG, schema

_BATCH_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max

# The pattern that the tokenizers library's byte-level pre-tokenizer applies when use_regex is set.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the merge with rank ``r`` replaces ``pairs[r]`` with ``products[r]``. Bytes are mapped
    to their initial symbols by ``inner``, except for the last byte of a sequence, which uses ``final``.
    """

    inner: np.ndarray
    final: np.ndarray
    pairs: pd.Index
    products: np.ndarray

    @classmethod
    def of(cls, model: dict) -> Self:
        """Build the table from the ``model`` section of a tokenizer file."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("Only plain byte-pair models are supported.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, products = np.array(merge_ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        producer_ranks = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(producer_ranks, products, ranks)
        # With out-of-order merges, merging all occurrences of a pair at once could differ from merging sequentially.
        if (np.maximum(producer_ranks[left], producer_ranks[right]) > ranks).any():
            raise ValueError("A merge uses a symbol that a later merge makes.")
        inner, final = (
            [vocab[char + ending] for char in _byte_level_alphabet()]
            for ending in ("", suffix)
        )
        return cls(
            np.int32(inner),
            np.int32(final),
            pd.Index(left << 32 | right),
            products.astype(np.int32),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, _NO_MERGE, indices)

    def count_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the symbols in each non-empty byte sequence after applying all merges."""
        counts = np.zeros(len(lengths), np.int64)
        active_ids = np.arange(len(lengths))
        last_positions = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        ranks = np.empty(len(data), np.int32)
        symbols[last_positions] = self.final[data[last_positions]]
        ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
        ranks[last_positions] = _NO_MERGE
        while len(active_ids):
            offsets = counts_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            counts[active_ids[~can_merge]] = lengths[~can_merge]
            keep = target_ranks < _NO_MERGE
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep & (ranks == target_ranks))
            )
            symbols[positions], keep[positions + 1] = (
                self.products[ranks[positions]],
                False,
            )
            changed = np.zeros(len(symbols), bool)
            changed[positions] = True
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[
                can_merge
            ]
            active_ids = active_ids[can_merge]
            symbols = symbols[keep]
            ranks = ranks[keep]
            changed = changed[keep]
            stale_positions = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale_positions] = self.ranks(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
            ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        return counts


@dataclass(frozen=True)
class TextSplitter:
    """Normalises a text and splits it into pre-tokens.

    Python's string functions are many times faster than the tokenizer's, but the two may use different Unicode
    versions. A text containing a character that was added or changed category after Unicode 3.2 therefore
    falls back to the tokenizer's own ``normalizer`` and ``pre_tokenizer``.
    """

    steps: list[dict]
    pattern: str
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    unsettled: re.Pattern

    @classmethod
    def of(cls, config: dict) -> Self:
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        if any(
            step not in ({"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER)
            for step in steps
        ):
            raise ValueError(
                "Only composition, lower case and single spaces are supported as normalizers."
            )
        match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                pattern = _BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if not regex.compile(pattern).groups:
                pass
            case _:
                raise ValueError(
                    "Only byte-level pre-tokenizers that keep the matches of a pattern are supported."
                )
        tokenizer = Tokenizer.from_str(json.dumps(config))
        return cls(
            steps,
            pattern,
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            _unstable_unicode_pattern(),
        )

    def split(self, text: str) -> list[str]:
        if not text.isascii() and self.unsettled.search(text):
            pieces = self.pre_tokenizer.pre_tokenize_str(
                self.normalizer.normalize_str(text) if self.steps else text
            )
            return [
                piece.translate(self._byte_of_letter).encode("latin-1").decode()
                for piece, _ in pieces
            ]
        for step in self.steps:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Lowercase":
                # The tokenizer lowercases each character independently, so it never produces a final sigma.
                text = text.replace("Σ", "σ").lower()
            else:
                text = regex.sub(r"\s{2,}|[^\S ]", " ", text)
        return regex.findall(self.pattern, text)

    @cached_property
    def _byte_of_letter(self) -> dict[int, int]:
        return {ord(char): byte for byte, char in enumerate(_byte_level_alphabet())}


@dataclass(frozen=True)
class TokenCounter:
    """Counts the tokens a byte-level BPE tokenizer produces without added tokens, truncation or padding."""

    splitter: TextSplitter
    merges: MergeTable
    special: re.Pattern

    @classmethod
    def load(cls, filename: str, folder: str | None = None) -> Self:
        """Load a file in the tokenizers library's JSON format, by default from ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        )
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "Only special tokens that are matched as they stand are supported."
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        return cls(
            TextSplitter.of(config), MergeTable.of(config["model"]), special_pattern
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Each occurrence of a special token counts as one token."""
        text_segments = [self.special.split(text) for text in texts.to_pylist()]
        pre_token_lists = (
            list(chain.from_iterable(map(self.splitter.split, segments)))
            for segments in text_segments
        )
        pre_tokens = pa.array(
            pre_token_lists, pa.list_(pa.binary()), size=len(text_segments)
        )
        encoded = pre_tokens.flatten().dictionary_encode()
        data = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint8)
        symbol_counts = self.merges.count_symbols(
            data, pc.binary_length(encoded.dictionary).to_numpy()
        )
        token_offsets = counts_to_offsets(symbol_counts[encoded.indices.to_numpy()])
        return np.diff(token_offsets[pre_tokens.offsets.to_numpy()]) + [
            len(segments) - 1 for segments in text_segments
        ]


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and rows with a null id.
    Counts cover the full text and are 0 if it is null or empty."""
    counts = text_column(
        lambda texts: {"n_tokens": counter.count(texts)},
        schema(n_tokens=LONG),
        _BATCH_BYTES,
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast(LONG)
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), counts["n_tokens"].alias("n_tokens")
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, as in ``aaaa``, starting with the leftmost."""
    starts, lengths = runs(positions - np.arange(len(positions)))
    return positions[(positions - np.repeat(positions[starts], lengths)) % 2 == 0]


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused code point from 256."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(substitutes)
        for byte in range(256)
    ]


def _unstable_unicode_pattern() -> re.Pattern:
    """Build a regex for characters absent from Unicode 3.2's Basic Multilingual Plane or recategorised since."""
    old_category = unicodedata.ucd_3_2_0.category
    category = unicodedata.category
    stable = np.flatnonzero(
        [
            old_category(chr(cp)) == category(chr(cp)) not in ("Cn", "Cs")
            for cp in range(0x10000)
        ]
    )
    starts, lengths = runs(stable - np.arange(len(stable)))
    ranges = zip(stable[starts].tolist(), stable[starts + lengths - 1].tolist())
    return re.compile(
        "[^" + "".join(rf"\u{first:04x}-\u{last:04x}" for first, last in ranges) + "]"
    )
