"""A byte-pair encoding (BPE) vocabulary with end-of-word suffixes and vectorised batch operations.

Text is first pre-tokenized (see `Vocabulary.spell`): normalised, split into pre-tokens, and written with one space
after each. The byte before a space ends its word, and merges never cross that boundary. Pre-tokenized text can
therefore be split between any two bytes of a pre-token, and the tokens of the parts can be recombined without the
original text.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_bounds, concat_ranges, find_run_bounds
from starloom.llm.words import SPACE, Words, to_binary_array, get_bytes_and_bounds

# Bytes that byte-level vocabularies map to themselves. The others map to consecutive code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Bytes from this value up never occur in UTF-8, so each can represent a special token.
_FIRST_SPARE_BYTE = 0xF5
# The normalisation and splitting rules that pre-tokenization assumes.
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Under those rules, Latin-1 letters followed by simple punctuation split into exactly those two pre-tokens.
_PUNCTUATION = '!"#$%&()*+,./:;=?@_'
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Lookup tables loaded from a `tokenizers` JSON file. Their size is fixed, so they are serialised with tasks."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_tokens
        suffix = model["end_of_word_suffix"]
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_bytes = {
            text: bytes([_FIRST_SPARE_BYTE + i])
            for i, text in enumerate(special_tokens)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        self._byte_of = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        alphabet = [
            chr(byte if byte in _VISIBLE_BYTES else 256 + remapped_bytes.index(byte))
            for byte in range(256)
        ]
        self._symbols = np.array(
            [
                [token_to_id[char + ending] for char in alphabet]
                for ending in ("", suffix)
            ],
            np.int32,
        )
        self._symbols[
            :, _FIRST_SPARE_BYTE : _FIRST_SPARE_BYTE + len(special_tokens)
        ] = list(special_tokens.values())

        self.size = max(token_to_id.values()) + 1
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = np.array(
            [
                token_to_id[left] * self.size + token_to_id[right]
                for left, right in merges
            ],
            np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )

        names = [None] * self.size
        readable = [None] * self.size
        pretokenized = [b""] * self.size
        for name, token_id in token_to_id.items():
            token_bytes = self._raw_bytes(
                name.removesuffix(suffix)
            ) + b" " * name.endswith(suffix)
            names[token_id], readable[token_id], pretokenized[token_id] = (
                name,
                token_bytes,
                token_bytes,
            )
        for name, token_id in special_tokens.items():
            readable[token_id], pretokenized[token_id] = (
                name.encode() + b" ",
                self._special_bytes[name] + b" ",
            )
        self.names = pa.array(names, pa.binary())
        self.readable = pa.array(readable)
        self._spelled = pa.array(pretokenized)

    def spell(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize texts, processing each distinct word once.

        Words matching `_PLAIN_WORD` take a vectorised fast path; the rest fall back to per-word processing.
        """
        words = Words.between_spaces(texts)
        word_ids, unique_words = words.interned()
        unique_words = pc.ascii_rtrim(unique_words.cast(pa.string()), " ")
        needs_fallback = pc.invert(pc.match_substring_regex(unique_words, _PLAIN_WORD))
        fallback_words = pa.array(
            [
                self._spell_word(word)
                for word in unique_words.filter(needs_fallback).to_pylist()
            ],
            pa.binary(),
        )

        lowercased = pc.utf8_lower(unique_words)
        data, bounds = get_bytes_and_bounds(lowercased)
        letters_end = (
            bounds[:-1]
            + pc.binary_length(pc.ascii_rtrim(lowercased, _PUNCTUATION)).to_numpy()
        )
        has_punctuation = letters_end < bounds[1:]
        data = np.insert(
            data, np.append(bounds[1:], letters_end[has_punctuation]), SPACE
        )
        plain_words = to_binary_array(
            data, bounds + lengths_to_bounds(1 + has_punctuation)
        )

        data, bounds = get_bytes_and_bounds(
            pc.replace_with_mask(plain_words, needs_fallback, fallback_words).take(
                word_ids
            )
        )
        return to_binary_array(data, bounds[words.bounds])

    def respell(self, sequences: list[np.ndarray]) -> pa.Array:
        """Decode each token sequence back to pre-tokenized text."""
        data, bounds = get_bytes_and_bounds(
            self._spelled.take(np.concatenate(sequences))
        )
        return to_binary_array(
            data,
            bounds[lengths_to_bounds(np.array([len(tokens) for tokens in sequences]))],
        )

    def merge(self, pretokenized: pa.Array) -> pa.ListArray:
        """Encode pre-tokenized texts as token IDs. Each iteration applies the lowest-rank merge in each pre-token."""
        data, bounds = get_bytes_and_bounds(pretokenized)
        non_space_idx = np.flatnonzero(data != SPACE)
        is_word_end = np.append(data[1:] == SPACE, False)[non_space_idx]
        symbols = self._symbols[is_word_end.view(np.uint8), data[non_space_idx]]
        text_bounds = np.searchsorted(non_space_idx, bounds)
        is_boundary = np.append(True, is_word_end)
        is_boundary[text_bounds] = True
        lengths = np.diff(np.flatnonzero(is_boundary))

        # `tokens` stores each token at the position of its first byte. The other arrays hold only unfinished pre-tokens.
        tokens = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        is_last = is_boundary[1:].copy()
        ranks = np.where(is_last, _NO_MERGE, self._ranks(symbols, np.roll(symbols, -1)))
        while len(symbols):
            starts = lengths_to_bounds(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[left], is_last[left], is_active[left + 1] = (
                self._merged[ranks[left]],
                is_last[left + 1],
                False,
            )
            tokens[positions[left]], tokens[positions[left + 1]] = symbols[left], -1
            ranks[left] = ranks[np.maximum(left - 1, 0)] = -1

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            is_last = is_last[active_idx]
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            stale_idx = np.flatnonzero(ranks < 0)
            next_symbols = symbols.take(stale_idx + 1, mode="clip")
            ranks[stale_idx] = np.where(
                is_last[stale_idx],
                _NO_MERGE,
                self._ranks(symbols[stale_idx], next_symbols),
            )
        token_positions = np.flatnonzero(tokens >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, text_bounds), tokens[token_positions]
        )

    @cached_property
    def _rank_of_pair(self) -> pd.Index:
        return pd.Index(self._pairs)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._rank_of_pair.get_indexer(
            left.astype(np.int64) * self.size + right
        ).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _spell_word(self, word: str) -> bytes:
        pretokens = []
        for part in self._special_pattern.split(word):
            if part in self._special_bytes:
                pretokens.append(self._special_bytes[part])
            else:
                splits = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                pretokens += [self._raw_bytes(pretoken) for pretoken, _ in splits]
        return b"".join(pretoken + b" " for pretoken in pretokens)

    def _raw_bytes(self, token_text: str) -> bytes:
        return token_text.translate(self._byte_of).encode("latin-1", "replace")


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where identical pairs overlap (as in "aaaa")."""
    run_lengths = np.diff(find_run_bounds(positions - np.arange(len(positions))))
    return (
        positions
        if len(run_lengths) == len(positions)
        else positions[concat_ranges(0, run_lengths) % 2 == 0]
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    special_tokens = config["added_tokens"]
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if not (
        model.get("end_of_word_suffix")
        and not any(model.get(option) for option in unsupported_options)
        and (config["normalizer"] or {}).get("normalizers") == _SUPPORTED_NORMALIZERS
        and [pretokenizer["type"] for pretokenizer in pretokenizers]
        == ["Split", "ByteLevel"]
        and pretokenizers[0]["pattern"] == {"Regex": _SPLIT_PATTERN}
        and config["decoder"] is None
        and len(special_tokens) <= 256 - _FIRST_SPARE_BYTE
        and not any(
            token["normalized"] or token["single_word"] for token in special_tokens
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE tokenizers with word ends and no decoder are supported"
        )
