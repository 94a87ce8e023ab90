"""Divide-and-conquer byte-pair encoding (BPE), and decoding.

Long text is bisected recursively, ignoring word boundaries. The leaves are encoded independently and merged
bottom-up: a window of tokens around each boundary is re-encoded, doubling in size until its outermost tokens
are unchanged. A token sequence is the encoding of its text if and only if every adjacent pair of tokens is the
encoding of its own text, so the result is exact.

The tree is used at two levels. Spark distributes the leaves of a long document across tasks, and within a task
the leaves of a long pre-token (a piece without spaces) are encoded as one batch.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    sha2,
    transform,
    unhex,
)

from starloom.llm.arrays import lengths_to_bounds
from starloom.llm.tasks import (
    Columns,
    apply_arrow_udf,
    with_arrow_columns,
    map_groups,
    map_chunks,
    unused_column_name,
    sanitize_text,
)
from starloom.llm.vocabulary import Vocabulary
from starloom.llm.words import SPACE, to_binary_array, get_bytes_and_bounds
from starloom.operators.joins import lookup_join

# BPE merging takes one iteration per token of the longest piece, so pieces above this size are bisected.
_PIECE_BYTES = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = 32 << 10
) -> DataFrame:
    """Tokenize each full text into an `ids` column, matching the `tokenizers` library with no special tokens added.

    Special tokens already in the text are mapped to their ids. Texts of up to `leaf_bytes` are encoded without a
    shuffle. Longer texts are split into leaves, which are deduplicated across rows and shuffled. Null or empty text
    yields no tokens. Each input row is returned once with its other columns, and any existing `ids` column is
    overwritten. Empty input produces empty output.
    """
    if leaf_bytes < 8:
        raise ValueError("leaves need at least eight bytes")
    is_long = coalesce(octet_length("text"), lit(0)) > leaf_bytes
    short_docs = _encode_without_shuffle(docs.filter(~is_long), vocabulary)

    join_key = unused_column_name(docs, "_text_digest")
    long_docs = (
        docs.filter(is_long).drop("ids").withColumn(join_key, unhex(sha2("text", 256)))
    )
    split = partial(_split_texts, vocabulary, leaf_bytes)
    leaves = map_chunks(
        long_docs.select(join_key, sanitize_text()),
        split,
        "digest binary, leaf long, spelled binary",
    )
    unique_leaves = leaves.dropDuplicates(["digest", "leaf"])
    encoded_leaves = map_chunks(
        unique_leaves,
        partial(_encode_leaves, vocabulary),
        "digest binary, leaf long, ids array<int>",
    )
    encoded_texts = map_groups(
        encoded_leaves,
        "digest",
        partial(_merge_leaves, vocabulary),
        "digest binary, ids array<int>",
    )
    return short_docs.unionByName(
        lookup_join(long_docs, encoded_texts.toDF(join_key, "ids"), [join_key]).drop(
            join_key
        )
    )


def decoded(ids: Column, vocabulary: Vocabulary, readable: bool = False) -> Column:
    """Decode an array of token ids to text, including special tokens.

    The default output matches the `tokenizers` library: token strings separated by spaces. With `readable`, it is
    the normalized text with a space between pieces. Null and unknown ids are skipped, and a null array is treated
    as empty.
    """
    text = apply_arrow_udf(
        partial(_decode_token_ids, vocabulary, readable), "decoded binary", ids
    )["decoded"].cast("string")
    return rtrim(make_valid_utf8(text)) if readable else text


def bisect_text(spelled: bytes, max_bytes: int) -> list[bytes]:
    """Bisect pre-tokenized text until every part fits in `max_bytes`, never splitting before a word's trailing space."""
    if len(spelled) <= max_bytes:
        return [spelled]
    middle = len(spelled) // 2
    middle += spelled[middle] == SPACE
    return bisect_text(spelled[:middle], max_bytes) + bisect_text(
        spelled[middle:], max_bytes
    )


def merge_leaf_tokens(
    vocabulary: Vocabulary, trees: list[list[np.ndarray]]
) -> list[np.ndarray]:
    """Merge each text's leaf tokens into one sequence, re-encoding all boundaries of a tree level as one batch."""
    while any(len(parts) > 1 for parts in trees):
        merged = iter(
            _merge_sequence_pairs(
                vocabulary,
                [pair for parts in trees for pair in zip(parts[0::2], parts[1::2])],
            )
        )
        trees = [
            [next(merged) for _ in parts[1::2]] + parts[len(parts) // 2 * 2 :]
            for parts in trees
        ]
    return [parts[0] for parts in trees]


def _merge_sequence_pairs(
    vocabulary: Vocabulary, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    merged: dict[int, np.ndarray] = {}
    radius = 2
    while len(merged) < len(pairs):
        pending = [
            (index, *pair) for index, pair in enumerate(pairs) if index not in merged
        ]
        windows = [
            np.concatenate([left[-radius:], right[:radius]])
            for _, left, right in pending
        ]
        for (index, left, right), reencoded in zip(
            pending, _to_numpy_arrays(vocabulary.merge(vocabulary.respell(windows)))
        ):
            left_stable = radius >= len(left) or reencoded[0] == left[-radius]
            right_stable = radius >= len(right) or reencoded[-1] == right[radius - 1]
            if left_stable and right_stable:
                merged[index] = np.concatenate(
                    [left[:-radius], reencoded, right[radius:]]
                )
        radius *= 2
    return [merged[index] for index in range(len(pairs))]


def _encode_pretokenized(vocabulary: Vocabulary, spelled: pa.Array) -> pa.ListArray:
    """Return the token ids of pre-tokenized texts, encoding each distinct piece only once."""
    data, bounds = get_bytes_and_bounds(spelled)
    is_boundary = np.append(False, data == SPACE)
    is_boundary[bounds] = True
    piece_bounds = np.flatnonzero(is_boundary)
    pieces = to_binary_array(data, piece_bounds).dictionary_encode()
    piece_indices = pieces.indices.to_numpy()
    unique_pieces = pieces.dictionary

    is_long = pc.binary_length(unique_pieces).to_numpy() > _PIECE_BYTES
    tokens = vocabulary.merge(unique_pieces.filter(~is_long))
    if is_long.any():
        trees = [
            bisect_text(piece, _PIECE_BYTES)
            for piece in unique_pieces.filter(is_long).to_pylist()
        ]
        leaves = iter(
            _to_numpy_arrays(
                vocabulary.merge(pa.array([leaf for tree in trees for leaf in tree]))
            )
        )
        long_piece_tokens = merge_leaf_tokens(
            vocabulary, [[next(leaves) for _ in tree] for tree in trees]
        )
        tokens = pa.concat_arrays(
            [tokens, pa.array(long_piece_tokens, _TOKEN_IDS_TYPE)]
        )
        piece_indices = np.argsort(np.argsort(is_long, stable=True))[piece_indices]

    tokens = tokens.take(piece_indices)
    return pa.ListArray.from_arrays(
        tokens.offsets.take(np.searchsorted(piece_bounds, bounds)), tokens.values
    )


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(lists.offsets.to_numpy().tolist())
    ]


def _encode_without_shuffle(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts within their existing partitions.

    Ids are returned from Python as 16-bit integers when they fit, so a worker writes less than it reads and can
    keep consuming input.
    """
    if vocabulary.size > 1 << 16:
        return with_arrow_columns(
            docs,
            partial(_encode_texts, vocabulary, pa.int32()),
            "ids array<int>",
            sanitize_text(),
        )
    encoded_int16 = with_arrow_columns(
        docs,
        partial(_encode_texts, vocabulary, pa.int16()),
        "ids array<short>",
        sanitize_text(),
    )
    return encoded_int16.withColumn(
        "ids", transform("ids", lambda token: token.cast("int").bitwiseAND(0xFFFF))
    )


def _encode_texts(
    vocabulary: Vocabulary, id_type: pa.DataType, texts: pa.Array
) -> Columns:
    return {
        "ids": _encode_pretokenized(vocabulary, vocabulary.spell(texts)).cast(
            pa.list_(id_type), safe=False
        )
    }


def _split_texts(
    vocabulary: Vocabulary, leaf_bytes: int, digests: pa.Array, texts: pa.Array
) -> Columns:
    trees = [
        bisect_text(pretokenized, leaf_bytes)
        for pretokenized in vocabulary.spell(texts).to_pylist()
    ]
    text_indices, leaf_indices, leaf_texts = zip(
        *[
            (text_index, *leaf)
            for text_index, tree in enumerate(trees)
            for leaf in enumerate(tree)
        ]
    )
    return {
        "digest": digests.take(list(text_indices)),
        "leaf": leaf_indices,
        "spelled": leaf_texts,
    }


def _encode_leaves(
    vocabulary: Vocabulary, digests: pa.Array, leaves: pa.Array, spelled: pa.Array
) -> Columns:
    return {
        "digest": digests,
        "leaf": leaves,
        "ids": _encode_pretokenized(vocabulary, spelled),
    }


def _merge_leaves(
    vocabulary: Vocabulary, leaves: pa.RecordBatch, text_bounds: np.ndarray
) -> Iterator[Columns]:
    tokens = _to_numpy_arrays(leaves["ids"])
    leaf_indices = leaves["leaf"].to_numpy()
    trees = [
        [tokens[start + offset] for offset in np.argsort(leaf_indices[start:end])]
        for start, end in pairwise(text_bounds)
    ]
    yield {
        "digest": leaves["digest"].take(text_bounds[:-1]),
        "ids": pa.array(merge_leaf_tokens(vocabulary, trees), _TOKEN_IDS_TYPE),
    }


def _decode_token_ids(
    vocabulary: Vocabulary, readable: bool, lists: pa.Array
) -> Columns:
    id_to_token, separator = (
        (vocabulary.readable, b"") if readable else (vocabulary.names, b" ")
    )
    ids = lists.flatten().fill_null(-1).to_numpy()
    in_vocabulary = np.append(
        id_to_token.is_valid().to_numpy(zero_copy_only=False), False
    )
    is_known = in_vocabulary[np.clip(ids, -1, vocabulary.size)]
    bounds = lengths_to_bounds(is_known)[
        lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())
    ]
    return {
        "decoded": pc.binary_join(
            pa.ListArray.from_arrays(bounds, id_to_token.take(ids[is_known])), separator
        )
    }
