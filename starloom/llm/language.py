"""Compression-based language identification: a text compresses best with its own language's dictionary.

Each dictionary is a Zstandard raw-content dictionary of the language's most frequent words. The most frequent come
last, where back-references are shortest. Training counts words with Spark; inference requires no shuffle.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    lit,
    sort_array,
    struct,
)

from starloom.llm.arrays import parent_indices, concat_ranges, count_unique_values
from starloom.llm.examples import deterministic_random
from starloom.llm.tasks import Columns, with_arrow_columns, map_chunks, sanitize_text
from starloom.llm.words import Words
from starloom.operators.picks import top_n_per_key

UNDETERMINED = "und"

# Texts are compressed in frames of this size. In larger frames, the text's own history would outweigh the dictionary.
_FRAME_BYTES = 2048
# Zstandard does not search for matches in the last bytes of a frame, and stores very short frames uncompressed.
_PADDING = bytes(32)
# Bits of evidence per byte saved. Less than eight because frame sizes are rounded and matching is greedy.
_BITS_PER_BYTE = 3


def train_dictionaries(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    words_per_language: int = 8_000,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Train a compression dictionary for each `lang` on a uniform sample of about `docs_per_language` texts.

    Rows with a null language or no words contribute nothing, and empty input gives no dictionaries. Raises ValueError
    if there are more than `max_languages` languages, since every task receives all dictionaries.
    """
    labelled_df = docs.select("doc_id", "lang", "text").filter(col("lang").isNotNull())
    doc_counts = labelled_df.groupBy("lang").count().take(max_languages + 1)
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not doc_counts:
        return {}
    fractions = create_map(
        *[
            lit(value)
            for lang, count in doc_counts
            for value in (lang, docs_per_language / count)
        ]
    )
    sample_df = labelled_df.filter(
        deterministic_random("doc_id") < fractions[col("lang")]
    ).select("lang", sanitize_text())
    partial_counts = map_chunks(
        sample_df, _count_words, "lang string, word binary, times long"
    )
    word_counts = partial_counts.groupBy("lang", "word").agg(
        F.sum("times").alias("times")
    )
    top_words = top_n_per_key(
        word_counts, ["lang"], [desc("times"), "word"], words_per_language
    )
    sorted_words = sort_array(collect_list(struct("place", "word")), asc=False)["word"]
    return {
        lang: b"".join(words)
        for lang, words in top_words.groupBy("lang").agg(sorted_words).collect()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify each document's language by compressing its full text with every dictionary, adding these columns:

    - `best_language`: the language with the smallest compressed size; ties are broken alphabetically.
    - `margin`: the fraction of bytes saved relative to the runner-up, or 1 if there is none.
    - `language`: `best_language`, or "und" if the margin is below `min_margin`.
    - `confidence`: the probability of `best_language`, treating compressed sizes as code lengths.

    Null texts and texts without letters get "und" and zero scores, as do all texts if `dictionaries` is empty.
    Rows are processed independently, so duplicate rows get the same result and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    schema = "language string, best_language string, margin double, confidence double"
    return with_arrow_columns(
        docs, _CompressionClassifier(dictionaries, min_margin), schema, sanitize_text()
    )


def _count_words(langs: pa.Array, texts: pa.Array) -> Columns:
    words = Words.folded(texts)
    langs = langs.dictionary_encode()
    word_ids, unique_words = words.interned()
    packed_keys, counts = count_unique_values(
        np.repeat(langs.indices.to_numpy().astype(np.int64), words.counts) << 32
        | word_ids
    )
    # In scripts without spaces, a word can be a whole sentence. A prefix is enough and bounds the dictionary size.
    entries = pc.binary_slice(unique_words, 0, 48)
    return {
        "lang": langs.dictionary.take(packed_keys >> 32),
        "word": entries.take(packed_keys & 0xFFFFFFFF),
        "times": counts,
    }


class _CompressionClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._dictionaries = dict(sorted(dictionaries.items()))
        self._min_margin = min_margin

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=19,
            hash_log=16,
            chain_log=16,
            search_log=2,
            min_match=4,
        )
        compressors = []
        for content in self._dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def __call__(self, texts: pa.Array) -> Columns:
        # Pad with two columns of infinity in case there are fewer than two languages to rank.
        sizes = np.column_stack(
            [*self._compressed_sizes(texts), np.full((len(texts), 2), np.inf)]
        )
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self._dictionaries)
        best_idx = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        confidence = np.zeros(len(texts))
        sorted_sizes = np.sort(sizes[is_classifiable], axis=1)
        best_idx[is_classifiable] = sizes[is_classifiable].argmin(axis=1)
        margin[is_classifiable] = 1 - np.maximum(sorted_sizes[:, 0], 1) / np.maximum(
            sorted_sizes[:, 1], 1
        )
        confidence[is_classifiable] = 1 / np.exp2(
            _BITS_PER_BYTE * (sorted_sizes[:, :1] - sorted_sizes)
        ).sum(axis=1)
        languages = np.array([*self._dictionaries, UNDETERMINED], object)
        return {
            "language": languages[np.where(margin >= self._min_margin, best_idx, -1)],
            "best_language": languages[best_idx],
            "margin": margin,
            "confidence": confidence,
        }

    def _compressed_sizes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array per language with the compressed size in bytes of each normalized text."""
        words = Words.folded(texts)
        data, word_bounds = words.spaced()
        bounds = word_bounds[words.bounds]
        content = data.tobytes()
        frame_counts = -(-np.diff(bounds) // _FRAME_BYTES)
        text_indices = parent_indices(frame_counts)
        starts = bounds[text_indices] + _FRAME_BYTES * concat_ranges(0, frame_counts)
        ends = np.minimum(starts + _FRAME_BYTES, bounds[text_indices + 1])
        frames = [
            b" " + content[start:end] + _PADDING
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return [
            np.bincount(
                text_indices,
                [len(compressor.compress(frame)) for frame in frames],
                len(texts),
            )
            for compressor in self._compressors
        ]
