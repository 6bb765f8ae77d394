"""Text statistics used by the quality rules and the weak labellers."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from furlong.llm.ragged import Ragged, concat_ranges
from furlong.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedBatch,
    tokenize,
    hash_spans,
    hash_shingles,
)
from furlong.llm.workers import map_texts

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?"
REPEAT_WINDOW = 3

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that occurs twice or more, the first included",
    "n_dup_line_words": "words on the lines that n_dup_lines counts",
    "n_stutters": "words that equal the word before them",
    "n_capitals": "letters from A to Z",
    "n_marks": "ASCII punctuation, symbols included",
    "n_sentence_ends": f"words that end in one of {SENTENCE_ENDS}",
    "n_mark_words": "words that both begin and end with ASCII punctuation",
}


def make_byte_mask(characters: str) -> np.ndarray:
    """Build a byte lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SYMBOL = make_byte_mask(SYMBOLS)
_IS_PUNCTUATION = make_byte_mask(string.punctuation)
_ENDS_SENTENCE = make_byte_mask(SENTENCE_ENDS)


def text_statistics(spark: SparkSession, text: Column | str = "text") -> Column:
    """Return a struct column of the `STATISTICS` counts for each text, all 0 for a null text."""
    result_type = f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>"
    return map_texts(spark, measure_texts, result_type, text)


def measure_texts(texts: Ragged) -> pa.StructArray:
    """Compute the `STATISTICS` counts for each text in a batch."""
    data, words = texts.values, tokenize(texts)
    word_hashes = words.hashes
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    first_bytes = data[words.starts]
    last_bytes = data[words.ends - 1]

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, texts.offsets))

    words_per_line, is_duplicate = _find_duplicate_lines(texts, words)
    continuation_bytes = count_per_text(np.flatnonzero(data & 0xC0 == 0x80))
    counts = {
        "n_words": word_hashes.lengths,
        "word_chars": word_hashes.sums(words.ends - words.starts) - continuation_bytes,
        "n_symbols": count_per_text(punct_positions[_IS_SYMBOL[data[punct_positions]]]),
        "n_dup_lines": words_per_line.sums(is_duplicate),
        "n_repeat_words": word_hashes.sums(in_repeated_window(word_hashes)),
        "n_dup_line_words": words_per_line.sums(words_per_line.values * is_duplicate),
        "n_stutters": word_hashes.sums(repeats_previous_word(word_hashes)),
        "n_capitals": count_per_text(np.flatnonzero(data - np.uint8(ord("A")) < 26)),
        "n_marks": count_per_text(punct_positions),
        "n_sentence_ends": word_hashes.sums(_ENDS_SENTENCE[last_bytes]),
        "n_mark_words": word_hashes.sums(
            _IS_PUNCTUATION[first_bytes] & _IS_PUNCTUATION[last_bytes]
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def in_repeated_window(words: Ragged) -> np.ndarray:
    """Flag each word that is part of an n-gram occurring more than once in the same text."""
    ngrams = hash_shingles(words, REPEAT_WINDOW)
    is_repeated = _salt_hashes_by_row(ngrams).duplicated(keep=False)
    starts = concat_ranges(words.offsets[:-1], ngrams.lengths)[is_repeated]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def repeats_previous_word(words: Ragged) -> np.ndarray:
    """Flag each word that equals the previous word in the same text."""
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    return is_repeat


def _find_duplicate_lines(
    texts: Ragged, words: TokenizedBatch
) -> tuple[Ragged, np.ndarray]:
    """Return word counts per line and a mask of non-blank lines seen earlier in the same text."""
    line_offsets = np.union1d(
        np.flatnonzero(texts.values == ord("\n")) + 1, texts.offsets
    )
    lengths = np.diff(line_offsets) - (texts.values[line_offsets[1:] - 1] == ord("\n"))
    hashes = hash_spans(texts.values, line_offsets[:-1], lengths)
    lines = Ragged(hashes, np.searchsorted(line_offsets, texts.offsets))
    n_words = np.diff(np.searchsorted(words.starts, line_offsets))
    return Ragged(n_words, lines.offsets), _salt_hashes_by_row(lines).duplicated() & (
        n_words > 0
    )


def _salt_hashes_by_row(hashes: Ragged) -> pd.Index:
    """Salt hashes with their row number so that they only match within a row."""
    return pd.Index(
        hashes.values + hashes.row_numbers().view(np.uint64) * GOLDEN_RATIO_64
    )
