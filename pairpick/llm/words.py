"""Vectorized word tokenization and n-gram hashing. Words are separated by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairpick.llm import ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[shift : shift + n_windows]
    return combined


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, and the set sizes.

    ASCII letters are lowercased. A text shorter than ``width`` words produces one shingle, and a
    text without words produces none.
    """
    words, n_words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, width), 0)
    starts = ragged.lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[ragged.concat_ranges(starts, n_words)] = hash_words(words)

    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = hash_windows(padded, width)[ragged.concat_ranges(starts, counts)]
    for text_shingles in ragged.split(shingles, counts):
        text_shingles.sort()
    distinct = ragged.run_starts(shingles, ragged.parent_indices(counts))
    return shingles[distinct], np.diff(
        np.searchsorted(distinct, ragged.lengths_to_offsets(counts))
    )
