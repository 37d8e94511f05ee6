"""Byte-level BPE tokenizer that uses tiktoken merge ranks and is vectorised with NumPy.

The distinct words of a batch are bucketed by length into padded matrices. In each iteration, every
row merges its leftmost lowest-ranked pair, shifts the remaining tokens left, and looks up only the
two pairs that the merge created. Rows with no mergeable pair are removed from the matrix.

Pre-tokenization uses the letters and digits of Unicode 16 to match tiktoken. The ``regex`` package
also recognises newer ones, so those are masked before matching.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pairpick.llm import ragged
from pairpick.llm.tasks import Batches, select_ids_and_texts, pieces
from pairpick.llm.words import HASH_MULTIPLIER

# Pre-tokenization pattern used by byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The code points of the letters and digits that were added after Unicode 16.
LATER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
LATER_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", LATER_CODE_POINTS) + "]"
# A code point that no version of Unicode will assign.
UNASSIGNED = "\uffff"
# Merging an n-byte row in a matrix is O(n^2), so longer words use an equivalent heap-based merge.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Sentinel for padding, and for the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max
PACKED_ID = "<u4"


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with a base64 token and its rank on each line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PairTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._joined = np.full(1 << self._bits, NO_TOKEN, np.int32)
        for key, slot, rank in zip(*self._keys_and_slots(left, right), merged_ids):
            while self._keys[slot] >= 0:
                slot -= 1
            self._keys[slot], self._joined[slot] = key, rank

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id (also its rank), or ``NO_TOKEN`` if there is none."""
        keys, slots = self._keys_and_slots(left, right)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] -= 1
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self._joined[slots].reshape(left.shape)


class Codec:
    """BPE codec for one vocabulary, without special tokens. Its size is corpus-independent."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._pairs = PairTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. Rows must start and end with padding."""
        merged = np.full_like(ids, NO_TOKEN)
        row_ids = np.arange(len(ids))
        ranks = self._pairs.joined(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ids)), pos]
            active = min_rank != NO_TOKEN
            merged[row_ids[~active], : ids.shape[1]] = ids[~active]
            ids, ranks, row_ids, pos, min_rank = (
                x[active] for x in (ids, ranks, row_ids, pos, min_rank)
            )

            shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(ids))
            ids[rows, pos] = min_rank
            ranks[rows, pos - 1] = self._pairs.joined(ids[rows, pos - 1], min_rank)
            ranks[rows, pos] = self._pairs.joined(min_rank, ids[rows, pos + 1])
        return merged

    def _merge_long_word(self, word: bytes) -> list[int]:
        """Apply the same merges as :meth:`_merge_rows` to a single word, in O(n log n)."""
        token_end = list(range(1, len(word) + 2))
        prev_start = list(range(-1, len(word)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            start, end = prev_start[middle], token_end[middle]
            if start >= 0 and end <= len(word) and word[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[word[start:end]], start, middle, end))

        for middle in range(1, len(word)):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_candidate(start)
                push_candidate(end)
        return [
            self._ranks[word[start:end]]
            for start, end in enumerate(token_end[:-1])
            if end
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word counts. In-vocabulary words are not split."""
        data, lengths = ragged.from_binary(words, np.uint8)
        word_bytes = words.to_numpy(zero_copy_only=False)
        starts = ragged.lengths_to_offsets(lengths)[:-1]
        ids = np.full(len(data), NO_TOKEN, np.int32)
        ids[starts] = [self._ranks.get(word, NO_TOKEN) for word in word_bytes]
        buckets = np.where(
            ids[starts] == NO_TOKEN, np.searchsorted(MATRIX_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(MATRIX_WIDTHS):
            in_bucket = buckets == bucket
            positions = ragged.concat_ranges(starts[in_bucket], lengths[in_bucket])
            byte_mask = np.arange(width) < lengths[in_bucket, None]
            matrix = np.full((len(byte_mask), width + 2), NO_TOKEN, np.int32)
            matrix[:, 1:-1][byte_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[:, 1:-1][byte_mask]
        for word in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged = self._merge_long_word(word_bytes[word])
            ids[starts[word] : starts[word] + len(merged)] = merged

        token_positions = np.flatnonzero(ids != NO_TOKEN)
        return ids[token_positions], np.diff(
            np.searchsorted(token_positions, ragged.lengths_to_offsets(lengths))
        )

    def split(self, texts: list[str]) -> list[list[str]]:
        """Pre-tokenize each text into words, which are encoded independently."""
        words = [self._pattern.findall(text, concurrent=False) for text in texts]
        column = pa.array(texts, pa.large_string())
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, LATER_CHARACTER)
        ).tolist():
            masked = pc.replace_substring_regex(
                column[row], LATER_CHARACTER, UNASSIGNED
            ).as_py()
            words[row] = [
                texts[row][m.start() : m.end()] for m in self._pattern.finditer(masked)
            ]
        return words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in input order, and the token count of each text."""
        words_per_text = self.split(texts)
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.large_binary()
        ).dictionary_encode()
        ids, counts = self._encode_words(words.dictionary)
        indices = words.indices.to_numpy()
        text_offsets = ragged.lengths_to_offsets(counts[indices])[
            ragged.lengths_to_offsets(list(map(len, words_per_text)))
        ]
        return ids[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(counts)[indices], counts[indices]
            )
        ], np.diff(text_offsets)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
        """Decode each id sequence to bytes. Raise ``ValueError`` for out-of-vocabulary ids."""
        in_range = (ids >= 0) & (ids < len(self._tokens))
        if not in_range.all() or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("some token ids are not in the vocabulary")
        data, lengths = ragged.from_binary(tokens, np.uint8)
        offsets = ragged.lengths_to_offsets(lengths)[ragged.lengths_to_offsets(counts)]
        return ragged.to_binary(data, np.diff(offsets))


def encode_documents(docs: DataFrame, codec: Codec, packed: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, token_ids``, matching tiktoken, with no shuffle.

    ``token_ids`` is an array or, with ``packed``, a binary column of little-endian unsigned 32-bit
    integers ready for a training file. A null text is treated as empty and has no tokens. Texts and
    words may be of any length. Duplicate rows and rows with a null id are encoded like any other,
    and empty input returns no rows.
    """

    def encode(batches: Batches) -> Batches:
        for batch in pieces(batches):
            ids, counts = codec.encode(batch["text"].to_pylist())
            if packed:
                column = ragged.to_binary(ids.astype(PACKED_ID), counts)
            else:
                column = ragged.to_lists(ids, counts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "token_ids": column}
            )

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return select_ids_and_texts(docs).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` (array or packed), adding or replacing the ``decoded`` column.

    The column is binary because a token sequence may end partway through a multi-byte character.
    Null ``token_ids`` decode to empty bytes.
    """

    def decode(batches: Batches) -> Batches:
        for batch in pieces(batches, column="token_ids"):
            column = batch["token_ids"]
            if pa.types.is_list(column.type):
                ids, counts = ragged.from_lists(column)
            else:
                ids, counts = ragged.from_binary(column, PACKED_ID)
            yield batch.append_column("decoded", codec.decode(ids, counts))

    df = encoded.drop("decoded")
    return df.mapInArrow(decode, df.selectExpr("*", "binary(NULL) AS decoded").schema)
