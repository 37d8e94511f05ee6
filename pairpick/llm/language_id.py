"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
The out-of-place distance sums the differences between each n-gram's rank in the document and in
the language, with a fixed penalty for missing n-grams. The nearest language is the prediction.

N-grams have one to three characters and stay within a lowercased word padded with spaces. Three
code points pack into one 64-bit integer, so counts are exact.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.llm import ragged
from pairpick.llm.tasks import PIECE_BYTES, Batches, select_ids_and_texts, pieces
from pairpick.operators.ordering import top_k
from pairpick.sources.scratch import materialize

UNDETERMINED = "und"
OTHER, MARK, LETTER = range(3)
SPACE = ord(" ")
CODE_POINT_BITS = 21
# Long texts are processed in chunks of this many characters.
CHUNK_SIZE = 1 << 16
# Profiles are serialized with every task. This limit is 160 MB, more than enough for all languages.
MAX_PROFILE_ENTRIES = 10_000_000


@cache
def _classify_code_points() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, combining mark or other."""
    kinds = {"L": LETTER, "M": MARK}
    categories = (
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (kinds.get(category, OTHER) for category in categories), np.uint8
    )


def count_ngrams(text: str, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts, both empty if it has no letters."""
    code_points = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), np.uint32)
    char_kinds = kinds[code_points]
    if char_kinds.max() < LETTER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code_points = np.where(char_kinds, code_points, SPACE)

    chunk_counts = []
    for start in range(0, len(code_points) - 2, CHUNK_SIZE):
        chunk = code_points[start : start + CHUNK_SIZE + 2].astype(np.int64)
        unigrams, in_word = chunk[:-2], chunk != SPACE
        bigrams = unigrams << CODE_POINT_BITS | chunk[1:-1]
        trigrams = bigrams << CODE_POINT_BITS | chunk[2:]
        first, second = in_word[:-2], in_word[1:-1]
        ngrams = np.concatenate(
            [unigrams[first], bigrams[first | second], trigrams[second]]
        )
        chunk_counts.append(np.unique(ngrams, return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """All language profiles as parallel ``(gram, language, rank)`` arrays, sorted by n-gram."""

    names: list[str]
    size: int
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language nearest to a document profile and 1 minus the normalized distance."""
        if not (len(profile) and self.names):
            return UNDETERMINED, 0.0
        starts = np.searchsorted(self.grams, profile)
        n_languages = np.searchsorted(self.grams, profile, "right") - starts
        matches = ragged.concat_ranges(starts, n_languages)
        rank_diffs = np.abs(self.ranks[matches] - ragged.parent_indices(n_languages))
        penalty = max(self.size, len(profile))
        scores = np.bincount(
            self.languages[matches], penalty - rank_diffs, len(self.names)
        )
        return self.names[scores.argmax()], float(
            scores.max() / (penalty * len(profile))
        )


def _count_by_language(kinds: np.ndarray, batches: Batches) -> Batches:
    for batch in pieces(batches, 4 * PIECE_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            ngrams, counts = count_ngrams(" ".join(texts), kinds)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def learn_profiles(docs: DataFrame, size: int = 1000) -> Profiles:
    """Build a profile of the ``size`` most frequent n-grams across all texts of each ``lang``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then by code points, both ascending.
    """
    labeled_df = (
        select_ids_and_texts(docs, "string(lang) AS lang")
        .filter("lang IS NOT NULL")
        .drop("doc_id")
    )
    count_partition = partial(_count_by_language, _classify_code_points())
    counts_df = labeled_df.mapInArrow(count_partition, "lang string, gram long, n long")
    totals_df = counts_df.groupBy("lang", "gram").agg(*alias_expressions(n="sum(n)"))
    ranked_df = materialize(
        top_k(totals_df, ["lang"], [F.desc("n"), "gram"], size).drop("n")
    )
    if ranked_df.count() > MAX_PROFILE_ENTRIES:
        raise ValueError(
            "lang has too many values for profiles of this size; choose a smaller one"
        )
    entries = ranked_df.toArrow().sort_by("gram")
    names = entries["lang"].unique().sort()
    language_ids = pc.index_in(entries["lang"], names).to_numpy()
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return Profiles(names.to_pylist(), size, ngrams, language_ids, ranks)


def identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = 300
) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` per row, using the top ``size`` n-grams of its full text.

    Scores range from 0 (no shared n-grams) to 1 (all ranks match). A text that is null or has no
    letters gets ``und`` and 0, as does every text if ``profiles`` is empty. Ties are broken by
    language name, ascending. Duplicate rows and rows with a null ID are processed normally, and
    empty input returns no rows. No shuffle is required.
    """
    kinds = _classify_code_points()

    def predict_language(text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text, kinds)
        return profiles.nearest(ngrams[np.argsort(-counts, kind="stable")[:size]])

    def predict_partition(batches: Batches) -> Batches:
        for batch in pieces(batches):
            names, scores = zip(*map(predict_language, batch["text"].to_pylist()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": names, "score": scores}
            )

    schema = "doc_id long, lang_pred string, score double"
    return select_ids_and_texts(docs).mapInArrow(predict_partition, schema)
