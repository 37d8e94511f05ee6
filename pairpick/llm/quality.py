"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models are fitted over hashed unigrams and bigrams: one to the high-quality target
documents and one to the whole corpus. A document's importance weight is the ratio of its two
likelihoods. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to those weights.

The method assumes examples of equal length. With whole documents, a slight mismatch in a long one
would outweigh the worst mismatch in a short one, so log weights are normalized to a fixed length.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.llm import ragged
from pairpick.llm.tasks import Batches, select_ids_and_texts, pieces, sum_over_tasks
from pairpick.llm.words import HASH_MULTIPLIER, hash_windows, hash_words, split_words
from pairpick.operators.ordering import with_global_row_number
from pairpick.sources.scratch import materialize

BUCKETS = 1 << 16
# Approximate cap on the number of target documents, because their ids are broadcast.
MAX_TARGET_DOCUMENTS = 500_000
# Additive smoothing for observed and expected target counts, to limit the effect of rare buckets.
PRIOR_COUNT = 5.0
# Log weights are normalized to this many features. A few neutral features are added to shrink the
# log weights of very short texts, which provide little evidence.
STANDARD_FEATURES = 512
NEUTRAL_FEATURES = 16
# Byte classes for word shape features: lowercase or non-ASCII, uppercase, and digits.
SHAPE_CLASSES = {
    "a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "A": string.ascii_uppercase.encode(),
    "0": string.digits.encode(),
}
# Fraction of each class that can be mislabelled without shifting the quality threshold.
LABEL_NOISE = 0.1


def _hash_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: the classes of its first two and last two bytes, e.g. ``Aaa.``."""
    classes = np.arange(256, dtype=np.uint8)
    for symbol, members in SHAPE_CLASSES.items():
        classes[list(members)] = ord(symbol)
    data, lengths = ragged.from_binary(words, np.uint8)
    offsets = ragged.lengths_to_offsets(lengths)
    step = lengths > 1
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.stack(
        [classes[data[i]] for i in (first, first + step, last - step, last)], axis=1
    )
    return shapes.view("<u4").ravel() * HASH_MULTIPLIER >> np.uint64(32)


def _extract_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram and bigram buckets for each word and its shape, plus word counts per text.

    Shapes generalize across rare words. Similarly, all bigrams of a repeated word share bucket 0,
    because each would be too rare to provide a signal if hashed separately.
    """
    words, counts = split_words(texts)
    hashes = hash_words(words)
    shapes = _hash_shapes(words)
    text_starts = ragged.lengths_to_offsets(counts)[:-1][counts > 0]
    repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    features = np.empty((4, len(words)), np.uint64)
    for row, unigrams in enumerate((hashes, shapes)):
        features[row], bigrams = unigrams, features[row + 2]
        bigrams[1:] = hash_windows(unigrams, 2)
        bigrams[repeats] = 0
        bigrams[text_starts] = ~unigrams[text_starts]
    return (features % np.uint64(n_buckets)).view(np.int64), counts


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    n_buckets: int = BUCKETS,
    max_targets: int = MAX_TARGET_DOCUMENTS,
) -> np.ndarray:
    """Estimate each bucket's log probability ratio of target documents to all of ``docs``.

    ``targets`` lists the ``doc_id`` of high-quality documents. If there are more than
    ``max_targets``, a deterministic sample of about that size is used. With no targets, every
    log ratio is 0.
    """
    target_ids = targets.selectExpr("bigint(doc_id) AS doc_id").distinct()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(target_ids.count(), 1)))
    sample = target_ids.filter(sample_key < max_targets).withColumn(
        "is_target", F.lit(True)
    )

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * n_buckets, np.int64)
        for chunk in pieces(batches):
            features, n_words = _extract_features(chunk["text"], n_buckets)
            is_target = chunk["is_target"].is_valid().to_numpy(zero_copy_only=False)
            features += (n_buckets * is_target).repeat(n_words)
            counts += np.bincount(features.ravel(), minlength=2 * n_buckets)
        return counts

    flagged = select_ids_and_texts(docs).join(F.broadcast(sample), "doc_id", "left")
    others, target = sum_over_tasks(flagged, count_features, 2 * n_buckets).reshape(
        2, n_buckets
    )
    if not target.any():
        return np.zeros(n_buckets)
    corpus_probs = (others + target) / (others + target).sum()
    ratios = (target + PRIOR_COUNT) / (corpus_probs * target.sum() + PRIOR_COUNT)
    return np.log(ratios / (corpus_probs * ratios).sum())


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id, log_weight`` per row from its full text; the weight is null if blank."""

    def compute_weights(batches: Batches) -> Batches:
        for chunk in pieces(batches):
            features, n_words = _extract_features(chunk["text"], len(log_ratios))
            totals = ragged.segment_sums(log_ratios[features].sum(axis=0), n_words)
            means = totals / (len(features) * n_words + NEUTRAL_FEATURES)
            weights = pa.array(STANDARD_FEATURES * means, mask=n_words == 0)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": weights})

    return select_ids_and_texts(docs).mapInArrow(
        compute_weights, "doc_id long, log_weight double"
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and ``doc_id``, so task retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``draw``, the 1-based sampling rank, and ``kept``, which flags the top ``k`` rows.

    Ranking uses a range-partitioned sort, so ``k`` may be as large as the table. Rows with a null
    weight rank last and are never selected.
    """
    perturbed = weights.withColumn("noisy", F.col("log_weight") + _gumbel_noise(seed))
    ranked = with_global_row_number(
        perturbed, [F.desc("noisy"), "doc_id"], "draw"
    ).drop("noisy")
    return ranked.withColumn(
        "kept", (F.col("draw") <= k) & F.col("log_weight").isNotNull()
    )


def _estimate_good_count(weights: DataFrame, labels: DataFrame) -> int:
    """Count documents weighted at or above the midpoint between the two label classes.

    Weights are truncated to integers to limit the distinct values the percentiles must buffer.
    """
    labelled = weights.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    neg_upper, pos_lower = (
        f"percentile(bigint(log_weight), {quantile}) FILTER (WHERE quality = {label})"
        for label, quantile in ((0, 1 - LABEL_NOISE), (1, LABEL_NOISE))
    )
    cutoff = labelled.selectExpr(
        f"nvl(({neg_upper} + {pos_lower}) / 2, double('-inf'))"
    ).first()[0]
    return weights.filter(F.col("log_weight") >= cutoff).count()


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_targets: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, log_weight, draw, kept`` per row, given 0/1 ``doc_id, quality`` labels.

    ``k`` defaults to the estimated number of high-quality documents, so none are dropped just to
    meet a fixed quota.

    Null or blank texts are rejected. Null labels are ignored, and if either class has no labels,
    all remaining texts are kept. Duplicate rows and rows with a null id are each scored and
    ranked; ties go to the smaller id. Empty input returns no rows.
    """
    log_ratios = fit_log_ratios(
        docs, labels.filter("quality = 1"), max_targets=max_targets
    )
    weights = materialize(importance_weights(docs, log_ratios))
    return gumbel_top_k(
        weights, _estimate_good_count(weights, labels) if k is None else k, seed
    )
