"""Text scoring with a log-bilinear language model trained on the corpus itself.

The vocabulary is too large to normalize over, so a word's probability is factorized by class.
The neural model predicts the word's class from the preceding words. The most frequent words each
have their own class, and the rest are bucketed by suffix. Within a class, probabilities come from
smoothed corpus counts, and each suffix bucket reserves one pseudocount for unseen words. Word
probabilities therefore sum to 1 in every context.

Training uses every token. Tasks run AdaGrad on their own partitions, and their models are averaged
several times per epoch. The count table grows with the corpus, so only frequent words are
serialized with the model; the rest are looked up with a join.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.hashing import hash_bucket
from pairpick.functions.naming import alias_expressions
from pairpick.llm import ragged
from pairpick.llm.log_bilinear import LogBilinear, ModelShape
from pairpick.llm.tasks import (
    PIECE_BYTES,
    Batches,
    select_ids_and_texts,
    pieces,
    sum_over_tasks,
)
from pairpick.llm.words import HASH_MULTIPLIER, split_words
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize, materialize_and_cleanup

# End-of-text token. Words are ASCII-lowercased, so none can collide with it.
END = "END"
SMOOTHING = 0.1
# Suffix buckets take the lowest class and symbol IDs; words follow, most frequent first.
ENDING_BITS = 6
N_ENDINGS = 1 << ENDING_BITS
# Words with a count above n_tokens / MAX_FREQUENT_WORDS ship with the model: at most this many.
MAX_FREQUENT_WORDS = 1 << 21
# Rarer words have too few examples to learn an embedding and use that of their suffix bucket.
MIN_SYMBOL_COUNT = 50
TEXT_BYTES = 4 * PIECE_BYTES


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each occurrence's index into it, and token counts per text."""
    end = pa.scalar(END, texts.type)
    space = pa.scalar(" ", texts.type)
    tokens, counts = split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), end, space)
    )
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), counts


def compute_suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token into one of ``N_ENDINGS`` buckets."""
    data, lengths = ragged.from_binary(tokens, np.uint8)
    ends = ragged.lengths_to_offsets(lengths)[1:]
    suffixes = data[ends - np.minimum(lengths, 2)] * np.uint64(256) + data[ends - 1]
    return (suffixes * HASH_MULTIPLIER >> np.uint64(64 - ENDING_BITS)).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``words`` and their ``counts`` by descending count, plus smoothed class totals."""

    words: pa.Array
    counts: np.ndarray
    class_masses: np.ndarray
    shape: ModelShape

    def network(self, state: np.ndarray) -> LogBilinear:
        return LogBilinear(
            self.shape, state, self.class_masses / self.class_masses.sum()
        )

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in ``words``, or ``len(words)`` if it is out of vocabulary."""
        return pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()

    def examples(
        self,
        tokens: pa.Array,
        ranks: np.ndarray,
        token_ids: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return context symbols and target class per occurrence. The highest symbol ID is BOS."""
        buckets = compute_suffix_buckets(tokens)
        word_ids = N_ENDINGS + ranks
        bos_id = self.shape.n_symbols - 1
        dtype = np.min_scalar_type(max(bos_id, self.shape.n_classes))
        symbols = np.where(word_ids < bos_id, word_ids, buckets).astype(dtype)[
            token_ids
        ]
        classes = np.where(word_ids < self.shape.n_classes, word_ids, buckets).astype(
            dtype
        )[token_ids]

        starts = ragged.lengths_to_offsets(counts)[:-1]
        context_columns = []
        for _ in range(self.shape.context):
            symbols = np.roll(symbols, 1)
            symbols[starts] = bos_id
            context_columns.append(symbols)
        return np.stack(context_columns, axis=1), classes


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare`` stores ``token, count`` for words excluded from the vocabulary."""

    vocabulary: Vocabulary
    state: np.ndarray
    rare: DataFrame
    n_tokens: int
    n_distinct: int


def _count_tokens(batches: Batches) -> Batches:
    """Count tokens in small chunks and pre-aggregate the counts before sending them to the JVM."""
    for large_batch in pieces(batches, 8 * TEXT_BYTES):
        encoded = (
            _tokenize(chunk["text"])
            for chunk in pieces(iter([large_batch]), TEXT_BYTES)
        )
        counts = [
            pa.table({"token": tokens, "n": np.bincount(ids)})
            for tokens, ids, _ in encoded
        ]
        by_token = pa.concat_tables(counts).group_by("token", use_threads=False)
        for batch in (
            by_token.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        ):
            yield batch.append_column(
                "ending", pa.array(compute_suffix_buckets(batch["token"]))
            )


def _build_vocabulary(
    counts: DataFrame, floor: int, n_classes: int, context: int, dimensions: int
) -> Vocabulary:
    frequent = counts.filter(F.col("count") > floor).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    frequencies = frequent["count"].to_numpy()

    n_tokens = np.zeros(N_ENDINGS, np.int64)
    n_words = np.ones(N_ENDINGS, np.int64)
    for bucket, total, distinct in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        n_tokens[bucket] += total
        n_words[bucket] += distinct
    top_counts = frequencies[: n_classes - N_ENDINGS]
    np.subtract.at(
        n_tokens, frequent["ending"].to_numpy()[: len(top_counts)], top_counts
    )
    np.subtract.at(n_words, frequent["ending"].to_numpy()[: len(top_counts)], 1)
    masses = np.concatenate([n_tokens + SMOOTHING * n_words, top_counts + SMOOTHING])

    n_symbols = N_ENDINGS + int((frequencies >= MIN_SYMBOL_COUNT).sum()) + 1
    shape = ModelShape(n_symbols, len(masses), context, dimensions)
    return Vocabulary(frequent["token"].combine_chunks(), frequencies, masses, shape)


def _train_partition(
    vocabulary: Vocabulary, state: np.ndarray, seed: list[int], batches: Batches
) -> np.ndarray:
    """Train on one partition and return its token-weighted state delta, then its token count."""
    network, n_tokens = vocabulary.network(state), 0
    for batch in pieces(batches, TEXT_BYTES):
        tokens, token_ids, counts = _tokenize(batch["text"])
        examples = vocabulary.examples(
            tokens, vocabulary.ranks(tokens), token_ids, counts
        )
        network.train(
            *examples, np.random.default_rng([*seed, n_tokens, len(token_ids)])
        )
        n_tokens += len(token_ids)
    return n_tokens * np.append(network.state - state, 1).astype(np.float64)


def train_language_model(
    docs: DataFrame,
    context: int = 3,
    dimensions: int = 16,
    n_classes: int = 192,
    epochs: int = 1,
    averagings: int = 3,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of ``docs``: its ASCII-lowercased words plus one end token per text.

    Each epoch splits the documents into ``averagings`` shards and averages the task models after
    each shard. Null text is treated as empty, and duplicate rows are counted each time. Empty
    input produces a uniform distribution over the suffix buckets.

    Each frequent word seen at least ``MIN_SYMBOL_COUNT`` times gets its own context embedding.
    """
    if n_classes <= N_ENDINGS:
        raise ValueError(f"there must be more than {N_ENDINGS} classes")
    texts = select_ids_and_texts(docs)
    counts_df = materialize(
        texts.select("text")
        .mapInArrow(_count_tokens, "token string, n long, ending long")
        .groupBy("token", "ending")
        .agg(*alias_expressions(count="sum(n)"))
    )
    n_tokens, n_distinct = counts_df.selectExpr(
        "zeroifnull(sum(count))", "count(*)"
    ).first()
    max_rare_count = n_tokens // max_frequent_words
    vocabulary = _build_vocabulary(
        counts_df, max_rare_count, n_classes, context, dimensions
    )

    state = vocabulary.shape.initial_state(seed)
    for step in range(epochs * averagings):
        shard = texts.filter(
            hash_bucket(["doc_id"], averagings) == step % averagings
        ).select("text")
        train_partition = partial(_train_partition, vocabulary, state, [seed, step])
        # Each task returns a full model and partitions grow with the corpus, so run one per core.
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        total = sum_over_tasks(shard.coalesce(n_cores), train_partition, len(state) + 1)
        state = (state + total[:-1] / max(total[-1], 1)).astype(np.float32)
    rare_df = counts_df.filter(F.col("count") <= max_rare_count).select(
        "token", "count"
    )
    return LanguageModel(vocabulary, state, rare_df, n_tokens, n_distinct)


def _score_partition(
    vocabulary: Vocabulary, state: np.ndarray, batches: Batches
) -> Batches:
    """Yield partial scores that exclude rare-word counts, listing those words for a later join."""
    log_probabilities = vocabulary.network(state).scorer()
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0.0)
    log_masses = np.log10(vocabulary.class_masses)
    for batch in pieces(batches, TEXT_BYTES):
        tokens, token_ids, counts = _tokenize(batch["text"])
        ranks = vocabulary.ranks(tokens)
        contexts, classes = vocabulary.examples(tokens, ranks, token_ids, counts)
        class_log_probs = log_probabilities(contexts, classes) / math.log(10)
        is_rare = (ranks == len(vocabulary.words))[token_ids]
        n_rare = ragged.segment_sums(is_rare, counts).astype(np.int64)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": counts,
            "log_shares": ragged.segment_sums(
                class_log_probs - log_masses[classes], counts
            ),
            "log_counts": ragged.segment_sums(log_counts[ranks][token_ids], counts),
            "rare": ragged.to_lists(tokens.take(token_ids[is_rare]), n_rare),
        }
        yield pa.record_batch(columns)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text and return ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10 probability of the text. ``base_score`` is that of a unigram
    model with the same counts and smoothing, and ``n_known`` counts the tokens seen in training.
    Null or empty text is scored as a single end token. Duplicate rows and rows with a null ID are
    processed normally, and empty input returns no rows.
    """

    def compute_scores() -> DataFrame:
        scored_df = select_ids_and_texts(docs).mapInArrow(
            partial(_score_partition, model.vocabulary, model.state),
            "doc_id long, n_tokens long, log_shares double, log_counts double, rare array<string>",
        )
        scored_df = materialize(
            scored_df.withColumn("entry", F.monotonically_increasing_id())
        )
        rare_tokens_df = scored_df.selectExpr("entry", "explode(rare) AS token")
        rare_stats_df = (
            lookup_join(rare_tokens_df, model.rare, ["token"], ["entry"])
            .groupBy("entry")
            .agg(
                *alias_expressions(
                    n_seen="count(*)", log_seen=f"sum(log10(count + {SMOOTHING}D))"
                )
            )
        )
        n_unseen = F.col("n_rare") - F.zeroifnull("n_seen")
        log_rare = F.zeroifnull("log_seen") + n_unseen * math.log10(SMOOTHING)
        log_counts = F.col("log_counts") + log_rare
        log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
        return (
            scored_df.withColumn("n_rare", F.size("rare"))
            .join(rare_stats_df, "entry", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_unseen).alias("n_known"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("log_shares")).alias("score"),
            )
        )

    return materialize_and_cleanup(docs.sparkSession, compute_scores)
