import math
import random
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pairpick.llm import log_bilinear
from pairpick.llm.language_model import (
    N_ENDINGS,
    compute_suffix_buckets,
    score_documents,
    train_language_model,
)
from pairpick.llm.log_bilinear import LogBilinear, ModelShape
from tests.llm.corpus import documents, generate_text, words
from tests.support import assert_rows_equal, collect_sorted_rows


def tokens(text: str | None) -> list[str | None]:
    return [*words(text, lower=True), None]


def generate_markov_text(rng: random.Random, length: int) -> list[str]:
    """Generate words that each depend on the word two positions earlier, so order matters."""
    states = [rng.randrange(30), rng.randrange(30)]
    while len(states) < length:
        states.append((states[-2] + rng.randint(1, 2)) % 30)
    return [f"w{state}" for state in states]


@pytest.mark.parametrize("max_frequent_words", [50, 10**6])
def test_counts_are_exact_for_joined_and_broadcast_vocabulary(
    spark, max_frequent_words
):
    rng = random.Random(10)
    training = [(n, generate_text(rng, 80).title()) for n in range(40)] + [
        (None, "END É"),
        (41, None),
    ]
    rows = training + [
        training[0],
        (50, ""),
        (51, "never seen é"),
        (52, generate_text(rng, 200_000)),
    ]
    counts = Counter(token for _, text in training for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)

    model = train_language_model(
        documents(spark, training), max_frequent_words=max_frequent_words
    )
    scored_df = score_documents(documents(spark, rows), model)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.vocabulary.words) <= max_frequent_words
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), unigram_score)
        )
    assert_rows_equal(scored_df.drop("score"), expected)
    assert all(-math.inf < row[-1] < 0 for row in collect_sorted_rows(scored_df))


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(11)
    training = [(n, " ".join(generate_markov_text(rng, 300))) for n in range(1500)]
    held_out = generate_markov_text(rng, 300)
    rows = [(1, " ".join(held_out)), (2, " ".join(rng.sample(held_out, 300)))]
    model = train_language_model(documents(spark, training, partitions=3))
    (*_, unigram_score, ordered_score), (*_, shuffled_score) = collect_sorted_rows(
        score_documents(documents(spark, rows), model)
    )
    assert ordered_score > 0.5 * unigram_score and shuffled_score < unigram_score


def test_distinguishes_context_words_in_tail_of_large_vocabulary(spark):
    # Synthetic text: 5,000 words with the same suffix, each followed by the parity of its index.
    pairs = [f"w{n:04d}zz {'odd' if n % 2 else 'even'}" for n in range(5000)]
    rng = random.Random(13)
    training = [(n, " ".join(rng.sample(pairs, len(pairs)))) for n in range(60)]
    rows = [
        (1, "w4998zz even w4999zz odd " * 20),
        (2, "w4999zz even w4998zz odd " * 20),
    ]
    model = train_language_model(documents(spark, training))
    (*_, correct_score), (*_, swapped_score) = collect_sorted_rows(
        score_documents(documents(spark, rows), model)
    )
    assert correct_score > swapped_score + 1


def test_scores_are_independent_of_symbol_cache_size(monkeypatch):
    rng = np.random.default_rng(1)
    shape = ModelShape(300, 7, 3, 4)
    network = LogBilinear(shape, shape.initial_state(0), np.arange(1, 8) / 28)
    contexts = rng.integers(300, size=(5001, 3))
    targets = contexts[:, 0] % 7
    network.train(contexts, targets, rng)
    fully_cached_scores = network.scorer()(contexts, targets)
    monkeypatch.setattr(log_bilinear, "HELD_SYMBOLS", 10)
    monkeypatch.setattr(log_bilinear, "STRETCH_ROWS", 20)
    assert network.scorer()(contexts, targets) == pytest.approx(
        fully_cached_scores, abs=1e-5
    )


def test_class_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    shape = ModelShape(9, 7, 2, 4)
    network = LogBilinear(shape, shape.initial_state(0), np.arange(1, 8) / 28)
    contexts = rng.integers(9, size=(5001, 2))
    network.train(contexts, contexts[:, 0] % 7, rng)
    for context in contexts[:5]:
        probabilities = np.exp(network.scorer()(np.tile(context, (7, 1)), np.arange(7)))
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_word_probabilities_sum_to_one_over_known_and_unseen_words(spark):
    text = generate_text(random.Random(12), 3000)
    model = train_language_model(
        documents(spark, [(1, text)]), epochs=0, max_frequent_words=300
    )
    unseen = ["?" + "".join(pair) for pair in product(string.ascii_lowercase, repeat=2)]
    unseen_by_bucket = dict(zip(compute_suffix_buckets(pa.array(unseen)), unseen))
    assert len(unseen_by_bucket) == N_ENDINGS

    texts = ["", *set(text.split()), *unseen_by_bucket.values()]
    scored_df = score_documents(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    eos_prob, *word_eos_probs = (10**row.score for row in scored_df.collect())
    assert eos_prob + sum(word_eos_probs) / eos_prob == pytest.approx(1, abs=1e-5)


def test_handles_empty_training_and_inference_data(spark):
    model = train_language_model(documents(spark, []))
    (row,) = collect_sorted_rows(
        score_documents(documents(spark, [(1, "word")]), model)
    )
    assert row == pytest.approx((1, 2, 0, 0, -2 * math.log10(N_ENDINGS)))
    assert collect_sorted_rows(score_documents(documents(spark, []), model)) == []
