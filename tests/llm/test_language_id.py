import random
from collections import Counter

import regex

from pairpick.llm.language_id import identify_languages, learn_profiles
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

SYLLABLES = {
    "en": "th er on an re ing ed st",
    "de": "en er sch ung ein ä ch st",
    "ru": "ст но то на ен ов ни ра",
    "hi": "का की के है में ने से को",
}


def profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(
    text: str, profiles: dict[str, list[str]], size: int, penalty: int
) -> tuple:
    doc_profile = profile([text], size)

    def distance(lang_profile: list[str]) -> int:
        return sum(
            abs(lang_profile.index(g) - n) if g in lang_profile else penalty
            for n, g in enumerate(doc_profile)
        )

    min_distance, lang = min(
        (distance(lang_profile), lang) for lang, lang_profile in profiles.items()
    )
    return lang, 1 - min_distance / (penalty * len(doc_profile))


def sample(seed: int, n_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = enumerate([*SYLLABLES] * 25)
    return [
        (n, generate_text(rng, n_words, SYLLABLES[lang]).title(), lang)
        for n, lang in languages
    ]


def test_held_out_texts_match_nearest_language_profile(spark):
    training, held_out = sample(1, 60), sample(2, 12)
    rng = random.Random(3)
    mixed_text = (
        generate_text(rng, 15_000) + " " + generate_text(rng, 60_000, SYLLABLES["ru"])
    )
    held_out += [held_out[0], (None, mixed_text, "ru")]
    invalid_rows = [(900, None, "en"), (901, "123", "digits"), (902, "no label", None)]
    learned_profiles = learn_profiles(
        documents(spark, training + invalid_rows), size=120
    )
    actual_df = identify_languages(
        documents(spark, held_out), learned_profiles, size=40
    )

    profiles = {
        lang: profile([text for _, text, label in training if label == lang], 120)
        for lang in SYLLABLES
    }
    expected = [
        (doc_id, *nearest(text, profiles, 40, 120)) for doc_id, text, _ in held_out
    ]
    assert_rows_equal(actual_df, expected)
    assert [row[1] for row in expected] == [row[2] for row in held_out]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    learned_profiles = learn_profiles(
        documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    rows = [(1, None), (2, ""), (3, "12 _ 😀 ́"), (4, "SAME"), (5, "語")]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "a", 1.0),
        (5, "a", 0.0),
    ]
    assert_rows_equal(
        identify_languages(documents(spark, rows), learned_profiles), expected
    )


def test_handles_empty_training_and_inference_data(spark):
    empty_profiles = learn_profiles(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_profiles)
    ) == [(1, "und", 0)]
    assert (
        collect_sorted_rows(identify_languages(documents(spark, []), empty_profiles))
        == []
    )
