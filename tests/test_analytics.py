import datetime
import itertools
import random
from collections import defaultdict

import pytest

from pairpick.analytics.bursts import detect_covered_bursts
from pairpick.analytics.quality import audit_matrix
from pairpick.analytics.rings import detect_rating_rings
from pairpick.analytics.sequences import cooccurrence_by_session
from pairpick.analytics.similarity import item_rating_correlation
from pairpick.operators.cooccurrence import cooccurrence
from pairpick.schemas import RATING_FEED_SCHEMA
from tests import brute_force
from tests.support import (
    START,
    assert_rows_equal,
    make_feed_df,
    table,
    parse_rating_triples,
)

SAVED_MATRIX_SCHEMA = "item_a string, item_b string, cnt bigint, seq int"


def test_valid_matrix_passes_audit(shop):
    assert_rows_equal(audit_matrix(cooccurrence(shop).selectExpr("*", "1 AS seq")), [])


def test_audit_is_exact_near_int64_max(spark):
    int64_max = 2**63 - 1
    cells = [
        ("a", "a", int64_max),
        ("b", "b", int64_max - 2),
        ("a", "b", int64_max - 1),
        ("b", "a", int64_max - 2),
    ]
    cells += [("c", "a", 4), ("c", "a", 0)]
    matrix_df = table(
        spark, SAVED_MATRIX_SCHEMA, [(*cell, seq) for seq, cell in enumerate(cells)]
    )
    expected = [
        ("a", "b", "too_large"),
        ("a", "b", "mirror_differs"),
        ("b", "a", "mirror_differs"),
    ]
    expected += [
        ("c", "a", issue)
        for issue in ("repeated", "not_positive", "no_mirror", "no_diagonal")
    ]
    assert_rows_equal(audit_matrix(matrix_df).drop("cnt"), expected)


def test_session_ends_only_when_gap_is_exceeded(spark):
    gap = datetime.timedelta(minutes=30)
    epsilon = datetime.timedelta(microseconds=1)
    timestamps = [START - gap, START, START + gap + epsilon, START + 2 * gap, None]
    rows = [
        (1, 1, item, 3.0, timestamp, START.date())
        for item, timestamp in zip("abcde", timestamps)
    ]
    result_df = cooccurrence_by_session(table(spark, RATING_FEED_SCHEMA, rows * 2))
    assert_rows_equal(result_df, [("a", "b", 1, 1), ("c", "d", 1, 1)])


def test_correlation_is_null_for_zero_variance_item(spark):
    rows = parse_rating_triples(
        "1,a,0.1 2,a,0.1 3,a,0.1  1,b,1 2,b,2 3,b,3  1,c,3 2,c,2 3,c,1  1,d,1 2,d,2"
    )
    assert_rows_equal(
        item_rating_correlation(make_feed_df(spark, rows)),
        [
            ("a", "b", 3, -1.9, None),
            ("a", "c", 3, -1.9, None),
            ("b", "c", 3, 0.0, -1.0),
        ],
    )


def test_detects_injected_rings_and_ignores_organic_users(spark):
    # Synthetic data: two fake-account campaigns, plus organic users spread over two months.
    rng = random.Random(4)
    first_ring = range(5000, 5008)
    second_ring = range(6000, 6010)
    organic_users = range(7000, 7030)
    day_by_user = {user: 20 + 2 * rng.random() for user in first_ring}
    day_by_user |= {user: 45.5 for user in second_ring} | {
        user: 2 * (user - 7000) for user in organic_users
    }
    injected_rows = [
        row
        for user, day in day_by_user.items()
        for row in (
            (user, "liked" if user in organic_users else "pushed", 5.0, day),
            (user, "b0", 3.0, day),
        )
    ]
    detected_df = detect_rating_rings(
        make_feed_df(
            spark, brute_force.generate_ratings(users=300, rows=3000) + injected_rows
        )
    )

    rings = {}
    for row in detected_df.collect():
        rings.setdefault((row.pushed_item, row.started, row.n_accounts), set()).add(
            row.user_id
        )
    assert [(item, size) for item, _, size in sorted(rings)] == [
        ("pushed", 8),
        ("pushed", 10),
    ]
    assert [rings[ring] for ring in sorted(rings)] == [
        set(first_ring),
        set(second_ring),
    ]


def generate_organic_visits(n_users: int) -> list[tuple]:
    """Generate uncoordinated traffic in which each user rates a few related items in one visit."""
    rng, rows = random.Random(n_users), []
    for user in range(n_users):
        day, category = 60 * rng.random(), rng.randrange(n_users // 40)
        for item in (
            f"best-{rng.randrange(3)}",
            *(f"{category}-{rng.randrange(8)}" for _ in "ab"),
        ):
            rows.append((user, item, rng.choice([2.0, 4.0, 5.0]), day))
    return rows


@pytest.mark.parametrize("n_users", [2_000, 20_000])
@pytest.mark.parametrize("detect", [detect_rating_rings, detect_covered_bursts])
def test_organic_traffic_has_no_false_positives_at_any_scale(spark, detect, n_users):
    assert_rows_equal(detect(make_feed_df(spark, generate_organic_visits(n_users))), [])


def test_distinguishes_rings_with_cover_ratings_from_legitimate_groups(spark):
    # Synthetic data. Per group: (account count, days between accounts, each account's ratings).
    groups = {
        "ring": (6, 0.01, [("pushed", 5.0, 20), ("best-0", 3.0, 12), ("1-1", 4.0, 12)]),
        "second ring": (40, 0.002, [("pushed", 5.0, 40.95), ("2-2", 3.0, 40.95)]),
        "sale": (60, 0.001, [("on sale", 5.0, 30)]),
        "household": (3, 0.001, [("sofa", 5.0, 10), ("lamp", 5.0, 10)]),
        "club": (12, 2, [("novel", 5.0, 5), ("poems", 5.0, 5)]),
        "panel": (15, 0.001, [("soap", 4.5, 50), ("towel", 3.0, 50)]),
    }
    user_ids = itertools.count(10**6)
    accounts = {
        name: list(itertools.islice(user_ids, size))
        for name, (size, _, _) in groups.items()
    }
    injected_rows = [
        (user, item, rating, day + index * interval_days)
        for name, (_, interval_days, group_ratings) in groups.items()
        for index, user in enumerate(accounts[name])
        for item, rating, day in group_ratings
    ]
    unrelated_rating = (7, "pushed", 5.0, 20.02)
    ratings_df = make_feed_df(
        spark, [*generate_organic_visits(2000), *injected_rows, unrelated_rating]
    )
    rings = defaultdict(set)
    for row in detect_covered_bursts(ratings_df).collect():
        rings[row.started, row.pushed_item, row.n_cover].add(row.user_id)
    assert [(*ring[1:], rings[ring]) for ring in sorted(rings)] == [
        ("pushed", 2, set(accounts["ring"])),
        ("pushed", 1, set(accounts["second ring"])),
    ]
