"""Pure-Python reference implementation of the recommender, and a test data generator."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

# Ids that incorrect parsing or normalization would merge, split or misorder.
EDGE_CASE_ITEMS = [
    "",
    "7",
    "07",
    "7 ",
    "a:b",
    "A",
    "a",
    "thé",
    "thé",
    "ｶ",
    "\U0001f375",
]

EDGE_CASE_ROWS = [
    (None, "7", 4.0, 1),
    (1, None, 4.0, 1),
    (1, "7", None, 2),
    (2, "07", math.nan, 3),
    (2, "A", math.inf, 3),
    (900, "a", -math.inf, 4),
    (901, "alone", 3.0, 5),
    (902, "7", -2.0, 5),
    (903, "7", -1.0, 6),
    (904, "A", 0.0, 6),
    (2**63 - 1, "", 10.0, 7),
    (-(2**63), "a:b", -0.5, 7),
]


def generate_ratings(seed: int = 1, users: int = 60, rows: int = 400) -> list[tuple]:
    """``(user, item, rating, day)`` rows with three tastes, repeats, a heavy user and odd rows."""
    rng = random.Random(seed)
    item_pools = [
        EDGE_CASE_ITEMS,
        [f"b{n}" for n in range(12)],
        [f"c{n}" for n in range(9)] + ["b0"],
    ]
    ratings = []
    for _ in range(rows):
        user = 0 if rng.random() < 0.2 else rng.randrange(users)
        item_pool = item_pools[user % len(item_pools)]
        item = item_pool[int(len(item_pool) * rng.random() ** 2)]
        ratings.append((user, item, rng.randint(1, 10) / 2, rng.randrange(60)))
    return ratings + EDGE_CASE_ROWS


def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
    return [row[:3] for row in rows if None not in row[:3] and math.isfinite(row[2])]


def latest(rows: list[tuple]) -> dict:
    return {(user, item): rating for user, item, rating in filter_valid_rows(rows)}


def items_by_user(rows: list[tuple]) -> dict[int, set]:
    user_items = defaultdict(set)
    for user, item in latest(rows):
        user_items[user].add(item)
    return user_items


def users_by_item(rows: list[tuple]) -> dict[str, set]:
    return items_by_user(
        [(item, user, rating) for user, item, rating in filter_valid_rows(rows)]
    )


def matrix(rows: list[tuple]) -> Counter:
    histories = defaultdict(list)
    for user, item, _ in filter_valid_rows(rows):
        histories[user].append(item)
    return Counter(
        pair for items in histories.values() for pair in product(items, items)
    )


def scores(rows: list[tuple], cells: dict | None = None) -> dict:
    """Compute scores from the co-occurrence matrix ``cells``, built from ``rows`` by default."""
    columns = defaultdict(list)
    for (a, b), count in (matrix(rows) if cells is None else cells).items():
        columns[b].append((a, count))
    sums = defaultdict(float)
    for (user, b), rating in latest(rows).items():
        for a, count in columns[b]:
            sums[user, a] += count * rating
    return sums


def picks(
    rows: list[tuple], threshold: float = -1.0, cells: dict | None = None
) -> list[tuple]:
    ratings = latest(rows)
    try_candidates = defaultdict(list)
    buy_again_candidates = defaultdict(list)
    for (user, item), score in scores(rows, cells).items():
        if (user, item) not in ratings and score > threshold:
            try_candidates[user].append((-score, item))
        elif ratings.get((user, item), threshold) > threshold:
            buy_again_candidates[user].append((-ratings[user, item], -score, item))
    return [
        (
            user,
            min(try_candidates[user], default=[None])[-1],
            min(buy_again_candidates[user], default=[None])[-1],
        )
        for user in items_by_user(rows)
    ]


def candidate_scores(rows: list[tuple], cells: dict | None = None) -> dict:
    """Return scores above the default threshold for items the user has not rated."""
    ratings = latest(rows)
    return {
        pair: s
        for pair, s in scores(rows, cells).items()
        if pair not in ratings and s > -1
    }


def best(values: dict, n: int, decimals: int = 9) -> list[tuple]:
    """Return the top ``n`` ``(group, rank, member, value)`` per group, breaking ties by member."""
    groups = defaultdict(list)
    for (group, member), value in values.items():
        groups[group].append((-round(value, decimals), member, value))
    return [
        (group, rank, member, value)
        for group, members in groups.items()
        for rank, (_, member, value) in enumerate(sorted(members)[:n], 1)
    ]


def shared_raters(rows: list[tuple]) -> Counter:
    """Return the co-occurrence matrix, counting each user once per item."""
    return matrix(flatten_to_rows(latest(rows)))


def drop_diagonal(cells: dict) -> dict:
    return {(a, b): value for (a, b), value in cells.items() if a != b}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def flatten_to_rows(mapping: dict) -> list[tuple]:
    return [(*key, value) for key, value in mapping.items()]
