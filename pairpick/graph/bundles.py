"""Frequent itemset mining: sets of items, of any size, that many users rated together."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.operators.cooccurrence import self_join_by_group
from pairpick.operators.ratings import get_rated_pairs
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize

# An itemset is keyed by its largest item and its prefix (stem), the sorted list of its other items.
ITEM_SET_KEYS = ["stem", "item_id"]


def _mine_item_sets_by_size(pairs: DataFrame, min_support: int) -> Iterator[DataFrame]:
    """Yield the itemsets rated by at least ``min_support`` users, by increasing size from 1.

    An itemset can only be frequent if its subsets are, so each level joins a user's frequent
    itemsets from the previous level on their prefix (Eclat; Zaki, 2000). Unlike a prefix tree, this
    never collects a user's items in one place, and heavy users are distributed like any hot key.
    """
    user_item_sets = pairs.selectExpr(
        "user_id", "slice(array(item_id), 1, 0) AS stem", "item_id"
    )
    while True:
        support_counts = user_item_sets.groupBy(ITEM_SET_KEYS).agg(
            *alias_expressions(n_users="count(*)")
        )
        frequent_sets = materialize(support_counts.filter(f"n_users >= {min_support}"))
        yield frequent_sets
        if frequent_sets.isEmpty():
            return
        user_frequent_sets = materialize(
            lookup_join(
                user_item_sets, frequent_sets, ITEM_SET_KEYS, ["user_id"], "left_semi"
            )
        )
        user_item_sets = (
            self_join_by_group(user_frequent_sets, ["user_id", "stem"])
            .filter("item_a < item_b")
            .selectExpr(
                "user_id", "array_append(stem, item_a) AS stem", "item_b AS item_id"
            )
        )


def frequent_item_sets(
    ratings: DataFrame, min_users: int = 10, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return ``item_set, n_users, confidence`` for every frequent itemset of two or more items.

    An itemset is frequent if at least ``min_users`` users, and ``min_share`` of all users, rated
    all its items. ``confidence`` is the maximum over its rules with a single-item consequent.
    """
    pairs = materialize(get_rated_pairs(ratings))
    min_support = max(
        min_users, math.ceil(pairs.select("user_id").distinct().count() * min_share)
    )
    item_sets = reduce(
        DataFrame.union, _mine_item_sets_by_size(pairs, min_support)
    ).selectExpr("array_append(stem, item_id) AS item_set", "n_users")
    return (
        item_sets.filter("size(item_set) >= 2")
        .selectExpr(
            "*",
            "explode(transform(item_set, i -> array_remove(item_set, i))) AS premise",
        )
        .join(item_sets.toDF("premise", "n_premise"), "premise")
        .groupBy("item_set", "n_users")
        .agg(*alias_expressions(confidence="n_users / min(n_premise)"))
    )
