"""Connected components, community detection and k-core filtering of the catalog."""

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.graph.links import sender
from pairpick.operators.cooccurrence import count_shared_groups, mirror_upper_triangle
from pairpick.operators.ratings import get_latest_ratings, get_rated_pairs
from pairpick.operators.skew import lookup_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import IterationState, materialize, scratch_scope


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for the endpoints of ``a, b`` edges. Connected nodes share a root.

    Each iteration maps every node to the neighbour, or itself, with the smallest reseeded hash, and
    contracts the edges accordingly (Boegeholz, Brand and Todor, 2020). The graph shrinks by a
    constant factor in expectation, so even a long chain takes O(log n) iterations.
    """
    graph = IterationState(edges.filter("a != b").distinct(), n_edges="count(*)")
    mappings = []
    while graph.measures["n_edges"]:
        min_hash_endpoint = (
            f"if(xxhash64({len(mappings)}, a) <= xxhash64({len(mappings)}, b), a, b)"
        )
        mapping = materialize(
            graph.rows.selectExpr(
                "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS leader"
            )
            .groupBy("node")
            .agg(
                *alias_expressions(
                    leader=f"min_by(leader, xxhash64({len(mappings)}, leader))"
                )
            )
        )
        mappings.append(mapping)
        partially_mapped_edges = lookup_join(
            graph.rows, mapping.toDF("a", "new_a"), ["a"], ["b"]
        )
        graph.advance(
            lookup_join(
                partially_mapped_edges, mapping.toDF("b", "new_b"), ["b"], ["a"]
            )
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .filter("a != b")
            .distinct()
        )

    roots = graph.rows.toDF("node", "root").limit(0)
    for mapping in reversed(mappings):
        roots = mapping.join(roots.toDF("leader", "root"), "leader", "left").selectExpr(
            "node", "nvl(root, leader) AS root"
        )
    return roots


def item_components(ratings: DataFrame) -> DataFrame:
    """Return connected components as ``item_id, component, n_items``; no recommendation spans two.

    Linking each user's items to their smallest item ID gives the same components as all pairs.
    """
    pairs = materialize(get_rated_pairs(ratings))
    min_item_per_user = materialize(
        pairs.groupBy("user_id").agg(*alias_expressions(a="min(item_id)"))
    )
    edges = lookup_join(pairs, min_item_per_user, ["user_id"], ["item_id"])
    roots = find_component_roots(edges.selectExpr("a", "item_id AS b"))
    items = materialize(
        pairs.select("item_id")
        .distinct()
        .join(roots.toDF("item_id", "root"), "item_id", "left")
        .selectExpr("item_id", "nvl(root, item_id) AS root")
    )
    components = items.groupBy("root").agg(
        *alias_expressions(component="min(item_id)", n_items="count(*)")
    )
    return lookup_join(items, materialize(components), ["root"], ["item_id"]).drop(
        "root"
    )


def item_communities(ratings: DataFrame, passes: int = 10) -> DataFrame:
    """Return ``item_id, community, n_items`` using label propagation weighted by shared raters.

    Labels are updated synchronously. Each item has a self-loop with its maximum edge weight, which
    prevents labels from oscillating between two items. Ties go to the smallest label.
    """
    pairs = materialize(get_rated_pairs(ratings))
    edges = mirror_upper_triangle(materialize(count_shared_groups(pairs))).toDF(
        "source", "target", "weight"
    )
    self_loops = (
        edges.select("source", "weight")
        .union(pairs.selectExpr("item_id", "0"))
        .groupBy("source")
        .agg(*alias_expressions(target="source", weight="max(weight)"))
    )
    labels = IterationState(
        pairs.selectExpr("item_id AS source", "item_id AS label").distinct()
    )
    with sender(edges.union(self_loops)) as send_messages:
        for _ in range(passes):
            labels.advance(
                send_messages(labels.rows)
                .groupBy("target", "label")
                .agg(*alias_expressions(votes="sum(weight)"))
                .groupBy(*alias_expressions(source="target"))
                .agg(*alias_expressions(label="min(struct(-votes, label)).label"))
            )
    items = labels.rows.toDF("item_id", "community")
    community_sizes = materialize(
        items.groupBy("community").agg(*alias_expressions(n_items="count(*)"))
    )
    items_with_sizes = lookup_join(items, community_sizes, ["community"], ["item_id"])
    return items_with_sizes.select("item_id", "community", "n_items")


def ratings_dense_core(
    ratings: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the k-core of the latest ratings, where every user and item meets its minimum degree.

    Low-degree users and items are removed alternately until an iteration removes nothing. Their IDs
    are materialized so that, once those tables are small, ratings are filtered without a shuffle.
    """

    def drop_low_degree(pairs: DataFrame, key: str, min_degree: int) -> DataFrame:
        low_degree_keys = (
            pairs.groupBy(key).count().filter(f"count < {min_degree}").select(key)
        )
        return lookup_join(
            pairs, materialize(low_degree_keys), [key], USER_ITEM_KEY, "left_anti"
        )

    core = IterationState(get_latest_ratings(ratings).drop("seq"), size="count(*)")
    previous_size = None
    while core.measures["size"] != previous_size:
        previous_size = core.measures["size"]
        with scratch_scope(ratings.sparkSession):
            core.advance(
                drop_low_degree(
                    drop_low_degree(core.rows, "user_id", min_items),
                    "item_id",
                    min_users,
                )
            )
    return core.rows.select(*USER_ITEM_KEY, "rating")
