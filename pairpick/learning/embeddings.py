"""Low-dimensional item embeddings that represent the rows of the similarity matrix."""

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.functions.vectors import dot_product_expr, array_expr
from pairpick.graph.links import assign_node_numbers, sender, remap_ids
from pairpick.operators.cooccurrence import mirror_upper_triangle
from pairpick.operators.neighbours import COSINE, rater_overlaps
from pairpick.operators.ratings import get_rated_pairs, count_raters_per_item
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.sources.scratch import IterationState, materialize


def item_vectors(
    ratings: DataFrame, dimensions: int = 32, passes: int = 3
) -> DataFrame:
    """Return ``item_id, n_users, embedding``; items that share raters get similar unit vectors.

    This is a random projection of a power of the cosine matrix (FastRP; Chen et al., 2019).
    Each vector is initialised by hashing the item id, and each pass replaces it with the weighted
    sum of itself and its neighbours. Unlike truncated SVD, this represents small clusters as well
    as large ones, and an isolated item keeps its initial vector.
    """

    def normalize(df: DataFrame) -> DataFrame:
        with_norm = df.selectExpr(
            "*", f"sqrt({dot_product_expr('vector', 'vector', dimensions)}) AS length"
        )
        normalized_expr = array_expr(lambda i: f"vector[{i}] / length", dimensions)
        return with_norm.selectExpr("source", f"{normalized_expr} AS vector")

    pairs = materialize(get_rated_pairs(ratings))
    similarities = materialize(
        rater_overlaps(pairs).selectExpr(*ITEM_PAIR_KEY, f"{COSINE} AS weight")
    )
    nodes = count_raters_per_item(pairs).selectExpr("*", "item_id AS node")
    items = assign_node_numbers(
        nodes, mirror_upper_triangle(similarities).toDF("source", "target", "weight")
    ).drop("node")
    neighbour_links = mirror_upper_triangle(
        remap_ids(similarities, items.select("item_id", "number"), *ITEM_PAIR_KEY)
    )
    links = neighbour_links.union(items.selectExpr("number", "number", "1"))
    initial_expr = array_expr(lambda i: f"double(xxhash64({i}, item_id))", dimensions)
    weighted_sum_expr = array_expr(lambda i: f"sum(weight * vector[{i}])", dimensions)

    vectors = IterationState(
        normalize(items.selectExpr("number AS source", f"{initial_expr} AS vector"))
    )
    with sender(links.toDF("source", "target", "weight"), homes=True) as send:
        for _ in range(passes):
            messages = send(vectors.rows).groupBy(*alias_expressions(source="target"))
            vectors.advance(
                normalize(messages.agg(*alias_expressions(vector=weighted_sum_expr)))
            )
    return items.join(vectors.rows.toDF("number", "embedding"), "number").drop("number")
