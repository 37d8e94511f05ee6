"""Score items by sparse multiplication of an item matrix and user ratings.

``S(u, a)`` is the sum of ``C(a, b) * R(u, b)`` over the items ``b`` that ``u`` rated. Item ``a``
is reachable for ``u`` if at least one such cell exists. Unreachable items have no score, not 0.

Throughout this module, ``matrix`` has one row per cell and ``rated`` one row per user and item.
Both are read more than once, so pass materialized DataFrames. The matrix need not be symmetric.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from pairpick.functions.naming import alias_expressions
from pairpick.operators.blocked_product import (
    ScoreTerm,
    CandidateFilter,
    blocked_scores,
)
from pairpick.operators.product_size import TileGrid, choose_grid, estimate_product_size
from pairpick.operators.skew import HotKeys, tiled_join
from pairpick.schemas import (
    MATRIX_SPEC,
    RATINGS_SPEC,
    SCORES_SPEC,
    USER_ITEM_KEY,
    validate_schema,
)
from pairpick.session import task_count
from pairpick.sources.scratch import materialize

# Broadcast the matrix only if its measured size is within this many bytes.
BROADCAST_BYTES = 64 * 1024 * 1024
# Approximate number of terms at which the blocked product becomes faster than a broadcast join.
BLOCKED_TERMS = 20_000_000
# Below this limit, doubles sum integers exactly and decimals scale to integers without loss.
EXACT_LIMIT = 2**50

SCORE = {"score": ScoreTerm("cnt", "rating")}


def compute_partial_products(
    matrix: DataFrame, rated: DataFrame, sums: Mapping[str, ScoreTerm] = SCORE
) -> DataFrame:
    """Return one unaggregated ``user_id, item_id, score`` term per cell ``(a, b)`` and rater of ``b``."""
    validate_schema(matrix, MATRIX_SPEC, "matrix")
    validate_schema(rated, RATINGS_SPEC, "ratings")
    raters = rated.selectExpr("user_id", "item_id AS item_b", "rating")
    joined = tiled_join(raters, matrix, ["item_b"])
    return joined.selectExpr("user_id", "item_a AS item_id", *_build_term_exprs(sums))


def sum_scores(products: DataFrame) -> DataFrame:
    """Sum the partial products per user and item, without normalisation."""
    validate_schema(products, SCORES_SPEC, "products")
    return products.groupBy(USER_ITEM_KEY).agg(*alias_expressions(score="sum(score)"))


def score_items(matrix: DataFrame, rated: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, score`` for each user's reachable items, rated or not."""
    return score_candidates(matrix, rated).filter("score IS NOT NULL").drop("rating")


def score_candidates(
    matrix: DataFrame,
    rated: DataFrame,
    best: int | None = None,
    decimals: int | None = None,
    sums: Mapping[str, ScoreTerm] = SCORE,
    keep_ties: bool = False,
    rankings: Mapping[str, str] | None = None,
    audience: int | None = None,
    favourites: bool = False,
) -> DataFrame:
    """Return ``user_id, item_id, score, rating`` for each user's reachable or rated items.

    ``rating`` is null for unrated items, and ``score`` is null for rated but unreachable items.
    Including the ratings here avoids joining them to the much larger scores table later.

    Small products use a broadcast join and large ones use the blocked product; neither shuffles
    partial products. The blocked product falls back to a shuffle join for users with too many
    ratings for one tile, or whose exact sums could lose precision as doubles. All three strategies
    return the same scores with the same data type.

    Args:
        best: Number of top-scoring unrated items required per user, with ties broken by smallest
            id. Other unrated items may be pruned.
        decimals: Number of decimal places to round scores to for that ranking.
        sums: Sums to compute instead of ``score``. ``best`` ranks by the first one.
        keep_ties: Also keep every item tied with one of the top ``best``, e.g. for seeded
            tie-breaking.
        rankings: Keep the top ``best`` by each of these sums instead of the first. Each maps to
            another sum, which must be positive for an item to be ranked.
        audience: Number of top-scoring users required per item, among those who haven't rated it,
            with ties broken by smallest id. Other users may be pruned.
        favourites: Among each user's rated items with a score, require only those with the highest
            rating. The others may be pruned.
    """
    validate_schema(matrix, MATRIX_SPEC, "matrix")
    validate_schema(rated, RATINGS_SPEC, "ratings")
    rated = rated.select(*USER_ITEM_KEY, "rating")
    size = estimate_product_size(matrix, rated)
    if size.broadcast_bytes <= BROADCAST_BYTES and size.terms < BLOCKED_TERMS:
        return _score_with_broadcast_join(matrix, rated, sums)
    # All of a user's scores may tie, so with keep_ties a tile must be sized to hold all of them.
    per_user_limit = (
        None if keep_ties or best is None else best * (len(rankings) if rankings else 1)
    )
    grid = choose_grid(size, per_user_limit, task_count(rated.sparkSession))
    candidate_filter = CandidateFilter(
        best, decimals, keep_ties, rankings, audience, favourites
    )
    return _score_with_blocked_product(matrix, rated, grid, sums, candidate_filter)


def _get_decimal_scale(rows: DataFrame, expr: str) -> int | None:
    """Return the scale of a decimal expression, 0 if it is integral, or None if floating-point."""
    data_type = rows.selectExpr(expr).schema[0].dataType
    if isinstance(data_type, DecimalType):
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else None


def _score_with_blocked_product(
    matrix: DataFrame,
    rated: DataFrame,
    grid: TileGrid,
    sums: Mapping[str, ScoreTerm],
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Score with the blocked product. It uses doubles, so exact factors are first scaled to integers."""
    output_types = dict(_score_with_broadcast_join(matrix, rated, sums).dtypes)
    scaled_sums = dict(sums)
    unscale_exprs = {}
    fallback_conditions = [f"count(*) > {grid.user_ratings}"]
    for name, term in sums.items():
        scales = [
            _get_decimal_scale(rows, expr) for rows, expr in zip((matrix, rated), term)
        ]
        if None in scales:
            continue
        scaled_term = scaled_sums[name] = ScoreTerm(
            *(
                f"rint(double({factor}) * 1e{scale})"
                for factor, scale in zip(term, scales)
            )
        )
        unscale_exprs[name] = F.expr(f"bigint({name}) * 1e-{sum(scales)}BD").cast(
            output_types[name]
        )
        max_abs_cell = matrix.selectExpr(
            f"greatest(max(abs({scaled_term.of_cell})), 1)"
        ).first()[0]
        fallback_conditions.append(
            f"sum(abs({scaled_term.of_rating})) >= {EXACT_LIMIT / max_abs_cell!r}d"
        )
    if candidate_filter.decimals is not None and unscale_exprs.keys() & (
        candidate_filter.rankings or list(sums)[:1]
    ):
        candidate_filter = CandidateFilter()

    def score_in_blocks(rows: DataFrame) -> DataFrame:
        return blocked_scores(
            matrix, rows, grid, scaled_sums, candidate_filter
        ).withColumns(unscale_exprs)

    if not unscale_exprs and not HotKeys(rated, ["user_id"], grid.user_ratings):
        return score_in_blocks(rated)
    user_flags = rated.groupBy("user_id").agg(
        *alias_expressions(unfit=" OR ".join(fallback_conditions))
    )
    fallback_users = materialize(user_flags.filter("unfit"))
    if fallback_users.isEmpty():
        return score_in_blocks(rated)
    regular_ratings, fallback_ratings = (
        materialize(rated.join(fallback_users, "user_id", how))
        for how in ("anti", "semi")
    )
    return score_in_blocks(regular_ratings).union(
        _score_with_shuffle_join(matrix, fallback_ratings, sums)
    )


def _build_term_exprs(sums: Mapping[str, ScoreTerm]) -> list[str]:
    return [
        f"({term.of_cell}) * ({term.of_rating}) AS {name}"
        for name, term in sums.items()
    ]


def _aggregate_terms(
    terms_and_ratings: DataFrame, sums: Mapping[str, ScoreTerm]
) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in sums}
    return terms_and_ratings.groupBy(USER_ITEM_KEY).agg(
        *alias_expressions(**sum_exprs, rating="max(rating)")
    )


def _score_with_broadcast_join(
    matrix: DataFrame, rated: DataFrame, sums: Mapping[str, ScoreTerm]
) -> DataFrame:
    """Score by broadcasting a small matrix, whose cell count bounds the number of terms per user.

    Each rating is also emitted with a null join key. It never matches, so the left join preserves
    the rating as a separate row.
    """
    terms_and_ratings = (
        rated.repartition(task_count(rated.sparkSession), "user_id")
        .sortWithinPartitions("user_id")
        .selectExpr("*", "explode(array(item_id, NULL)) AS item_b")
        .join(F.broadcast(matrix), "item_b", "left")
        .selectExpr(
            "user_id",
            "coalesce(item_a, item_id) AS item_id",
            *_build_term_exprs(sums),
            "if(item_b IS NULL, rating, NULL) AS rating",
        )
    )
    return _aggregate_terms(terms_and_ratings, sums)


def _score_with_shuffle_join(
    matrix: DataFrame, rated: DataFrame, sums: Mapping[str, ScoreTerm]
) -> DataFrame:
    products = compute_partial_products(matrix, rated, sums)
    return _aggregate_terms(products.unionByName(rated, allowMissingColumns=True), sums)
