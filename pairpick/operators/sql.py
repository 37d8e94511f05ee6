"""DuckDB reference queries that the tests use to verify each operator job's output.

The lowercase variables are common table expressions (CTEs) reused by other packages.
"""

from pairpick.sources.line_sql import product_rows

VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
)

used = f"used AS (SELECT * FROM ratings WHERE {VALID_RATING_PREDICATE})"

latest = """latest AS (
    SELECT user_id, item_id, rating, seq FROM used
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC, rating DESC) = 1)"""

matrix = """matrix AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cnt
    FROM used a JOIN used b USING (user_id) GROUP BY ALL)"""

scores = """products AS (
    SELECT user_id, item_a AS item_id, item_b, cnt * rating AS score
    FROM matrix JOIN latest ON item_b = latest.item_id),
scores AS (SELECT user_id, item_id, sum(score) AS score FROM products GROUP BY ALL)"""

labelled = """labelled AS (
    SELECT user_id, item_id, score, rating, rating IS NOT NULL AS is_rated
    FROM scores FULL JOIN latest USING (user_id, item_id))"""

picks = f"""{labelled},
picks AS (
    SELECT user_id,
        first(item_id ORDER BY score DESC, item_id)
            FILTER (NOT is_rated AND score > -1 AND NOT isnan(score)) AS try_item,
        first(item_id ORDER BY rating DESC, isnan(score), score DESC, item_id)
            FILTER (rating > -1 AND score IS NOT NULL) AS buy_again_item
    FROM labelled GROUP BY user_id)"""

ranked = """ranked AS (
    SELECT user_id, item_id, score,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
    FROM scores ANTI JOIN latest USING (user_id, item_id)
    WHERE score > -1 AND NOT isnan(score))"""

computed_scores_ctes = f"{used}, {latest}, {matrix}, {scores}"

candidate_scores_ctes = f"{used}, {latest}, scores AS (FROM candidate_scores)"

USER_VECTORS_SQL = f"""
WITH {used}, placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY item_id, rating) - 1 AS place
    FROM used)
SELECT user_id, (place // 50000)::INT AS part,
    list(struct_pack(item_id, rating) ORDER BY place) AS items
FROM placed GROUP BY ALL"""

ITEM_PAIRS_SQL = f"""
WITH {used}
SELECT user_id, a.item_id AS item_a, b.item_id AS item_b FROM used a JOIN used b USING (user_id)"""

COOCCURRENCE_SQL = f"WITH {used}, {matrix} SELECT * FROM matrix"

LATEST_RATINGS_SQL = f"WITH {used}, {latest} SELECT * FROM latest"

PARTIAL_PRODUCTS_SQL = (
    f"WITH {computed_scores_ctes} SELECT user_id, item_id, score FROM products"
)

SUM_SCORES_SQL = f"""
WITH {product_rows} SELECT user_id, item_id, sum(score) AS score FROM product_rows GROUP BY ALL"""

SCORE_ITEMS_SQL = f"WITH {computed_scores_ctes} SELECT * FROM scores"

ABOVE_FLOOR_SQL = "SELECT * FROM candidate_scores WHERE score > -1 AND NOT isnan(score)"

LABEL_CANDIDATES_SQL = (
    f"WITH {candidate_scores_ctes}, {labelled} SELECT * FROM labelled"
)

UNRATED_CANDIDATES_SQL = f"""
WITH {candidate_scores_ctes} SELECT * FROM scores ANTI JOIN used USING (user_id, item_id)"""

RATED_CANDIDATES_SQL = f"""
WITH {candidate_scores_ctes}
SELECT user_id, item_id, score, rating FROM scores JOIN latest USING (user_id, item_id)"""

PICK_TRY_SQL = f"""
WITH {candidate_scores_ctes}, {ranked} SELECT user_id, item_id, score FROM ranked WHERE rank = 1"""

PICK_TRY_SEEDED_SQL = f"""
WITH {candidate_scores_ctes}, {ranked}
SELECT user_id, item_id, score FROM ranked
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY score DESC, md5(concat_ws(':', 42, user_id, item_id))) = 1"""

PICK_BUY_AGAIN_SQL = f"""
WITH {candidate_scores_ctes}
SELECT user_id, item_id, rating, score FROM scores JOIN latest USING (user_id, item_id)
WHERE rating > -1 AND score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY rating DESC, isnan(score), score DESC, item_id) = 1"""

SELECT_RECOMMENDATIONS_SQL = (
    f"WITH {candidate_scores_ctes}, {picks} SELECT * FROM picks"
)

ORDER_BY_KEY_SQL = """
SELECT user_id, item_id,
    row_number() OVER (ORDER BY user_id, item_id) AS numeric_pos,
    row_number() OVER (ORDER BY user_id || ':' || item_id) AS text_pos
FROM candidate_scores"""
