"""DuckDB reference SQL defining the expected output of each recommendation job."""

from pairpick.operators.sql import (
    COOCCURRENCE_SQL,
    SUM_SCORES_SQL,
    VALID_RATING_PREDICATE,
    latest,
    matrix,
    computed_scores_ctes,
    picks,
    ranked,
    scores,
    used,
)
from pairpick.sources.line_sql import FIELDS, matrix_rows, rating_rows, score_rows
from pairpick.sources.sql import SELECT_PICK_LINES

recommendation_ctes = f"{latest}, {matrix}, {scores}, {picks}"

valid_lines_ctes = (
    f"{rating_rows}, used AS (FROM rating_rows WHERE NOT contains(item_id, ':'))"
)

saved_model_scores_ctes = f"""{rating_rows}, {matrix_rows},
used AS (FROM rating_rows), matrix AS (FROM saved_matrix), {latest}, {scores}"""

shared_raters = """raters AS (SELECT item_id, count(*) AS n FROM latest GROUP BY ALL),
shared AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both
    FROM latest a JOIN latest b USING (user_id) GROUP BY ALL),
overlap AS (
    SELECT shared.*, a.n AS n_a, b.n AS n_b, n_both / sqrt(a.n * b.n) AS cosine
    FROM shared JOIN raters a ON a.item_id = item_a JOIN raters b ON b.item_id = item_b)"""

RECOMMEND_SQL = f"WITH {used}, {recommendation_ctes} SELECT * FROM picks"

RECOMMEND_DISTINCT_USERS_SQL = f"""
WITH {used}, {latest}, {shared_raters},
matrix AS (SELECT item_a, item_b, n_both AS cnt FROM shared), {scores}, {picks}
SELECT * FROM picks"""

RECOMMEND_AVAILABLE_ITEMS_SQL = f"""
WITH {used}, {latest}, {matrix},
scores AS (
    SELECT user_id, item_a AS item_id, sum(cnt * rating) AS score
    FROM matrix JOIN latest ON item_b = latest.item_id
    WHERE item_a IN (SELECT item_id FROM item_catalog WHERE available) GROUP BY ALL),
{picks}
SELECT user_id, try_item, t.title AS try_title, buy_again_item, b.title AS buy_again_title
FROM picks
LEFT JOIN item_catalog t ON t.item_id = try_item
LEFT JOIN item_catalog b ON b.item_id = buy_again_item"""

RECOMMEND_FROM_ORDERS_SQL = f"""
WITH used AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, l_quantity AS rating,
        dense_rank() OVER (ORDER BY l_orderkey, l_linenumber NULLS FIRST) AS seq
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE {VALID_RATING_PREDICATE}),
{recommendation_ctes}
SELECT * FROM picks"""

RECOMMEND_FROM_EVENTS_SQL = f"""
WITH keyed AS (
    SELECT *, if(json_valid(props), props, NULL)::JSON -> '$.k' AS k
    FROM events WHERE isfinite(value)),
used AS (
    SELECT user_id, event_id AS seq, value::VARCHAR::DECIMAL(18, 2) AS rating,
        if(json_type(k) IN ('BIGINT', 'UBIGINT'), try_cast(k AS BIGINT), NULL) AS item_id
    FROM keyed WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
{recommendation_ctes}
SELECT * FROM picks"""

RECOMMEND_TOP_N_SQL = f"""
WITH {computed_scores_ctes}, {ranked} SELECT user_id, rank, item_id, score FROM ranked WHERE rank <= 10"""

RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {computed_scores_ctes}, {ranked},
raters AS (SELECT item_id, count(*) AS n FROM latest GROUP BY ALL),
unrated AS (
    FROM (FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL), raters)
    ANTI JOIN latest USING (user_id, item_id)),
listed AS (
    SELECT user_id, item_id, if(rank IS NULL, 'popular', 'model') AS origin,
        row_number() OVER (PARTITION BY user_id ORDER BY rank NULLS LAST, n DESC, item_id) AS place
    FROM unrated LEFT JOIN ranked USING (user_id, item_id))
SELECT user_id, place::INT AS rank, item_id, origin FROM listed WHERE place <= 10"""

EXPLAIN_TRY_PICK_SQL = f"""
WITH {computed_scores_ctes}, {ranked},
reasons AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY p.score DESC, item_b)::INT AS rank,
        item_id AS try_item, r.score, item_b AS because_item, p.score AS contribution
    FROM ranked r JOIN products p USING (user_id, item_id) WHERE r.rank = 1)
SELECT * FROM reasons WHERE rank <= 3"""

ITEM_AUDIENCE_SQL = f"""
WITH {computed_scores_ctes}, {ranked},
audience AS (
    SELECT item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
        user_id, score
    FROM ranked)
SELECT * FROM audience WHERE rank <= 50"""

RECOMMEND_PRUNED_COSINE_SQL = f"""
WITH {used}, {latest}, {shared_raters},
matrix AS (
    SELECT item_a, item_b, cosine AS cnt FROM overlap WHERE item_a != item_b
    QUALIFY row_number() OVER (PARTITION BY item_b ORDER BY round(cosine, 9) DESC, item_a) <= 20),
{scores}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
    item_id, score
FROM scores ANTI JOIN latest USING (user_id, item_id)
WHERE round(score, 9) > -1 QUALIFY rank <= 10"""

RECOMMEND_TIME_DECAY_SQL = f"""
WITH {used}, {latest}, {matrix},
ages AS (
    SELECT user_id, item_id, greatest(0, (SELECT max(load_date) FROM ratings)
        - max(coalesce(make_timestamp(epoch_us(rated_at))::DATE, load_date))) AS age
    FROM used GROUP BY user_id, item_id),
scores AS (
    SELECT user_id, item_a AS item_id, sum(cnt * rating * pow(0.5, age / 30)) AS score
    FROM latest JOIN ages USING (user_id, item_id) JOIN matrix ON item_b = latest.item_id
    GROUP BY ALL)
SELECT * FROM scores ANTI JOIN latest USING (user_id, item_id)
WHERE round(score, 6) > -1
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) = 1"""

PREDICT_CANDIDATE_RATINGS_SQL = f"""
WITH {used}, {latest}, {matrix},
means AS (
    SELECT user_id, item_a AS item_id, count(*) AS n, sum(cnt * rating) / sum(cnt) AS predicted
    FROM matrix JOIN latest ON item_b = latest.item_id WHERE item_a != item_b GROUP BY ALL)
SELECT user_id, item_id, coalesce(n, 0) AS support, predicted
FROM candidate_scores LEFT JOIN means USING (user_id, item_id)"""

BUILD_COOCCURRENCE_MODEL_SQL = COOCCURRENCE_SQL

RECOMMEND_FROM_SAVED_MODEL_SQL = (
    f"WITH {saved_model_scores_ctes}, {picks} SELECT * FROM picks"
)

RECOMMEND_FILES_SQL = (
    f"WITH {valid_lines_ctes}, {recommendation_ctes} {SELECT_PICK_LINES}"
)

BUILD_HISTORY_FILES_SQL = f"""
WITH {valid_lines_ctes}
SELECT user_id, item_id, rating, count(*) OVER (PARTITION BY user_id) AS n_entries FROM used"""

BUILD_COOCCURRENCE_FILES_SQL = f"""
WITH fields AS (SELECT line_no, unnest({FIELDS}[2:]) AS field FROM history_lines),
used AS (
    SELECT line_no AS user_id, split_part(field, ':', 1) AS item_id
    FROM fields WHERE item_id != ''),
{matrix}
SELECT item_a, item_b, concat(item_a, ':', item_b, chr(9), cnt) AS line FROM matrix"""

BUILD_PRODUCT_FILES_SQL = (
    f"WITH {saved_model_scores_ctes} SELECT user_id, item_id, score FROM products"
)

BUILD_SCORE_FILES_SQL = SUM_SCORES_SQL

BUILD_RECOMMENDATION_FILES_SQL = f"""
WITH {valid_lines_ctes}, {latest}, {score_rows},
scores AS (SELECT user_id, item_id, arg_max(score, line_no) AS score FROM score_rows GROUP BY ALL),
{picks} {SELECT_PICK_LINES}"""

RECONCILE_SAVED_SCORES_SQL = f"""
WITH {valid_lines_ctes}, {latest}, {matrix}, {scores}, {score_rows},
saved AS (
    SELECT user_id, item_id, arg_max(score, line_no) AS saved_score FROM score_rows GROUP BY ALL)
SELECT user_id, item_id,
    if(saved_score IS NULL, 'not_saved', if(score IS NULL, 'only_saved', 'differs')) AS problem,
    saved_score, score AS fresh_score
FROM saved FULL JOIN scores USING (user_id, item_id)
WHERE (abs(saved_score - score) <= 1e-9 * greatest(1, abs(saved_score), abs(score))) IS NOT TRUE"""
