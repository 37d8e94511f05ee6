"""DuckDB reference queries that derive each maintenance job's result by comparing full rebuilds."""

from pairpick.operators.sql import (
    COOCCURRENCE_SQL,
    VALID_RATING_PREDICATE,
    matrix,
    used,
)
from pairpick.plans.sql import RECOMMEND_SQL, recommendation_ctes
from pairpick.sources.line_sql import matrix_rows

MERGE_COOCCURRENCE_MODELS_SQL = f"""
WITH {used}, {matrix}, {matrix_rows}
SELECT item_a, item_b, coalesce(fresh.cnt, 0) + coalesce(saved.cnt, 0) AS cnt,
    CASE WHEN saved.cnt IS NULL THEN 'fresh' WHEN fresh.cnt IS NULL THEN 'saved' ELSE 'both' END
        AS origin
FROM matrix fresh FULL JOIN (FROM saved_matrix WHERE cnt > 0) saved USING (item_a, item_b)"""

not_withdrawn_cte = f"""used AS (
    FROM ratings r WHERE {VALID_RATING_PREDICATE} AND NOT EXISTS (
        FROM withdrawals w
        WHERE w.user_id = r.user_id AND (w.item_id IS NULL OR w.item_id = r.item_id)))"""

WITHDRAW_RATINGS_SQL = f"""
WITH old AS ({COOCCURRENCE_SQL}), new AS (WITH {not_withdrawn_cte}, {matrix} FROM matrix)
SELECT item_a, item_b, old.cnt AS old_cnt, coalesce(new.cnt, 0) AS new_cnt
FROM old LEFT JOIN new USING (item_a, item_b) WHERE new_cnt < old_cnt"""

REFRESH_RECOMMENDATIONS_SQL = f"""
WITH new AS ({RECOMMEND_SQL}),
old AS (
    WITH used AS (FROM ratings WHERE {VALID_RATING_PREDICATE} AND load_date < (SELECT max(load_date) FROM ratings)),
    {recommendation_ctes} FROM picks)
SELECT user_id, if(user_id IN (SELECT user_id FROM old), 'update', 'insert') AS change_kind,
    try_item, buy_again_item
FROM (FROM new EXCEPT FROM old)"""

WITHDRAW_PUBLISHED_PICKS_SQL = f"""
WITH old AS ({RECOMMEND_SQL}), new AS (WITH {not_withdrawn_cte}, {recommendation_ctes} FROM picks)
SELECT user_id, 'update' AS change_kind, try_item, buy_again_item FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT user_id, 'delete', NULL, NULL FROM old ANTI JOIN new USING (user_id)"""
