"""DuckDB reference queries for each streaming job's output after it has processed all input."""

from pairpick.operators.sql import COOCCURRENCE_SQL, latest, matrix, picks, scores, used
from pairpick.plans.sql import RECOMMEND_SQL
from pairpick.sources.line_sql import rating_rows

STREAM_INGEST_RATING_LINES_SQL = f"""
WITH {rating_rows}
SELECT file_name, count(rating) AS n_accepted, count(*) - count(rating) AS n_rejected,
    count(DISTINCT user_id) AS n_users, coalesce(sum(rating), 0) AS rating_sum
FROM rating_lines LEFT JOIN rating_rows USING (line_no, file_name) GROUP BY file_name"""

STREAM_LATEST_RATINGS_SQL = f"""
WITH {used}, {latest},
counted AS (SELECT user_id, item_id, count(DISTINCT seq) AS n_ratings FROM used GROUP BY ALL)
SELECT * FROM latest JOIN counted USING (user_id, item_id)"""

STREAM_COOCCURRENCE_SQL = COOCCURRENCE_SQL

STREAM_RECOMMENDATIONS_SQL = RECOMMEND_SQL

STREAM_GUEST_PICKS_SQL = f"""
WITH {used}, {matrix},
baskets AS (SELECT DISTINCT ON (basket_id) basket_id, entries FROM guest_baskets),
entries AS (
    SELECT basket_id, generate_subscripts(entries, 1) AS place, unnest(entries, recursive := true)
    FROM baskets),
latest AS (
    SELECT basket_id AS user_id, item_id, arg_max(rating, place) AS rating
    FROM entries WHERE item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL),
{scores}, {picks}
SELECT basket_id, try_item, buy_again_item FROM baskets LEFT JOIN picks ON user_id = basket_id"""

STREAM_TRENDING_ITEMS_SQL = f"""
WITH {used},
daily AS (
    SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_date, item_id,
        count(DISTINCT user_id) AS n_users
    FROM used WHERE rated_at IS NOT NULL GROUP BY ALL),
gains AS (
    SELECT today.*, today.n_users - coalesce(earlier.n_users, 0) AS gain
    FROM daily today LEFT JOIN daily earlier
        ON earlier.item_id = today.item_id AND earlier.rated_date = today.rated_date - 1)
SELECT rated_date,
    row_number() OVER (PARTITION BY rated_date ORDER BY gain DESC, item_id)::INT AS rank,
    item_id, n_users, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10"""
