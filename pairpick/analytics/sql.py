"""Reference DuckDB SQL that defines the expected output of each analytics report."""

from pairpick.operators.sql import (
    VALID_RATING_PREDICATE,
    latest,
    matrix,
    computed_scores_ctes,
    ranked,
    scores,
    used,
)
from pairpick.plans.sql import recommendation_ctes, shared_raters
from pairpick.sources.line_sql import matrix_rows

held_out = f"""dated AS (
    SELECT *, load_date > (SELECT max(load_date) - 14 FROM ratings) AS is_test
    FROM ratings WHERE {VALID_RATING_PREDICATE}),
used AS (FROM dated WHERE NOT is_test),
later AS (SELECT DISTINCT user_id, item_id, true AS hit FROM dated WHERE is_test)"""

overlap_ctes = f"""{used}, {latest}, {shared_raters},
pairs AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM used) AS n FROM overlap WHERE item_a < item_b)"""

RELATED_ITEMS_SQL = f"""
WITH {used}, {matrix}
SELECT item_a AS item_id,
    row_number() OVER (PARTITION BY item_a ORDER BY cnt DESC, item_b)::INT AS rank,
    item_b AS related_item, cnt, cnt / sum(cnt) OVER (PARTITION BY item_a) AS share
FROM matrix WHERE item_a != item_b QUALIFY rank <= 10"""

ITEM_SIMILARITY_SQL = f"""
WITH {overlap_ctes}
SELECT item_a, item_b, n_both, cosine, n_both / (n_a + n_b - n_both) AS jaccard,
    n_both * n / (n_a * n_b) AS lift
FROM pairs"""

SIGNIFICANT_ITEM_PAIRS_SQL = f"""
WITH {overlap_ctes},
cells AS (
    SELECT item_a, item_b, n_both,
        unnest([n_both, n_a - n_both, n_b - n_both, n - n_a - n_b + n_both]) AS observed,
        unnest([n_a * n_b, n_a * (n - n_b), (n - n_a) * n_b, (n - n_a) * (n - n_b)]) / n AS expected
    FROM pairs WHERE n_both * n > n_a * n_b)
SELECT item_a, item_b, n_both, 2 * sum(observed * ln(observed / expected)) AS llr
FROM cells WHERE observed > 0 GROUP BY ALL HAVING llr >= 10.83"""

ITEM_RATING_CORRELATION_SQL = f"""
WITH {used}, {latest},
raw AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both,
        avg(a.rating - b.rating) AS d,
        if(count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1,
            corr(a.rating, b.rating), NULL) AS r
    FROM latest a JOIN latest b USING (user_id) WHERE a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, n_both, if(abs(d) < 1e-9, 0, d) AS mean_diff,
    if(abs(r) < 1e-9, 0, r) AS correlation
FROM raw WHERE n_both >= 3"""

BOUGHT_TOGETHER_SQL = f"""
WITH used AS (
    SELECT DISTINCT l_orderkey AS user_id, l_partkey AS item_id
    FROM lineitem WHERE l_partkey IS NOT NULL),
{matrix}
SELECT m.item_a AS item_id,
    row_number() OVER (PARTITION BY m.item_a ORDER BY m.cnt DESC, m.item_b)::INT AS rank,
    m.item_b AS related_item, m.cnt AS n_orders, m.cnt / own.cnt AS confidence
FROM matrix m JOIN matrix own ON own.item_a = m.item_a AND own.item_b = m.item_a
WHERE m.item_a != m.item_b QUALIFY rank <= 5"""

COOCCURRENCE_CAPPED_HISTORIES_SQL = f"""
WITH used AS (
    SELECT user_id, item_id FROM ratings WHERE {VALID_RATING_PREDICATE} GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(seq) DESC, item_id) <= 20),
{matrix}
SELECT * FROM matrix"""

COOCCURRENCE_BY_SESSION_SQL = f"""
WITH {used},
pauses AS (
    SELECT *, epoch_us(rated_at) AS moment,
        moment - lag(moment, 1, moment) OVER (PARTITION BY user_id ORDER BY moment) AS pause
    FROM used WHERE rated_at IS NOT NULL),
visits AS (
    SELECT DISTINCT user_id, item_id,
        sum((pause > 30 * 60 * 1e6)::INT) OVER (PARTITION BY user_id ORDER BY moment) AS visit
    FROM pauses)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_sessions,
    count(DISTINCT user_id) AS n_users
FROM visits a JOIN visits b USING (user_id, visit) WHERE a.item_id < b.item_id GROUP BY ALL"""

NEXT_ITEM_TRANSITIONS_SQL = f"""
WITH {used},
steps AS (
    SELECT item_id AS from_item,
        lead(item_id) OVER (PARTITION BY user_id ORDER BY rated_at, seq, item_id) AS to_item
    FROM used WHERE rated_at IS NOT NULL)
SELECT from_item, to_item, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS probability
FROM steps WHERE from_item != to_item GROUP BY from_item, to_item"""

PROFILE_RATING_LOADS_SQL = f"""
WITH dated AS (SELECT *, min(load_date) OVER (PARTITION BY user_id) AS first_load FROM ratings)
SELECT load_date, count(*) AS n_rows,
    count(*) - count(DISTINCT (seq, user_id, item_id, rating, rated_at)) AS n_repeated,
    count(*) FILTER (({VALID_RATING_PREDICATE}) IS NOT TRUE) AS n_unusable,
    count(*) FILTER (isfinite(rating) AND rating NOT BETWEEN 0.5 AND 5) AS n_off_scale,
    count(*) FILTER (make_timestamp(epoch_us(rated_at))::DATE < load_date) AS n_late,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (load_date = first_load) AS n_new_users
FROM dated GROUP BY load_date"""

AUDIT_SAVED_MATRIX_SQL = f"""
WITH {matrix_rows},
counted AS (SELECT item_a, item_b, count(*) AS n_lines FROM matrix_rows GROUP BY ALL),
checked AS (
    SELECT m.item_a, m.item_b,
        unnest([
            if(n_lines > 1, 'repeated', NULL),
            if(m.cnt <= 0, 'not_positive', NULL),
            if(mirror.cnt IS NULL, 'no_mirror', NULL),
            if(mirror.cnt != m.cnt, 'mirror_differs', NULL),
            if(a.cnt IS NULL, 'no_diagonal', NULL),
            if(m.cnt::HUGEINT * m.cnt > a.cnt::HUGEINT * b.cnt, 'too_large', NULL)]) AS problem,
        m.cnt
    FROM saved_matrix m JOIN counted USING (item_a, item_b)
    LEFT JOIN saved_matrix mirror ON mirror.item_a = m.item_b AND mirror.item_b = m.item_a
    LEFT JOIN saved_matrix a ON a.item_a = m.item_a AND a.item_b = m.item_a
    LEFT JOIN saved_matrix b ON b.item_a = m.item_b AND b.item_b = m.item_b)
SELECT * FROM checked WHERE problem IS NOT NULL"""

MATRIX_INFLATING_USERS_SQL = f"""
WITH {used},
users AS (
    SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
        n_rows * n_rows - n_items * n_items AS excess,
        n_rows * n_rows / sum(n_rows * n_rows) OVER () AS matrix_share
    FROM used GROUP BY user_id)
SELECT row_number() OVER (ORDER BY excess DESC, user_id)::INT AS rank, *
FROM users WHERE excess > 0 QUALIFY rank <= 100"""

RUN_SIZE_BY_ITEM_SQL = f"""
WITH {used}, {matrix},
raters AS (SELECT item_id, count(DISTINCT user_id) AS n_users FROM used GROUP BY ALL)
SELECT item_id, n_users, count(*) AS n_cells, sum(cnt)::BIGINT AS n_pairs,
    n_users * n_cells AS n_products, n_products / sum(n_products) OVER () AS product_share
FROM raters JOIN matrix ON item_b = item_id GROUP BY item_id, n_users"""

ITEM_RATING_SUMMARY_SQL = f"""
WITH {used}, {latest},
visits AS (
    SELECT user_id, item_id, count(*) AS n, count(DISTINCT seq) AS n_seq FROM used GROUP BY ALL)
SELECT item_id, sum(n)::BIGINT AS n_rows, count(*) AS n_users,
    count(*) FILTER (n_seq > 1) AS n_repeat_users,
    avg(rating) AS mean_rating, median(rating) AS median_rating
FROM latest JOIN visits USING (user_id, item_id) GROUP BY item_id"""

BACKTEST_PICKS_SQL = f"""
WITH {held_out}, {recommendation_ctes},
judged AS (FROM picks SEMI JOIN later USING (user_id)),
raters AS (SELECT item_id, count(*) AS n FROM latest GROUP BY ALL),
popular AS (
    SELECT user_id, first(item_id ORDER BY n DESC, item_id) AS item_id
    FROM (FROM judged, raters) ANTI JOIN latest USING (user_id, item_id) GROUP BY user_id),
made AS (
    SELECT 'try' AS strategy, user_id, try_item AS item_id FROM judged
    UNION ALL SELECT 'buy_again', user_id, buy_again_item FROM judged
    UNION ALL SELECT 'popular', user_id, item_id FROM judged LEFT JOIN popular USING (user_id))
SELECT strategy, count(user_id) AS n_users, count(item_id) AS n_picks, count(hit) AS n_hits,
    n_hits / nullif(n_users, 0) AS hit_rate
FROM (VALUES ('try'), ('buy_again'), ('popular')) strategies(strategy)
LEFT JOIN made USING (strategy) LEFT JOIN later USING (user_id, item_id) GROUP BY strategy"""

EVALUATE_TOP_N_SQL = f"""
WITH {held_out}, {latest}, {matrix}, {scores}, {ranked},
cutoffs AS (FROM (VALUES (1), (5), (10)) t(k)),
relevant AS (
    FROM later ANTI JOIN latest USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM latest)),
users AS (
    SELECT k, user_id, count(*) AS n, count(*) FILTER (rank <= k) AS hits,
        sum(if(rank <= k, 1 / log2(rank + 1), 0)) AS gain, max(if(rank <= k, 1 / rank, 0)) AS first
    FROM relevant LEFT JOIN ranked USING (user_id, item_id), cutoffs GROUP BY ALL)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS mean_precision, avg(hits / n) AS mean_recall,
    avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(k, n))])) AS ndcg,
    avg(first) AS mrr
FROM cutoffs LEFT JOIN users USING (k) GROUP BY k"""

TUNE_NEIGHBOUR_COUNT_SQL = f"""
WITH {held_out}, {latest}, {matrix},
sizes AS (FROM (VALUES (5), (10), (20), (50)) t(k)),
kept AS (
    FROM matrix, sizes WHERE item_a != item_b
    QUALIFY row_number() OVER (PARTITION BY k, item_b ORDER BY cnt DESC, item_a) <= k),
scores AS (
    SELECT k, user_id, item_a AS item_id, sum(cnt * rating) AS score
    FROM kept JOIN latest ON item_b = latest.item_id
    WHERE user_id IN (SELECT user_id FROM later) GROUP BY ALL),
made AS (
    FROM scores ANTI JOIN latest USING (user_id, item_id) WHERE score > -1
    QUALIFY row_number() OVER (PARTITION BY k, user_id ORDER BY score DESC, item_id) = 1)
SELECT k, (SELECT count(*) FROM kept WHERE kept.k = sizes.k) AS n_cells,
    count(user_id) AS n_picks, count(hit) AS n_hits
FROM sizes LEFT JOIN made USING (k) LEFT JOIN later USING (user_id, item_id) GROUP BY k"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {computed_scores_ctes}, {ranked},
picked AS (SELECT item_id, count(*) AS n FROM ranked WHERE rank = 1 GROUP BY ALL),
items AS (
    SELECT coalesce(category, 'unknown') AS category, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT item_id FROM used)
    LEFT JOIN item_catalog USING (item_id) LEFT JOIN picked USING (item_id)),
spread AS (
    SELECT category, sum(abs(a.n - b.n)) AS differences
    FROM items a JOIN items b USING (category) GROUP BY ALL)
SELECT category, count(*) AS n_items, count(*) FILTER (n > 0) AS n_picked,
    sum(n)::BIGINT AS n_picks, differences / nullif(2 * n_items * n_picks, 0) AS gini
FROM items JOIN spread USING (category) GROUP BY category, differences"""
