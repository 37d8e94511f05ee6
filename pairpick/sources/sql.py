"""DuckDB reference SQL defining the expected output of each ingestion and export job."""

from pairpick.operators.sql import VALID_RATING_PREDICATE, latest, matrix, picks, used
from pairpick.sources.line_sql import (
    FIELDS,
    parse_finite_sql,
    matrix_rows,
    product_rows,
    rating_rows,
    score_rows,
    whole,
)

TEXT_SAFE_ID_PREDICATE = r"regexp_full_match(item_id, '[^,\t:\r\n]+')"

SELECT_PICK_LINES = """
SELECT user_id, concat(user_id, chr(9), 'T:', try_item, ', BA:', buy_again_item) AS line
FROM picks"""

exportable_cte = f"used AS (SELECT * FROM ratings WHERE {VALID_RATING_PREDICATE} AND {TEXT_SAFE_ID_PREDICATE})"

READ_RATINGS_SQL = (
    f"WITH {rating_rows} SELECT user_id, item_id, rating FROM rating_rows"
)

STAGE_RATINGS_SQL = f"""
WITH {rating_rows}
SELECT user_id, item_id,
    row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no) AS nth, rating
FROM rating_rows"""

REJECT_RATING_LINES_SQL = f"""
WITH {rating_rows}
SELECT line_no, file_name,
    CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN len(f) < 3 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN item_id = '' THEN 'empty_item'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN contains(item_id, ':') THEN 'colon_in_item' END AS reason,
    line
FROM rating_fields WHERE reason IS NOT NULL"""

READ_USER_VECTORS_SQL = f"""
WITH split AS (
    SELECT line_no, {FIELDS} AS f, {whole("f[1]")} AS user_id,
        [field FOR field IN f[2:] IF field != ''] AS entries
    FROM history_lines WHERE user_id IS NOT NULL),
flat AS (
    SELECT line_no, user_id, generate_subscripts(entries, 1) AS pos,
        string_split(unnest(entries), ':') AS parts
    FROM split),
typed AS (SELECT *, parts[1] AS item_id, {parse_finite_sql("parts[2]")} AS rating FROM flat)
SELECT user_id, pos::INT AS pos, item_id, rating FROM typed
QUALIFY bool_and(len(parts) = 2 AND item_id != '' AND rating IS NOT NULL)
    OVER (PARTITION BY line_no)"""

READ_COOCCURRENCE_SQL = f"WITH {matrix_rows} SELECT * FROM saved_matrix"

READ_SCORES_SQL = f"""
WITH {score_rows}, {product_rows}
SELECT 'scores' AS origin, user_id, item_id, score FROM score_rows
UNION ALL SELECT 'products', user_id, item_id, score FROM product_rows"""

READ_MIXED_SQL = f"""
WITH lines AS (
    SELECT string_split(line, ',') AS c, {FIELDS} AS f, string_split(f[1], ':') AS ids
    FROM (SELECT line FROM rating_lines
        UNION ALL SELECT line FROM matrix_lines
        UNION ALL SELECT line FROM score_lines)),
tagged AS (
    SELECT 'rating' AS kind, c[1] AS row_id, c[2] AS col_id, {parse_finite_sql("c[3]")} AS value
    FROM lines WHERE len(c) >= 3
    UNION ALL
    SELECT 'matrix', ids[1], ids[2], {parse_finite_sql("f[2]")}
    FROM lines WHERE len(f) = 2 AND len(ids) = 2)
SELECT * FROM tagged WHERE row_id != '' AND col_id != '' AND value IS NOT NULL"""

WRITE_USER_VECTORS_SQL = f"""
WITH {exportable_cte}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY item_id, rating)::INT AS pos,
    item_id, rating
FROM used"""

WRITE_COOCCURRENCE_SQL = f"""
WITH {exportable_cte}, {matrix} SELECT concat(item_a, ':', item_b, chr(9), cnt) AS line FROM matrix"""

WRITE_SCORES_SQL = (
    f"SELECT * FROM candidate_scores WHERE isfinite(score) AND {TEXT_SAFE_ID_PREDICATE}"
)

WRITE_RECOMMENDATIONS_SQL = f"""
WITH {used}, {latest}, scores AS (FROM candidate_scores WHERE {TEXT_SAFE_ID_PREDICATE}), {picks} {SELECT_PICK_LINES}"""
