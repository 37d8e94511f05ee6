"""DuckDB reference parsers for the text formats, written as CTEs over the raw line tables."""

FIELDS = r"regexp_split_to_array(line, '[,\t]')"


def whole(expr: str) -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS BIGINT), NULL)"


def parse_finite_sql(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def _cell_lines_subquery(table: str) -> str:
    return f"""(
        SELECT line_no, {FIELDS} AS f, string_split(f[1], ':') AS ids FROM {table}
        WHERE len(f) = 2 AND len(ids) = 2 AND ids[1] != '' AND ids[2] != '')"""


def _score_rows_cte(cte_name: str, table: str) -> str:
    return f"""{cte_name} AS (
    SELECT line_no, {whole("ids[1]")} AS user_id, ids[2] AS item_id, {parse_finite_sql("f[2]")} AS score
    FROM {_cell_lines_subquery(table)} WHERE user_id IS NOT NULL AND score IS NOT NULL)"""


rating_rows = f"""rating_fields AS (
    SELECT *, line_no AS seq, {FIELDS} AS f,
        {whole("f[1]")} AS user_id, f[2] AS item_id, {parse_finite_sql("f[3]")} AS rating
    FROM rating_lines),
rating_rows AS (
    FROM rating_fields WHERE user_id IS NOT NULL AND item_id != '' AND rating IS NOT NULL)"""

matrix_rows = f"""matrix_rows AS (
    SELECT line_no, ids[1] AS item_a, ids[2] AS item_b, {whole("f[2]")} AS cnt
    FROM {_cell_lines_subquery("matrix_lines")} WHERE cnt IS NOT NULL),
saved_matrix AS (
    SELECT item_a, item_b, arg_max(cnt, line_no) AS cnt FROM matrix_rows GROUP BY ALL)"""

score_rows = _score_rows_cte("score_rows", "score_lines")

product_rows = _score_rows_cte("product_rows", "product_lines")
