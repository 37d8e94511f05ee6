"""DuckDB reference queries for the graph jobs that have exact results."""

from pairpick.operators.sql import latest, used
from pairpick.plans.sql import shared_raters

COMMUNITY_PASSES = 10


def _build_label_propagation_cte(number: int) -> str:
    return f"""labels_{number + 1} AS MATERIALIZED (
    SELECT item_b AS item_id, label FROM votes JOIN labels_{number} ON item_id = item_a
    GROUP BY item_b, label
    QUALIFY row_number() OVER (PARTITION BY item_b ORDER BY sum(weight) DESC, label) = 1)"""


ITEM_COMMUNITIES_SQL = f"""
WITH {used}, {latest}, {shared_raters},
votes AS MATERIALIZED (
    SELECT item_a, item_b, n_both AS weight FROM shared WHERE item_a != item_b
    UNION ALL
    SELECT item_a, item_a, max(if(item_a = item_b, 0, n_both)) FROM shared GROUP BY item_a),
labels_0 AS (SELECT item_id, item_id AS label FROM raters),
{", ".join(map(_build_label_propagation_cte, range(COMMUNITY_PASSES)))}
SELECT item_id, label AS community, count(*) OVER (PARTITION BY label) AS n_items
FROM labels_{COMMUNITY_PASSES}"""

ITEM_COMPONENTS_SQL = f"""
WITH RECURSIVE {used}, {latest}, {shared_raters},
reached AS (
    SELECT item_a AS item_id, item_a AS origin FROM shared
    GROUP BY item_a HAVING item_a = min(item_b)
    UNION
    SELECT item_b, origin FROM reached JOIN shared ON item_a = item_id)
SELECT item_id, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS n_items
FROM reached GROUP BY item_id"""

FREQUENT_ITEM_SETS_SQL = f"""
WITH RECURSIVE {used}, {latest},
support AS (SELECT greatest(10, count(DISTINCT user_id) / 1000) FROM latest),
held AS (
    SELECT user_id, [item_id] AS item_set FROM latest
    UNION ALL
    SELECT user_id, list_append(item_set, item_id)
    FROM held JOIN latest USING (user_id) WHERE item_id > item_set[-1]
    QUALIFY count(*) OVER (PARTITION BY item_set, item_id) >= (FROM support)),
sets AS (SELECT item_set, count(*) AS n_users FROM held GROUP BY ALL),
rules AS (SELECT *, unnest(item_set) AS conclusion FROM sets WHERE len(item_set) > 1)
SELECT rules.item_set, rules.n_users, rules.n_users / min(premise.n_users) AS confidence
FROM rules JOIN sets premise
    ON premise.item_set = [item FOR item IN rules.item_set IF item != conclusion]
GROUP BY rules.item_set, rules.n_users"""
