"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size shard slot group group_key node piece route entry kept score count rank position rest "
    "branch digit block token lot turn document offset weight target spans n_tokens fingerprint"
).split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        table(spark, DOCUMENTS_SCHEMA, padded_rows)
        .coalesce(partitions)
        .withColumns(extra_columns)
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta re on in th er ing st"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").translate(ASCII_LOWER) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
