"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Texts are initially grouped by length. Each pass splits every group by the next chunk of bytes, the
radix digit. A text is finished once it is unique or has no bytes left. Texts that finish in the
same group are byte-identical, so hash collisions cannot affect the result. The digit width grows
with each pass, because texts with a common prefix are likely to keep matching: most finish after
the first pass, and a megabyte takes five.

Groups are only counted, using partial aggregation, and hot keys are split for the subsequent lookup
join, so no group is collected into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize, materialize_and_cleanup

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 16
# A digit is a grouping key, so it must stay small relative to task memory.
MAX_DIGIT_BYTES = 1 << 22
# Maximum size, in 64-bit words, of the broadcast Bloom filter of shared digits.
FILTER_WORDS = 1 << 20


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, and convert null to an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")


def _prune_unique_suffixes(keyed: DataFrame, shared_digits: DataFrame) -> DataFrame:
    """Set ``rest`` to null for texts that a Bloom filter of ``shared_digits`` proves unique.

    This avoids shuffling their suffixes. A false positive only sends an unneeded suffix through
    the exact lookup join.
    """
    word_index = f"pmod(xxhash64(branch, digit), {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, hash({seed}, branch, digit) & 63)" for seed in range(3)
    )
    bloom_filter = materialize(
        shared_digits.groupBy(*alias_expressions(_word=word_index)).agg(
            *alias_expressions(_bits=f"bit_or({bitmask})")
        )
    )
    return (
        keyed.withColumn("_word", F.expr(word_index))
        .join(F.broadcast(bloom_filter), "_word", "left")
        .withColumn("rest", F.expr(f"if((({bitmask}) & ~_bits) = 0, rest, NULL)"))
        .select(keyed.columns)
    )


def _split_groups(rows: DataFrame, width: int, extra_columns: list[str]) -> DataFrame:
    """Split the groups of ``doc_id, branch, rest`` rows by the next ``width`` bytes.

    In the result, ``rest`` is null for the rows whose group is final.
    """
    keyed = rows.selectExpr(
        "doc_id",
        "branch",
        f"substring(rest, 1, {width}) AS digit",
        f"substring(rest, {width + 1}) AS rest",
        *extra_columns,
    )
    shared_digits = materialize(
        keyed.groupBy("branch", "digit")
        .agg(*alias_expressions(keep_id="min(doc_id)", group_size="count(*)"))
        .filter("group_size > 1")
        .withColumn("twig", F.monotonically_increasing_id())
    )
    keyed = _prune_unique_suffixes(keyed, shared_digits)
    join_keys = ["branch", "digit"]
    return lookup_join(
        keyed, shared_digits, join_keys, ["doc_id"], "left", counted_in="group_size"
    ).selectExpr(
        "doc_id",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1) AS group_size",
        "twig AS branch",
        "if(twig IS NOT NULL AND length(rest) > 0, rest, NULL) AS rest",
        *extra_columns,
    )


def exact_duplicates(
    docs: DataFrame, first_digit_bytes: int = FIRST_DIGIT_BYTES, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and ``extra_columns`` for every row.

    Texts are compared in full after :func:`normalise_whitespace`, so null equals empty. The
    smallest id in each duplicate group is kept. Repeated rows each count towards ``group_size`` and
    get the same result. A row with a null id also counts, but is never kept. Empty input returns
    no rows.
    """

    def radix_partition() -> DataFrame:
        rows = docs.select(
            "doc_id",
            normalise_whitespace("text").cast("binary").alias("rest"),
            *(column.alias(name) for name, column in extra_columns.items()),
        ).withColumn("branch", F.length("rest"))
        width, results = first_digit_bytes, []
        while True:
            split_df = materialize(_split_groups(rows, width, list(extra_columns)))
            results.append(split_df.filter("rest IS NULL").drop("branch", "rest"))
            rows = split_df.filter("rest IS NOT NULL")
            if rows.isEmpty():
                return reduce(DataFrame.union, results)
            width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)

    return materialize_and_cleanup(docs.sparkSession, radix_partition).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "nvl(doc_id = keep_id, false) AS kept",
        *extra_columns,
    )
