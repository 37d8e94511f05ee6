"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of randomly ordered documents. A document's virtual finish time is its
source's cumulative token count divided by that source's share of the mix. Sorting all documents by
finish time interleaves the sources, so the target proportions hold throughout the mix as well as
overall. Running totals are computed over range partitions, so no source has to fit in one task,
and the sources table is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.ordering import with_running_total
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize

# Null-safe join key that treats null as a separate source.
SOURCE_KEY = "nvl('+' || string(source), '') AS source_key"


@dataclass(frozen=True)
class Mix:
    """``documents`` has ``entry, doc_id, size, source_size, target`` for every input row, where
    ``entry`` is a unique row ID. ``stream`` has ``entry, doc_id, size, epoch, offset`` for every
    occurrence of a document in the mix, where ``offset`` is the number of preceding tokens.
    """

    documents: DataFrame
    stream: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target`` and tokens sampled (``taken``) per row."""
        usage_df = self.stream.groupBy("entry").agg(
            *alias_expressions(taken="sum(size)")
        )
        return self.documents.join(usage_df, "entry", "left").selectExpr(
            "doc_id", "size", "source_size", "target", "zeroifnull(taken) AS taken"
        )


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing any source's shortfall to the others.

    Sources are exhausted in order of size-to-weight ratio. Each candidate number of exhausted
    sources gives a lower bound on tokens per unit weight for the rest; the largest bound is exact.
    """
    active = sources.filter("weight > 0")
    order = [F.expr("source_size / weight"), F.col("source_key")]
    active = with_running_total(active, [], order, "source_size", "size_so_far")
    active = with_running_total(
        active, [], [key.desc() for key in order], "weight", "weight_left"
    )
    remaining_budget = budget - max_epochs * (
        F.col("size_so_far") - F.col("source_size")
    )
    tokens_per_weight = (
        active.agg(F.max(remaining_budget / F.col("weight_left"))).first()[0] or 0.0
    )
    target = F.least(
        F.col("weight") * tokens_per_weight, F.col("source_size") * float(max_epochs)
    )
    return sources.select("source_key", "source_size", target.alias("target"))


def _build_document_stream(
    documents: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    queued = documents.filter("size > 0 AND target > 0").selectExpr(
        "*",
        f"explode(sequence(1, int(least(ceil(target / source_size), {max_epochs})))) AS epoch",
    )
    random_order = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id"),
        "doc_id",
        "size",
    ]
    scheduled = materialize(
        with_running_total(
            queued, ["source_key"], random_order, "size", "sent", window_rows=0
        )
        .filter("sent - size < target")
        .selectExpr(
            "entry", "doc_id", "size", "epoch", "source_key", "sent / target AS finish"
        )
    )
    return (
        with_running_total(
            scheduled, [], ["finish", "source_key"], "size", "total", window_rows=0
        )
        .filter(F.col("total") <= budget)
        .selectExpr("entry", "doc_id", "size", "epoch", "total - size AS offset")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Mix ``doc_id, source`` rows by ``source, weight``, up to ``budget_share`` times their tokens.

    Documents are used at most ``max_epochs`` times and never truncated. Each source's token count
    differs from its target by less than one of its documents. The result is deterministic for a
    given input and seed.

    Null is treated as a separate source. Sources without a positive weight and documents whose
    ``size`` is null or 0 contribute no tokens. Multiple weights for a source are summed. Duplicate
    rows and rows with a null ID are processed normally. Ties in finish time are broken by source
    name, ascending. Empty input returns an empty mix.
    """
    token_count = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    row_id = F.monotonically_increasing_id().alias("entry")
    doc_sizes = materialize(
        docs.select(row_id, "doc_id", F.expr(SOURCE_KEY), token_count)
    )
    sources = materialize(
        doc_sizes.selectExpr("source_key", "size", "0D AS weight")
        .union(weights.selectExpr(SOURCE_KEY, "0", "double(weight)"))
        .groupBy("source_key")
        .agg(
            *alias_expressions(
                source_size="sum(size)", weight="greatest(sum(weight), 0)"
            )
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    source_budgets = _allocate_source_budgets(sources, budget, max_epochs)
    documents = materialize(
        lookup_join(doc_sizes, source_budgets, ["source_key"], ["entry"])
    )
    return Mix(
        documents.drop("source_key"),
        _build_document_stream(documents, budget, max_epochs, seed),
    )
