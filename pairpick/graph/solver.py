"""Solvers for sparse, symmetric positive definite linear systems with one row per unknown."""

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.graph.links import SendMessages, assign_node_numbers, sender, remap_ids
from pairpick.sources.scratch import IterationState, materialize

MAX_STEPS = 500


class NotConvergedError(RuntimeError):
    """Raised when an iterative job does not converge to its tolerance."""


def solve_linear_system(
    nodes: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Add the solution ``x`` to ``nodes`` such that ``max(abs(A x - rhs)) <= tolerance``.

    ``nodes`` holds ``node, diagonal, rhs``. ``links`` holds the off-diagonal entries of ``A`` as
    ``source, target, weight`` in both directions.
    """
    nodes = assign_node_numbers(nodes, links).withColumnRenamed("number", "source")
    links = remap_ids(links, nodes.select("node", "source"), "source", "target")
    with sender(links, homes=True) as send:
        solution = _conjugate_gradients(nodes, send, tolerance)
    return nodes.join(solution, "source").drop("source")


def _conjugate_gradients(
    nodes: DataFrame, send: SendMessages, tolerance: float
) -> DataFrame:
    """Run the conjugate gradient method with a Jacobi (diagonal) preconditioner.

    The state holds the solution ``x``, the residual ``r``, the search direction ``p`` and
    ``q = A p``. Their inner products are aggregated together and that of the next residual is
    derived from them, so each iteration scans the edges once and collects only five scalars.
    """

    def with_matvec_product(vectors: DataFrame) -> DataFrame:
        messages = send(vectors.select("source", "p")).groupBy(
            *alias_expressions(source="target")
        )
        return vectors.join(
            messages.agg(*alias_expressions(received="sum(weight * p)")).hint("merge"),
            "source",
            "left",
        ).selectExpr(*vectors.columns, "diagonal * p + nvl(received, 0) AS q")

    initial_vectors = nodes.selectExpr(
        "source", "diagonal", "0d AS x", "rhs AS r", "rhs / diagonal AS p"
    )
    state = IterationState(
        with_matvec_product(initial_vectors),
        worst="nvl(max(abs(r)), 0)",
        rr="sum(r * r / diagonal)",
        rq="sum(r * q / diagonal)",
        qq="sum(q * q / diagonal)",
        pq="sum(p * q)",
    )
    for _ in range(MAX_STEPS):
        sums = state.measures
        if sums["worst"] <= tolerance:
            return state.rows.select("source", "x")
        alpha, beta = _compute_cg_coefficients(sums)
        updated_vectors = state.rows.selectExpr(
            "source",
            "diagonal",
            f"x + {alpha!r}d * p AS x",
            f"r - {alpha!r}d * q AS r",
            f"(r - {alpha!r}d * q) / diagonal + {beta!r}d * p AS p",
        )
        state.advance(with_matvec_product(updated_vectors))
    raise NotConvergedError(
        f"residual is {state.measures['worst']} after {MAX_STEPS} steps"
    )


def _compute_cg_coefficients(sums: dict[str, float]) -> tuple[float, float]:
    """Return the step size ``alpha`` and the search direction update coefficient ``beta``."""
    alpha = sums["rr"] / sums["pq"]
    return alpha, max(
        1 - alpha * (2 * sums["rq"] - alpha * sums["qq"]) / sums["rr"], 0.0
    )


def solve_bipartite(
    small_side: DataFrame, large_side: DataFrame, links: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Solve a bipartite system with unit-weight edges from ``small_side`` to ``large_side``.

    Both sides are materialized ``source, diagonal, rhs`` tables. The iterations match
    :func:`solve_linear_system`, but only the small side keeps state. On the large side, a vector is
    ``(scale * rhs + the sum of its neighbours' sent) / diagonal``. The small side therefore stores
    three components per vector: its outgoing message (``sent``), its value (``own``) and the sum of
    its incoming messages (``got``). Here ``r`` and ``q`` are divided by the diagonal.
    """

    def aggregate_messages(
        nodes: DataFrame, send: SendMessages, senders: DataFrame, value_expr: str
    ) -> DataFrame:
        messages = send(senders.selectExpr("source", f"{value_expr} AS value"))
        totals = messages.groupBy(*alias_expressions(source="target")).agg(
            *alias_expressions(total="sum(value)")
        )
        return nodes.join(totals.hint("merge"), "source")

    def with_matvec_product(vectors: DataFrame) -> DataFrame:
        large_totals = aggregate_messages(large_side, send_to_large, vectors, "p_own")
        return aggregate_messages(
            vectors, send_to_small, large_totals, "total / diagonal"
        )

    def reconstruct_large_side(vector: str) -> DataFrame:
        large_totals = aggregate_messages(
            large_side, send_to_large, state.rows, f"{vector}_sent"
        )
        return large_totals.selectExpr(
            *large_side.columns, f"({scale[vector]!r}d * rhs + total) / diagonal AS x"
        )

    q_exprs = {
        "sent": "p_sent + p_own",
        "own": "p_own + p_got / diagonal",
        "got": "p_got + total",
    }
    initial_exprs = {"sent": "0d", "own": "rhs / diagonal", "got": "total"}
    scale = {"x": 0.0, "r": 1.0, "p": 1.0, "q": 1.0}
    inner_product_keys = ("rr", "rq", "qq", "pq")
    rhs_norm_sq = large_side.selectExpr("nvl(sum(rhs * rhs / diagonal), 0)").first()[0]
    with sender(links) as send_to_large, sender(
        links.toDF("target", "source")
    ) as send_to_small:
        initial_vectors = aggregate_messages(
            small_side, send_to_small, large_side, "rhs / diagonal"
        ).selectExpr(
            *("source", "diagonal", "total AS pull", "0d AS x_sent", "0d AS x_own"),
            *(
                f"{expr} AS {vector}_{part}"
                for vector in "rp"
                for part, expr in initial_exprs.items()
            ),
        )
        state = IterationState(with_matvec_product(initial_vectors))
        for _ in range(MAX_STEPS):
            vectors = state.rows.selectExpr(
                "*", *(f"{q_exprs[part]} AS q_{part}" for part in q_exprs)
            )
            terms = (
                f"{scale[a]!r}d * pull * {b}_sent + {a}_sent * {b}_got"
                f" + diagonal * {a}_own * {b}_own"
                for a, b in inner_product_keys
            )
            max_residual, *sums = vectors.selectExpr(
                "nvl(max(abs(diagonal * r_own)), 0)",
                *(f"sum({term})" for term in terms),
            ).first()
            if max_residual <= tolerance:
                max_residual = (
                    reconstruct_large_side("r")
                    .selectExpr("nvl(max(abs(diagonal * x)), 0)")
                    .first()[0]
                )
            if max_residual <= tolerance:
                small_solution = small_side.join(
                    state.rows.selectExpr("source", "x_own AS x"), "source"
                )
                return materialize(small_solution), materialize(
                    reconstruct_large_side("x")
                )
            alpha, beta = _compute_cg_coefficients(
                {
                    a + b: total + scale[a] * scale[b] * rhs_norm_sq
                    for (a, b), total in zip(inner_product_keys, sums)
                }
            )
            r_exprs = {part: f"r_{part} - {alpha!r}d * q_{part}" for part in q_exprs}
            updated_vectors = vectors.selectExpr(
                *("source", "diagonal", "pull"),
                *(
                    f"x_{part} + {alpha!r}d * p_{part} AS x_{part}"
                    for part in ("sent", "own")
                ),
                *(f"{r_exprs[part]} AS r_{part}" for part in q_exprs),
                *(
                    f"{r_exprs[part]} + {beta!r}d * p_{part} AS p_{part}"
                    for part in q_exprs
                ),
            )
            scale["x"] += alpha * scale["p"]
            scale["r"] -= alpha * scale["q"]
            scale["p"] = scale["q"] = scale["r"] + beta * scale["p"]
            state.advance(with_matvec_product(updated_vectors))
    raise NotConvergedError(f"residual is {max_residual} after {MAX_STEPS} steps")
