"""Solvers for sparse least squares problems and symmetric linear systems.

A matrix is a DataFrame of its upper-triangle entries ``(i, j, value)``, and a vector is a DataFrame
of ``(i, value)``. Unknowns are identified by arbitrary longs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.pairs import generate_tiled_pairs
from skillpanel.runtime import cached, materialize_with_metrics

# The response is treated as an extra term, so one pass computes both sides of the normal equations.
RESPONSE_TERM = -(2**63) + 1
# Up to this many unknowns, the normal equations (at most 128 MiB) are solved on the driver.
MAX_DIRECT_UNKNOWNS = 4096
# Up to this many unknowns, the iterative solver broadcasts its vectors (well under 100 MB).
MAX_BROADCAST_UNKNOWNS = 1_000_000
# A sum of squares below this is rounding error: the data do not determine that unknown.
_SINGULARITY_TOLERANCE = 1e-6


def compute_gram_matrix(observations_df: DataFrame) -> DataFrame:
    """Compute the weighted Gram matrix of all terms, including the response.

    Each observation has ``terms`` (an array of ``(term, value)`` structs with distinct terms), a
    ``response`` and a ``weight``.
    """
    response_sql = f"array(struct({RESPONSE_TERM}L AS term, response AS value))"
    terms_df = observations_df.selectExpr(
        "weight", f"sort_array(concat({response_sql}, terms)) AS terms"
    )
    return (
        generate_tiled_pairs(terms_df, "terms")
        .groupBy(F.expr("a.term AS i"), F.expr("b.term AS j"))
        .agg(F.expr("sum(weight * a.value * b.value) AS value"))
    )


def solve_least_squares(
    observations_df: DataFrame,
    penalties_df: DataFrame | None = None,
    max_direct_unknowns: int = MAX_DIRECT_UNKNOWNS,
) -> DataFrame:
    """Fit weighted least squares and return the ``coefficient`` of each ``term``.

    ``penalties_df`` assigns a ridge ``penalty`` per term. If the minimum is not unique, one solution
    is returned. Terms with a near-zero sum of squares are omitted, implying a coefficient of 0.
    """
    gram_df = compute_gram_matrix(observations_df)
    if penalties_df is not None:
        ridge_df = penalties_df.selectExpr(
            "term AS i", "term AS j", "double(penalty) AS value"
        )
        gram_df = (
            gram_df.unionByName(ridge_df)
            .groupBy("i", "j")
            .agg(F.expr("sum(value) AS value"))
        )
    gram_df, metrics = materialize_with_metrics(gram_df, unknowns="count_if(i = j) - 1")
    matrix = gram_df.filter(f"i > {RESPONSE_TERM}")
    right_side = gram_df.filter(f"i = {RESPONSE_TERM} AND j > i").selectExpr(
        "j AS i", "value"
    )
    solver = (
        _solve_directly
        if metrics["unknowns"] <= max_direct_unknowns
        else conjugate_gradient
    )
    return solver(matrix, right_side).toDF("term", "coefficient")


def _solve_directly(matrix: DataFrame, right_side: DataFrame) -> DataFrame:
    i, j, value = (column.to_numpy() for column in matrix.toArrow().columns)
    ids, indices = np.unique(np.concatenate([i, j]), return_inverse=True)
    row_indices = indices[: len(i)]
    col_indices = indices[len(i) :]
    dense = np.zeros((len(ids), len(ids)))
    dense[row_indices, col_indices] = dense[col_indices, row_indices] = value
    rhs_ids, rhs_values = (column.to_numpy() for column in right_side.toArrow().columns)
    rhs = np.zeros(len(ids))
    rhs[np.searchsorted(ids, rhs_ids)] = rhs_values

    is_nonzero = dense.diagonal() > _SINGULARITY_TOLERANCE
    scale = dense.diagonal()[is_nonzero] ** -0.5
    scaled = dense[np.ix_(is_nonzero, is_nonzero)] * np.outer(scale, scale)
    solution = scale * (
        np.linalg.pinv(scaled, 1e-11, hermitian=True) @ (scale * rhs[is_nonzero])
    )
    return matrix.sparkSession.createDataFrame(
        pa.table({"i": ids[is_nonzero], "value": solution})
    )


def conjugate_gradient(
    matrix: DataFrame,
    right_side: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve a positive semi-definite system with a distributed conjugate gradient method.

    The system is scaled to a unit diagonal (Jacobi preconditioning). The recurrence of Chronopoulos
    and Gear (1989) computes both inner products in the same pass as the matrix-vector product.
    """
    diagonal_df = matrix.filter(f"i = j AND value > {_SINGULARITY_TOLERANCE}")
    scales_df, scale_metrics = materialize_with_metrics(
        diagonal_df.selectExpr("i", "pow(value, -0.5) AS scale"), n="count(*)"
    )
    entries_df = (
        matrix.join(scales_df, "i")
        .join(scales_df.toDF("j", "other_scale"), "j")
        .selectExpr(
            "value * scale * other_scale AS entry",
            "inline(if(i = j, array((i, j)), array((i, j), (j AS i, i AS j))))",
        )
    )
    # x is the solution, r the residual and p the search direction; ar and ap are A * r and A * p.
    state_df = scales_df.join(right_side, "i", "left").selectExpr(
        "i AS j", "0D AS x", "coalesce(value * scale, 0) AS r", "0D AS p", "0D AS ap"
    )
    state_aggs = [
        F.expr(f"sum(if(i = j, {name}, 0)) AS {name}") for name in ("x", "r", "p", "ap")
    ]
    matvec_agg = F.expr("sum(entry * r) AS ar")
    initial_residual_sq = prev_residual_sq = alpha = None
    # Broadcasting the vectors avoids all shuffles in an iteration. Even without the broadcast, the
    # matrix is not reshuffled.
    can_broadcast = scale_metrics["n"] <= MAX_BROADCAST_UNKNOWNS
    partition_col = "i" if can_broadcast else "j"
    with cached(
        entries_df.repartition(partition_col).sortWithinPartitions(partition_col)
    ) as cached_df:
        for _ in range(max_iterations):
            joined_df = cached_df.join(
                F.broadcast(state_df) if can_broadcast else state_df, "j"
            )
            state_df, inner_products = materialize_with_metrics(
                joined_df.groupBy("i").agg(*state_aggs, matvec_agg),
                rr="sum(r * r)",
                rar="sum(r * ar)",
            )
            residual_sq = inner_products["rr"] or 0.0
            initial_residual_sq = (
                residual_sq if initial_residual_sq is None else initial_residual_sq
            )
            if residual_sq <= tolerance**2 * initial_residual_sq:
                return state_df.join(scales_df, "i").selectExpr(
                    "i", "x * scale AS value"
                )
            beta = residual_sq / prev_residual_sq if prev_residual_sq else 0.0
            alpha = residual_sq / (
                inner_products["rar"] - (beta * residual_sq / alpha if beta else 0.0)
            )
            prev_residual_sq = residual_sq
            state_df = state_df.selectExpr(
                "i AS j",
                f"x + {alpha!r}D * (r + {beta!r}D * p) AS x",
                f"r - {alpha!r}D * (ar + {beta!r}D * ap) AS r",
                f"r + {beta!r}D * p AS p",
                f"ar + {beta!r}D * ap AS ap",
            )
    raise ArithmeticError(f"no convergence within {max_iterations} iterations")
