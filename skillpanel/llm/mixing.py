"""Resample sources to target mixture weights, with a cap on the epochs per source."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.errors import InputError, require_columns
from skillpanel.llm.frames import wrap_rows, unwrap_rows, uniform
from skillpanel.llm.words import word_count
from skillpanel.operators.ordering import with_row_numbers
from skillpanel.runtime import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 2**24
# Salts per source, used to reduce join skew when the plan is too large to broadcast.
_NUM_SALTS = 64


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    weight_idx = ((F.col("row_no") - 1) % len(cycle)).cast("int")
    return sources.select("source", weights[weight_idx].alias("weight"))


def allocate_by_water_filling(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column that allocates the budget by ``weight`` and ``source_size``.

    Each source gets its weight times a common level, capped at ``max_epochs`` times its size. The
    level is raised until the uncapped sources absorb the excess. Each iteration runs one
    aggregation. If all weighted sources are capped, the remaining budget is left unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max(level, (budget - capped_total) / uncapped_weight)
        prev_n_capped = n_capped


def _with_cutoffs(targets: DataFrame, sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``cutoff``, the ``draw`` threshold at which a source's sample size is closest to ``rest``.

    Per-bucket totals locate the bucket of draws that contains the cutoff, and only that bucket is
    sorted. This limits both windows to about ``n_buckets`` rows per source.
    """

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - F.col("size")

    bucketed = sizes.withColumn("bucket", F.floor(F.col("draw") * n_buckets))
    cutoff_buckets = materialize(
        bucketed.groupBy("origin", "bucket")
        .agg(F.sum("size").alias("size"))
        .join(targets, "origin")
        .withColumn("room", F.col("rest") - preceding_size("bucket"))
        .filter("0 < room AND room <= size")
        .select("origin", "bucket", "room")
    )
    cutoffs = (
        bucketed.join(cutoff_buckets, ["origin", "bucket"])
        .groupBy("origin", "draw")
        .agg(F.sum("size").alias("size"), F.max("room").alias("room"))
        .withColumn(
            "too_far", preceding_size("draw") + F.col("size") / 2 >= F.col("room")
        )
        .groupBy("origin")
        .agg(
            F.expr(
                f"nvl(min(if(too_far, draw, NULL)), max(draw) + {2.0**-53}D) AS cutoff"
            )
        )
    )
    return targets.join(cutoffs, "origin", "left").fillna(0.0, ["cutoff"])


def _join_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan, metrics = materialize_with_metrics(
        plan, n="sum(64 + nvl(octet_length(origin.source), 0))"
    )
    if (metrics["n"] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(plan), "origin")
    salted = plan.withColumn(
        "salt", F.expr(f"explode(sequence(0L, {_NUM_SALTS - 1}L))")
    )
    return rows.withColumn("salt", F.floor(F.col("draw") * _NUM_SALTS)).join(
        salted, ["origin", "salt"]
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    The budget is ``budget_share`` times the total corpus size, split across sources by
    :func:`allocate_by_water_filling`. A source whose target is 2.3 times its size contributes every
    document twice, plus a seeded sample that meets the target to within half a document. Documents
    are never split.

    ``weights`` has ``source`` and ``weight`` columns. Weights for the same source are summed, and a
    source with a null, negative or missing weight gets no copies. ``size`` defaults to the word
    count of ``text``; a null size counts as 0, and a source of size 0 gets no copies. A null source
    is treated as a regular source. Duplicate rows are all counted. Rows with the same ``doc_id``,
    including null, are sampled together. Empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "source"], "documents")
    if budget_share < 0 or max_epochs <= 0:
        raise InputError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    rows = wrap_rows(
        docs,
        origin=_source_join_key(),
        size=F.greatest(
            word_count("text") if size is None else size.cast("long"), F.lit(0)
        ),
        draw=uniform(F.lit(seed), "doc_id"),
    )
    sizes, corpus_stats = materialize_with_metrics(
        rows.drop("row"), n="count(*)", size="nvl(sum(size), 0)"
    )
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )
    targets = (
        allocate_by_water_filling(
            sources, budget_share * corpus_stats["size"], max_epochs
        )
        .withColumn("epochs", F.expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )
    planned = _join_plan(
        rows, _with_cutoffs(targets, sizes, math.isqrt(corpus_stats["n"]) + 1)
    )
    copies = F.expr("int(epochs) + int(draw < cutoff)")
    return unwrap_rows(
        planned.withColumn("copies", copies), "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_kwargs) -> DataFrame:
    """Return one row per copy planned by :func:`plan_mixture`, with a zero-based ``epoch``."""
    size = plan_kwargs.pop("size", None)
    rows = wrap_rows(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count("text") if size is None else size,
    )
    sampled = plan_mixture(rows, weights, F.col("size"), **plan_kwargs).filter(
        "copies > 0"
    )
    return unwrap_rows(
        sampled.withColumn("epoch", F.expr("explode(sequence(0, copies - 1))")), "epoch"
    )
