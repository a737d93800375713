"""Aggregations over items that share a row: co-occurrence counts and frequent itemsets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.runtime import (
    num_cpu_bound_partitions,
    materialize,
    materialize_with_metrics,
)

TILE_SIZE = 64


def generate_tiled_pairs(
    df: DataFrame, items_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Generate the item pairs ``a <= b`` of each row, for a downstream aggregation.

    ``items_col`` holds a sorted array. Its outer product with itself is split into square tiles
    that are distributed round-robin, so a task expands at most ``tile_size`` squared pairs of a row
    at once, regardless of array length. The pairs themselves are never shuffled, because the
    downstream partial aggregation runs in the same stage.
    """
    other_cols = [name for name in df.columns if name != items_col]
    starts_sql = f"sequence(1, greatest(size({items_col}), 1), {tile_size})"
    chunks_sql = (
        f"transform({starts_sql}, start -> slice({items_col}, start, {tile_size}))"
    )
    # Outer explodes stop Spark from inferring filters that would evaluate the arrays twice.
    return (
        df.selectExpr(*other_cols, f"{chunks_sql} AS chunks")
        .selectExpr("*", "posexplode_outer(chunks) AS (place, side)")
        .selectExpr(
            *other_cols,
            "side",
            "explode(slice(chunks, place + 1, size(chunks))) AS top",
        )
        .repartition(num_cpu_bound_partitions(df))
        .selectExpr(*other_cols, "top", "explode_outer(side) AS a")
        .selectExpr(*other_cols, "a", "explode_outer(top) AS b")
        .filter("a <= b")
    )


def count_item_pairs(
    baskets_df: DataFrame, min_count: int = 1, spare_largest: bool = False
) -> DataFrame:
    """Return item pairs ``a < b`` found in at least ``min_count`` baskets, with count ``n_both``.

    ``items`` is a sorted array, and the other columns form the basket key. With ``spare_largest``,
    the ``min_count - 1`` largest baskets are not exploded into pairs; they are only probed for pairs
    found in other baskets. The result is still exact, because a pair that occurs only in those
    baskets cannot reach ``min_count``.
    """
    if not spare_largest or min_count == 1:
        pairs_df = generate_tiled_pairs(baskets_df.select("items"), "items").filter(
            "a < b"
        )
        counts_df = pairs_df.groupBy("a", "b").agg(F.count("*").alias("n_both"))
        return counts_df.filter(f"n_both >= {min_count}")
    keys = baskets_df.drop("items").columns
    largest_df = materialize(
        baskets_df.orderBy(F.size("items").desc(), *keys).limit(min_count - 1)
    )
    basket_items_df = largest_df.select(
        F.struct(*keys).alias("basket"), F.explode("items").alias("item")
    )
    inverted_index_df = basket_items_df.groupBy("item").agg(F.collect_list("basket"))
    overlap_sql = "coalesce(array_size(array_intersect(with_a, with_b)), 0)"
    return (
        count_item_pairs(baskets_df.join(largest_df.select(keys), keys, "left_anti"))
        .join(inverted_index_df.toDF("a", "with_a"), "a", "left")
        .join(inverted_index_df.toDF("b", "with_b"), "b", "left")
        .selectExpr("a", "b", f"n_both + {overlap_sql} AS n_both")
        .filter(f"n_both >= {min_count}")
    )


def frequent_sets(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets of two or more ``items`` with a support ``n`` of at least ``min_count``.

    Itemsets grow by one item per pass, using prefix projection (Zaki, 2000). Each row holds a
    frequent ``prefix`` and the ``tail`` of later items in its basket that are still frequent with
    it, so only observed candidates are counted and the rows shrink with each pass. Items are
    integers in sorted arrays; tails are shortest when ids are assigned by ascending frequency.
    """
    itemset_dfs = []
    current_df = baskets_df.selectExpr(
        "CAST(array() AS array<int>) AS prefix", "items AS tail", "1L AS n"
    )
    support_agg = F.expr("sum(n) AS n")
    while True:
        projected_df = (
            materialize(
                current_df.filter("size(tail) > 1")
                .groupBy("prefix", "tail")
                .agg(support_agg)
            )
            .selectExpr("*", "posexplode(tail) AS (place, item)")
            .selectExpr(
                "concat(prefix, array(item)) AS prefix",
                "slice(tail, place + 2, size(tail)) AS tail",
                "n",
            )
        )
        candidates_df = projected_df.withColumn("item", F.explode("tail"))
        counts_df = candidates_df.groupBy("prefix", "item").agg(support_agg)
        frequent_df, metrics = materialize_with_metrics(
            counts_df.filter(f"n >= {min_count}"), n="count(*)"
        )
        itemset_dfs.append(
            frequent_df.selectExpr("concat(prefix, array(item)) AS items", "n")
        )
        # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if metrics["n"] < len(itemset_dfs) + 2:
            return reduce(DataFrame.unionByName, itemset_dfs)
        extensions_df = frequent_df.groupBy("prefix").agg(
            F.expr("collect_list(item) AS extensions")
        )
        current_df = projected_df.join(
            extensions_df.filter("size(extensions) > 1"), "prefix"
        ).selectExpr("prefix", "array_intersect(tail, extensions) AS tail", "n")
