"""Streaming aggregations where a late row changes the contribution of its posting's earlier rows.

Any posting can still receive more rows, so these jobs must retain all of them. That is too much
for a state store, so rows are appended to a Parquet history table instead, partitioned by year and
ID bucket. Each micro-batch lists and reads only the affected partitions, then applies its delta
to the stored totals.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillpanel.functions.periods import year_of
from skillpanel.operators.postings import (
    POSTING_KEY,
    filter_civilian,
    select_keyed_postings,
)
from skillpanel.operators.skills import (
    clean_classified_skills,
    clean_skills,
    collapse_duplicates,
)
from skillpanel.runtime import repartition_by_row_count
from skillpanel.sources import files
from skillpanel.sources.versioned import VersionedTable
from skillpanel.streaming.running import StreamJob

# Weights are fixed-point so that retracting an earlier contribution leaves no rounding error.
WEIGHT_TYPE = "decimal(38, 18)"

# IDs are bucketed by range. Suppliers assign IDs sequentially, so a delivery touches few buckets,
# whereas hashing would spread it over all of them. Changing either value breaks existing history.
ID_BUCKETS = 256
IDS_PER_RANGE = 2**18


def _append_and_read_history(
    spark: SparkSession,
    batch_df: DataFrame,
    history_path: str,
    batch_id: int,
    period_col: str,
) -> DataFrame:
    """Append a batch to the history and return all rows for its IDs in the same year or month.

    ``is_new`` flags rows from this batch. A retried batch overwrites its own partitions.
    Files are sorted so that Parquet statistics let the scan skip other months and ID ranges.
    The result has bounded-size partitions keyed by period and ID, so grouping on those needs no
    shuffle.
    """
    bucket = F.expr(f"int(pmod(posting_id DIV {IDS_PER_RANGE}, {ID_BUCKETS}))")
    partition_cols = {
        "t": year_of(F.col("ym")),
        "bucket": bucket,
        "batch": F.lit(batch_id),
    }
    bucketed_df = batch_df.withColumns(partition_cols)
    observation = Observation()
    observed_df = bucketed_df.hint("rebalance", "t", "bucket").observe(
        observation,
        F.expr("collect_set('t=' || t || '/bucket=' || bucket) AS folders"),
        F.collect_set(period_col).alias("periods"),
        F.expr("array(min(posting_id), max(posting_id)) AS ids"),
    )
    writer = observed_df.sortWithinPartitions(
        *partition_cols, *POSTING_KEY
    ).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        history_path, mode="overwrite"
    )

    batch_stats = observation.get
    if not batch_stats["folders"]:
        return spark.createDataFrame([], bucketed_df.schema).withColumn(
            "is_new", F.lit(True)
        )
    history_df = (
        spark.read.schema(bucketed_df.schema)
        .option("basePath", history_path)
        .parquet(
            *[files.join(history_path, folder) for folder in batch_stats["folders"]]
        )
        .filter(F.col(period_col).isin(*batch_stats["periods"]))
        .filter(F.col("posting_id").between(*batch_stats["ids"]))
        .withColumn("is_new", F.col("batch") == batch_id)
    )
    return (
        repartition_by_row_count(
            history_df, history_df.count(), period_col, "posting_id"
        )
        .withColumn(
            "is_touched",
            F.max("is_new").over(Window.partitionBy(period_col, "posting_id")),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def cluster_demand(postings: DataFrame, skills: DataFrame, folder: str) -> StreamJob:
    """Join both streams and maintain exact distinct posting counts by occupation, year and cluster.

    Either side may arrive first. A posting is counted in the batch that completes its first match.
    """
    spark = postings.sparkSession
    name = "cluster_demand"
    keys = ["soc6", "t", "skill_cluster"]
    schema = StructType.fromDDL("soc6 string, t int, skill_cluster string, n bigint")
    table = VersionedTable(spark, folder, name, ["t"]).create(schema)
    history_path = files.join(folder, f"{name}_history")

    def count_first_matches(batch_df: DataFrame, batch_id: int) -> None:
        history_df = _append_and_read_history(
            spark, batch_df.distinct(), history_path, batch_id, "t"
        )
        # A posting's rows from both streams are already co-partitioned, so no join is needed.
        collect_exprs = [
            F.expr(
                f"collect_set(({column}, is_new)) FILTER (WHERE {column} IS NOT NULL) AS {alias}"
            )
            for column, alias in (("soc6", "posted"), ("skill_cluster", "asked"))
        ]
        first_matches = (
            history_df.groupBy("t", *POSTING_KEY)
            .agg(*collect_exprs)
            .selectExpr("t", "posting_id", "asked", "inline(posted) AS (soc6, is_new)")
            .selectExpr("*", "inline(asked) AS (skill_cluster, newly_asked)")
            .groupBy(*keys, "posting_id")
            .agg(F.expr("every(is_new OR newly_asked) AS is_first"))
            .filter("is_first")
        )
        table.add(
            first_matches.groupBy(keys).agg(F.count("*").alias("n")), keys, batch_id
        )

    combined_stream = select_keyed_postings(
        filter_civilian(postings), "soc6"
    ).unionByName(
        clean_classified_skills(skills, "skill_cluster"), allowMissingColumns=True
    )
    writer = combined_stream.writeStream.foreachBatch(count_first_matches)
    return StreamJob(writer, folder, name, table.read)


def skill_weights(skills: DataFrame, folder: str) -> StreamJob:
    """Maintain each skill's yearly row count and weight.

    Each row weighs 1 / its posting's distinct skill count. When a posting gains rows, its previous
    weights are retracted and the recomputed weights are added.
    """
    spark = skills.sparkSession
    name = "skill_weights"
    keys = ["t", "skill"]
    schema = StructType.fromDDL(f"t int, skill string, n bigint, weight {WEIGHT_TYPE}")
    table = VersionedTable(spark, folder, name, ["t"]).create(schema)
    history_path = files.join(folder, f"{name}_history")

    def apply_weight_deltas(batch_df: DataFrame, batch_id: int) -> None:
        history_df = _append_and_read_history(
            spark, collapse_duplicates(batch_df), history_path, batch_id, "ym"
        )
        posting_window = Window.partitionBy(*POSTING_KEY)
        weight_cols = {
            f"weight_{count_col}": (
                F.col(count_col) / F.count(count_col).over(posting_window)
            ).cast("decimal(30, 18)")
            for count_col in ("now", "before")
        }
        deltas = (
            history_df.groupBy(*POSTING_KEY, "skill")
            .agg(
                F.expr("sum(copies) AS now"),
                F.expr("sum(if(is_new, NULL, copies)) AS before"),
            )
            .withColumns(weight_cols | {"t": year_of(F.col("ym"))})
            .groupBy(keys)
            .agg(
                F.expr("sum(now - coalesce(before, 0)) AS n"),
                F.expr("sum(weight_now - coalesce(weight_before, 0)) AS weight"),
            )
        )
        table.add(deltas, keys, batch_id)

    def read_weights() -> DataFrame:
        return table.read().withColumn("weight", F.col("weight").cast("double"))

    writer = clean_skills(skills, ["skill"]).writeStream.foreachBatch(
        apply_weight_deltas
    )
    return StreamJob(writer, folder, name, read_weights)
