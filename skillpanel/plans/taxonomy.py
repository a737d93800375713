"""Load a skill taxonomy from its text file and apply it to the postings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.analysis.demand import category_demand
from skillpanel.errors import require_columns
from skillpanel.operators.skills import join_taxonomy, filter_tagged
from skillpanel.runtime import run_concurrently
from skillpanel.sources.side_files import read_taxonomy
from skillpanel.sources.tables import store_table

TAXONOMY_COLUMNS = ["skill", "num_categories", "categories"]


def apply_taxonomy_file(
    path: str, postings: DataFrame, skills: DataFrame, output_dir: str
) -> DataFrame:
    """Write the typed taxonomy, the tagged skill rows and the demand by category.

    Returns each taxonomy record with ``n_tagged_rows``, the number of skill rows that it tags.
    """
    spark = skills.sparkSession
    raw_taxonomy = read_taxonomy(spark, path)
    require_columns(raw_taxonomy, TAXONOMY_COLUMNS, path)
    taxonomy = store_table(
        raw_taxonomy.select(TAXONOMY_COLUMNS), output_dir, "skill_taxonomy.parquet"
    )
    outputs = {
        "tagged_skill_rows": filter_tagged(join_taxonomy(skills, taxonomy)).drop(
            "categories"
        ),
        "taxonomy_category_demand": category_demand(postings, skills, taxonomy),
    }
    writes = [
        partial(store_table, df, output_dir, f"{name}.parquet")
        for name, df in outputs.items()
    ]
    tagged_rows, _ = run_concurrently(spark, writes)

    # Taxonomy records that share a join key each tag the same skill rows once, so divide the
    # tagged row count by the number of records to undo the join fan-out.
    join_key = ["skill", "num_categories"]
    key_counts = (
        tagged_rows.groupBy(join_key)
        .agg(F.count("*").alias("n"))
        .join(taxonomy.groupBy(join_key).count(), join_key)
    )
    return taxonomy.join(key_counts, join_key, "left").selectExpr(
        *TAXONOMY_COLUMNS, "nvl(n DIV count, 0) AS n_tagged_rows"
    )
