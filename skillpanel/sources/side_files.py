"""Plain-text side inputs: predicted wages, the wage survey cache and the skill taxonomy."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.functions.text import known_number, non_empty
from skillpanel.sources import files
from skillpanel.sources.delimited import read_named_columns, write_tsv
from skillpanel.sources.tables import store_table

SURVEY_CACHE = "soc_emp"
SURVEY_CACHE_TYPES = {
    "survey_year": "int",
    "occ_code": "string",
    "occ_title": "string",
    "tot_emp": "bigint",
    "h_mean": "double",
    "a_mean": "double",
    "year_tot_emp": "bigint",
    "emp_share": "double",
}


def read_predicted_wages(
    spark: SparkSession,
    path: str,
    id_header: str = "JobId",
    wage_header: str = "PredWage",
) -> DataFrame:
    """Read a Latin-1 file of wage estimates. Sentinel values become null; no rows are dropped."""
    raw_df = read_named_columns(
        spark, path, [id_header, wage_header], "ISO-8859-1", line_breaks_in_fields=False
    )
    return raw_df.select(
        known_number(raw_df[id_header].try_cast("bigint")).alias("posting_id"),
        known_number(raw_df[wage_header].try_cast("double")).alias("pred_wage"),
    )


def load_predicted_wage_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Load wage estimate files into one typed table, with a 1-based file index in ``file_no``."""
    wage_dfs = [
        read_predicted_wages(spark, path).select(F.lit(file_no).alias("file_no"), "*")
        for file_no, path in enumerate(paths, start=1)
    ]
    return store_table(
        reduce(DataFrame.unionByName, wage_dfs), output_dir, "predicted_wages"
    )


def write_survey_cache(survey: DataFrame, folder: str) -> None:
    """Overwrite the cleaned wage survey cache, which later runs read instead of the raw releases."""
    write_tsv(survey.select(*SURVEY_CACHE_TYPES), folder, SURVEY_CACHE)


def read_survey_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned wage survey, resolving columns by header name."""
    raw_df = read_named_columns(
        spark, files.join(folder, SURVEY_CACHE), SURVEY_CACHE_TYPES
    )
    return raw_df.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in SURVEY_CACHE_TYPES.items()
        ]
    )


def read_taxonomy(
    spark: SparkSession,
    path: str,
    skill_header: str = "Skill",
    count_header: str = "NumCategories",
    labels_header: str = "Categories",
) -> DataFrame:
    """Read a skill taxonomy by header name. Only empty fields are null; no rows are dropped.

    If present, the ``|``-delimited labels are split into the ``categories`` array. Any other
    columns are kept as strings.
    """
    column_mapping = {
        skill_header: "skill",
        count_header: "num_categories",
        labels_header: "categories",
    }
    raw_df = read_named_columns(spark, path, [skill_header, count_header])
    typed_columns = {
        "skill": non_empty(F.col("skill")),
        "num_categories": F.col("num_categories").try_cast("double").try_cast("int"),
    }
    if labels_header in raw_df.columns:
        typed_columns["categories"] = F.expr(
            "array_remove(split(nvl(categories, ''), '[|]'), '')"
        )
    return raw_df.withColumnsRenamed(column_mapping).withColumns(typed_columns)
