"""Read input tables stored as ``<folder>/<name>.parquet`` and write plain Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.sources import files

SCHEMAS = {
    "postings": """
        posting_id bigint, ym int, soc string, soc_name string, employer string,
        sector string, sector_name string,
        naics3 string, naics4 string, naics5 string, naics6 string,
        city string, state_name string, county string,
        fips_state string, fips_county string, fips string, lat double, lon double,
        msa string, msa_name string,
        best_fit_msa string, best_fit_msa_name string, best_fit_msa_type string,
        min_salary double, max_salary double, min_hourly double, max_hourly double""",
    "posting_skills": """
        posting_id bigint, ym int, skill string, skill_cluster string, skill_family string,
        is_specialized int, is_baseline int, is_software int""",
    "feed_archives": "file_path string, modified_at timestamp, file_bytes binary",
    "predicted_wages_1": "posting_id bigint, pred_wage double",
    "predicted_wages_2": "posting_id bigint, pred_wage double",
    "wage_survey": """
        occ_code string, occ_title string, grp string, occ_group string, tot_emp string,
        h_mean string, a_mean string, h_median string, a_median string, survey_year int""",
    "survey_archives": "file_path string, file_bytes binary",
    "skill_taxonomy": "skill string, num_categories int, categories array<string>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw input table."""
    path = files.join(folder, f"{name}.parquet")
    if not files.exists(spark, path):
        raise InputError(f"missing table {path}")
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_postings_and_skills(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read ``postings`` and ``posting_skills``, the inputs to most jobs."""
    return read_tables(spark, folder, "postings", "posting_skills")


def store_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in a folder and read it back."""
    path = files.join(folder, name)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def write_with_periods(rows: DataFrame, path: str, period_col: str) -> list[int]:
    """Overwrite a Parquet path and return the sorted distinct years or months in ``period_col``."""
    observation = Observation()
    observed_df = rows.observe(observation, F.collect_set(period_col).alias("periods"))
    observed_df.write.parquet(path, mode="overwrite")
    return sorted(observation.get["periods"])
