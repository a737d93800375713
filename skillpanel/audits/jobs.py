"""Batch jobs that run the audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from skillpanel.audits import archives, links, values
from skillpanel.plans.config import PanelConfig
from skillpanel.runtime import resolve_output_folder
from skillpanel.sources.tables import read_postings_and_skills, read_table, store_table


def archive_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalog of all archives, flagging those the main run would read."""
    catalog = archives.catalog_archives(
        read_table(spark, data_dir, "feed_archives"), PanelConfig()
    )
    return store_table(
        catalog, resolve_output_folder(spark, output_dir), "archive_catalog"
    )


def archive_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a per-archive report of corruption, missing columns and malformed records."""
    report = archives.validate_archives(read_table(spark, data_dir, "feed_archives"))
    return store_table(
        report, resolve_output_folder(spark, output_dir), "archive_validation"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value markers and distinct values per input column and year."""
    return values.profile_missing_values(*read_postings_and_skills(spark, data_dir))


def code_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and hierarchy of occupation, industry and county codes."""
    return values.validate_codes(read_table(spark, data_dir, "postings"))


def skill_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skills mapped to multiple clusters and clusters mapped to multiple families."""
    return values.find_hierarchy_conflicts(
        read_table(spark, data_dir, "posting_skills")
    )


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surveyed occupations and workers with a published wage per year."""
    return values.survey_coverage(read_table(spark, data_dir, "wage_survey"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that posting ids are unique per month and skills are unique per posting."""
    return links.audit_duplicate_keys(*read_postings_and_skills(spark, data_dir))


def skill_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posting ids on either side that the same-month skill join leaves unmatched."""
    return links.audit_skill_links(*read_postings_and_skills(spark, data_dir))


def posting_attrition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings dropped by each cleaning rule of the main run, per year."""
    return links.compute_attrition_funnel(*read_postings_and_skills(spark, data_dir))
