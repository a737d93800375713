"""Jobs that build or update a stored table from a folder of input tables.

Each job writes under ``output_dir``, or under a new shared folder if none is given, and returns
the stored data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.analysis.demand import skill_type_mix
from skillpanel.functions.periods import year_of
from skillpanel.operators.moments import (
    finalize_moments,
    merge_moments,
    compute_moments,
)
from skillpanel.operators.ordering import with_row_numbers
from skillpanel.operators.postings import (
    POSTING_KEY,
    select_complete_postings,
    filter_valid_pay,
)
from skillpanel.operators.skills import (
    NAME_COLUMNS,
    clean_skills,
    join_posting_columns,
    compute_skill_breadth,
)
from skillpanel.plans import deliveries
from skillpanel.plans.fact import write_fact
from skillpanel.plans.sampling import write_sample
from skillpanel.plans.wage_releases import refresh_survey
from skillpanel.plans.wage_tables import upsert_moments, upsert_estimates
from skillpanel.runtime import resolve_output_folder
from skillpanel.sources.archives import list_monthly_archives
from skillpanel.sources.delimited import write_tsv
from skillpanel.sources.layouts import SKILL_LAYOUT
from skillpanel.sources.tables import read_postings_and_skills, read_table, store_table
from skillpanel.sources.versioned import VersionedTable


def ingest_posting_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the posting archives once into a typed table partitioned by month."""
    archives = read_table(spark, data_dir, "feed_archives")
    return deliveries.ingest_postings(
        archives, resolve_output_folder(spark, output_dir)
    )


def ingest_skill_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the skill archives once into a cleaned table partitioned by month."""
    archives = read_table(spark, data_dir, "feed_archives")
    skills = deliveries.ingest_skills(
        archives, resolve_output_folder(spark, output_dir)
    )
    return skills.select("feed", *POSTING_KEY, *NAME_COLUMNS)


def skill_types_from_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all archives, including skill type flags, and return the skill type mix."""
    archives = read_table(spark, data_dir, "feed_archives")
    return skill_type_mix(
        *deliveries.ingest_deliveries(
            archives, resolve_output_folder(spark, output_dir)
        )
    )


def redelivered_month_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the earliest skill deliveries through 2016, then merge in all later deliveries."""
    archives = list_monthly_archives(
        read_table(spark, data_dir, "feed_archives"), SKILL_LAYOUT
    )
    store = deliveries.SkillRecordStore(spark, resolve_output_folder(spark, output_dir))
    store.merge(deliveries.get_earliest_deliveries(archives.filter("ym <= 201612")))
    store.merge(archives)
    return store.summary()


def survey_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the cached wage survey, with employment shares, from its zipped releases."""
    releases = read_table(spark, data_dir, "survey_archives")
    return refresh_survey(releases, resolve_output_folder(spark, output_dir))


def fact_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned posting-skill fact table by year, with all dimensions and breadths."""
    return write_fact(
        *read_postings_and_skills(spark, data_dir),
        resolve_output_folder(spark, output_dir)
    )


def skill_counts_ordered_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all employer-by-skill counts as TSV with row numbers, globally sorted across files."""
    postings, skills = read_postings_and_skills(spark, data_dir)
    joined = join_posting_columns(
        postings, clean_skills(skills, ["skill"]), "employer", "t"
    )
    counts = joined.groupBy("employer", "t", "skill").agg(F.sum("copies").alias("n"))
    numbered = with_row_numbers(counts, ["t", "employer", "skill"])
    write_tsv(
        numbered, resolve_output_folder(spark, output_dir), "employer_skill_counts"
    )
    return numbered


def stratified_posting_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a repeatable tenth of each year's and occupation family's postings, with skills."""
    inputs = read_postings_and_skills(spark, data_dir)
    return write_sample(*inputs, resolve_output_folder(spark, output_dir))


def predicted_wage_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one current wage estimate per posting, preferring the reprocessed estimate."""
    table = VersionedTable(
        spark, resolve_output_folder(spark, output_dir), "current_predicted_wages"
    )
    for source_name in ("predicted_wages_1", "predicted_wages_2"):
        upsert_estimates(
            table, read_table(spark, data_dir, source_name), batch=source_name
        )
    return table.read()


def wage_moment_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable moment states of advertised pay per occupation and month."""
    postings = filter_valid_pay(read_table(spark, data_dir, "postings"))
    states = compute_moments(
        select_complete_postings(postings, "soc6", "ym", "wage_a"),
        ["soc6", "ym"],
        "wage_a",
    )
    return store_table(
        states, resolve_output_folder(spark, output_dir), "wage_moment_states"
    )


def wage_moments_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employer's wage moments through 2020, then merge later years incrementally."""
    postings = filter_valid_pay(read_table(spark, data_dir, "postings"))
    table = VersionedTable(
        spark, resolve_output_folder(spark, output_dir), "employer_wage_moments"
    )
    batch_filters = {
        "up to 2020": "ym < 202100",
        "2021": "ym BETWEEN 202100 AND 202199",
        "2022": "ym BETWEEN 202200 AND 202299",
        "from 2023": "ym >= 202300",
    }
    for batch_id, month_filter in batch_filters.items():
        wages = select_complete_postings(
            postings.filter(month_filter), "employer", "wage_a"
        )
        upsert_moments(table, wages, ["employer"], "wage_a", batch_id)
    return table.read()


def breadth_moments_finalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly moments of skills per posting by employer, and return yearly statistics."""
    postings, skills = read_postings_and_skills(spark, data_dir)
    breadths = join_posting_columns(
        postings, compute_skill_breadth(clean_skills(skills, ["skill"])), "employer"
    )
    states = breadths.selectExpr(
        "employer", "ym", "copies AS n", "double(s_n) AS mean", "0D AS m2"
    )
    monthly_states = merge_moments(states, ["employer", "ym"])
    stored_states = store_table(
        monthly_states,
        resolve_output_folder(spark, output_dir),
        "breadth_moment_states",
    )
    yearly_states = merge_moments(
        stored_states.withColumn("t", year_of(F.col("ym"))), ["employer", "t"]
    )
    return finalize_moments(yearly_states)
