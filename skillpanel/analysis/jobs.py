"""Job entry points that run each analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from skillpanel.analysis import (
    demand,
    employers,
    network,
    places,
    sketches,
    trends,
    wages,
)
from skillpanel.operators.skills import join_taxonomy, filter_tagged
from skillpanel.runtime import resolve_output_folder
from skillpanel.sources.tables import (
    read_postings_and_skills,
    read_table,
    read_tables,
    store_table,
)


def tagged_skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill rows whose skill has at least one taxonomy category."""
    tables = ("posting_skills", "skill_taxonomy")
    return filter_tagged(join_taxonomy(*read_tables(spark, data_dir, *tables))).drop(
        "categories"
    )


def posting_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each posting's skills in original and lower case, with its breadth metrics."""
    return demand.skill_lists(read_table(spark, data_dir, "posting_skills"))


def per_posting_breadth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize skills per posting by occupation and year, counting each posting once."""
    return demand.breadth_per_posting(*read_postings_and_skills(spark, data_dir))


def top_skills_per_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most demanded skills per occupation and year."""
    return demand.top_skills(*read_postings_and_skills(spark, data_dir))


def skill_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights that identify each occupation's distinctive skills."""
    return demand.skill_tfidf(*read_postings_and_skills(spark, data_dir))


def skill_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of specialized, baseline and software skills by sector and occupation family."""
    return demand.skill_type_mix(*read_postings_and_skills(spark, data_dir))


def regional_skill_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skill clusters that are over-represented in each metro area."""
    return demand.regional_specialization(*read_postings_and_skills(spark, data_dir))


def demand_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up skill family demand at every level of the occupation and industry hierarchies."""
    return demand.hierarchy_rollup(*read_postings_and_skills(spark, data_dir))


def taxonomy_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each occupation's postings that request each broad skill category."""
    tables = ("postings", "posting_skills", "skill_taxonomy")
    return demand.category_demand(*read_tables(spark, data_dir, *tables))


def employment_weighted_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly cluster demand, reweighted to the occupation mix of surveyed employment."""
    tables = ("postings", "posting_skills", "wage_survey")
    return demand.employment_weighted_demand(*read_tables(spark, data_dir, *tables))


def occupation_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each occupation's five nearest neighbours by skill cluster demand."""
    return demand.occupation_neighbours(*read_postings_and_skills(spark, data_dir))


def skill_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year trend in each skill's share of postings."""
    return trends.compute_skill_share_trend(
        read_table(spark, data_dir, "posting_skills")
    )


def occupation_skill_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year change in each occupation's skill mix."""
    return trends.compute_occupation_skill_change(
        *read_postings_and_skills(spark, data_dir)
    )


def skill_demand_shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly change in skill family demand into within- and between-occupation effects."""
    return trends.compute_shift_share(*read_postings_and_skills(spark, data_dir))


def rolling_cluster_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of each cluster's trailing 12-month demand."""
    return trends.compute_rolling_cluster_demand(
        read_table(spark, data_dir, "posting_skills")
    )


def cluster_demand_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly cluster demand under each skill's original and current classification."""
    return trends.restate_cluster_demand(read_table(spark, data_dir, "posting_skills"))


def metro_area_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the nearest metro area to each posting that has coordinates but no metro area."""
    return places.assign_nearest_metro_areas(read_table(spark, data_dir, "postings"))


def employer_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw employer name to its lower-case form without legal suffixes."""
    return employers.clean_employer_names(read_table(spark, data_dir, "postings"))


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled employer names under their most frequent spelling."""
    return employers.group_name_typos(read_table(spark, data_dir, "postings"))


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hiring concentration in each local labour market."""
    return employers.compute_employer_concentration(
        read_table(spark, data_dir, "postings")
    )


def employer_management_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's yearly hiring of managers and professionals."""
    return employers.compute_management_mix(read_table(spark, data_dir, "postings"))


def employer_skill_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the yearly adoption of each skill across employers."""
    return employers.compute_skill_adoption(*read_postings_and_skills(spark, data_dir))


def adoption_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manager hiring around skill family adoption with not-yet-adopting employers."""
    return employers.compute_adoption_event_study(
        *read_postings_and_skills(spark, data_dir)
    )


def approx_employer_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employer's five closest hiring competitors without an all-pairs comparison."""
    return employers.find_employer_peers(*read_postings_and_skills(spark, data_dir))


def wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the spread of advertised pay by occupation and year."""
    return wages.wage_percentiles(read_table(spark, data_dir, "postings"))


def running_wage_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moments of an occupation family's advertised pay after each single posting."""
    return wages.running_wage_moments(read_table(spark, data_dir, "postings"))


def skill_wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's wage premium over other postings in the same occupation and year."""
    return wages.compute_skill_wage_premium(*read_postings_and_skills(spark, data_dir))


def predicted_wage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both predicted wage tables and their differences by occupation and year."""
    tables = ("postings", "predicted_wages_1", "predicted_wages_2")
    return wages.predicted_wage_summary(*read_tables(spark, data_dir, *tables))


def wage_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised, predicted and surveyed annual pay."""
    tables = ("postings", "predicted_wages_2", "wage_survey")
    return wages.compare_wage_sources(*read_tables(spark, data_dir, *tables))


def postings_vs_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find occupations that are over- or under-represented in postings relative to employment."""
    tables = ("postings", "wage_survey")
    return wages.compare_postings_to_employment(*read_tables(spark, data_dir, *tables))


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift and Jaccard similarity."""
    return network.compute_cooccurrence(read_table(spark, data_dir, "posting_skills"))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph."""
    return network.compute_centrality(read_table(spark, data_dir, "posting_skills"))


def skill_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly co-occurring skills."""
    return network.find_skill_components(read_table(spark, data_dir, "posting_skills"))


def frequent_skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or more skills."""
    return network.find_frequent_itemsets(read_table(spark, data_dir, "posting_skills"))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in each year's skill graph and track their merges and splits."""
    members = network.detect_yearly_communities(
        read_table(spark, data_dir, "posting_skills")
    )
    return network.add_community_lineage(members)


def approx_cluster_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postings per occupation family, year and skill cluster."""
    return sketches.estimate_cluster_postings(
        *read_postings_and_skills(spark, data_dir)
    )


def approx_skill_employer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly employer sketches per skill and estimate distinct employers from them."""
    yearly_sketches = sketches.build_employer_sketches(
        *read_postings_and_skills(spark, data_dir)
    )
    stored_sketches = store_table(
        yearly_sketches,
        resolve_output_folder(spark, output_dir),
        "skill_employer_sketches",
    )
    return sketches.estimate_employer_reach(stored_sketches)


def approx_skill_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of advertised pay for each skill."""
    return sketches.estimate_skill_wage_quartiles(
        *read_postings_and_skills(spark, data_dir)
    )


def approx_heavy_employer_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: employer-skill pairs frequent enough to skew a panel."""
    return sketches.find_employer_skill_heavy_hitters(
        *read_postings_and_skills(spark, data_dir)
    )
