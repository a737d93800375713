"""Audits of the join keys between postings and skills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.audits.values import union_with_table_name
from skillpanel.functions.codes import MILITARY_SOC2
from skillpanel.functions.text import strip_controls
from skillpanel.operators.postings import (
    POSTING_KEY,
    clean_postings,
    filter_with_posting_id,
)
from skillpanel.operators.skills import (
    MAX_SKILL_ROWS_PER_ID,
    collapse_duplicates,
    has_hot_id,
    filter_valid_skill_rows,
)
from skillpanel.runtime import repartition_by_row_count

LINK_OUTCOMES = ("matched", "without_skills", "late", "early", "orphan")
FUNNEL_STEPS = ("no_soc", "military", "no_industry", "no_id", "no_skills", "kept")
# When sizing partitions, a row is weighted by its column count divided by this value.
_NARROW_ROW_COLUMNS = 8


def _count_key_duplicates(
    raw_df: DataFrame, keyed_df: DataFrame, key_cols: Sequence[Column | str]
) -> DataFrame:
    """Count duplicate and conflicting keys in ``keyed_df``, the rows of ``raw_df`` with a key.

    Normally rows are shuffled once by posting key and compared within each partition. If a hot id
    skews the data, they are instead pre-aggregated and shuffled on all columns, so that no single
    task receives all rows for that id.
    """
    if not has_hot_id(raw_df, MAX_SKILL_ROWS_PER_ID):
        keyed_df = repartition_by_row_count(
            keyed_df,
            raw_df.count() * len(raw_df.columns) // _NARROW_ROW_COLUMNS,
            *POSTING_KEY,
        )
    return (
        collapse_duplicates(keyed_df)
        .groupBy("ym", *key_cols)
        .agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS variants"))
        .groupBy("ym")
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("count(*) AS n_keys"),
            F.expr("count_if(copies > 1) AS n_repeated"),
            F.expr("count_if(variants > 1) AS n_conflicting"),
            F.expr("max(copies) AS max_copies"),
        )
    )


def audit_duplicate_keys(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count duplicate keys and keys with conflicting rows, per table and month."""
    skill_key = ["posting_id", strip_controls(F.col("skill"))]
    return union_with_table_name(
        _count_key_duplicates(
            postings, filter_with_posting_id(postings), ["posting_id"]
        ),
        _count_key_duplicates(skills, filter_valid_skill_rows(skills), skill_key),
    )


def audit_skill_links(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count posting ids per month by the outcome of the posting-to-skill join.

    An id with skills but no posting in that month is late or early relative to the month of its
    first posting, or an orphan if it has no posting at all.
    """
    posting_keys = filter_with_posting_id(postings).selectExpr(
        *POSTING_KEY, "true AS is_posting"
    )
    skill_keys = filter_valid_skill_rows(skills).selectExpr(
        *POSTING_KEY, "false AS is_posting"
    )
    first_posted = F.expr("min(if(posted, ym, NULL))").over(
        Window.partitionBy("posting_id")
    )
    outcome = """CASE WHEN posted AND asked THEN 'matched' WHEN posted THEN 'without_skills'
                      WHEN first_posted < ym THEN 'late' WHEN first_posted > ym THEN 'early'
                      ELSE 'orphan' END"""
    return (
        posting_keys.unionByName(skill_keys)
        .groupBy(*POSTING_KEY)
        .agg(
            F.expr("any(is_posting) AS posted"), F.expr("any(NOT is_posting) AS asked")
        )
        .withColumn("first_posted", first_posted)
        .withColumn("outcome", F.expr(outcome))
        .groupBy("ym")
        .agg(
            *[
                F.expr(f"count_if(outcome = '{name}') AS n_{name}")
                for name in LINK_OUTCOMES
            ]
        )
    )


def compute_attrition_funnel(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count posting rows per year by the first cleaning rule of the main run that drops them."""
    flagged_postings = clean_postings(
        postings, *POSTING_KEY, "t", "soc2", "naics3"
    ).selectExpr(
        *POSTING_KEY,
        "t",
        f"""CASE WHEN soc2 IS NULL THEN 'no_soc' WHEN soc2 = '{MILITARY_SOC2}' THEN 'military'
                 WHEN naics3 IS NULL THEN 'no_industry' WHEN posting_id IS NULL THEN 'no_id'
            END AS flaw""",
    )
    keys_with_skills = (
        filter_valid_skill_rows(skills)
        .selectExpr(*POSTING_KEY, "'kept' AS found")
        .distinct()
    )
    step_counts = [
        F.expr(f"sum(if(step = '{name}', copies, 0)) AS n_{name}")
        for name in FUNNEL_STEPS
    ]
    return (
        collapse_duplicates(flagged_postings)
        .join(keys_with_skills, list(POSTING_KEY), "left")
        .withColumn("step", F.expr("coalesce(flaw, found, 'no_skills')"))
        .groupBy("t")
        .agg(F.sum("copies").alias("n_rows"), *step_counts)
    )
