"""Employer analyses keyed by normalized name: name matching, concentration, hiring and peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.functions.employers import normalize_employer
from skillpanel.operators.demand import count_distinct_postings, count_postings_per_item
from skillpanel.operators.graph import label_components
from skillpanel.operators.lookups import left_join_skewed
from skillpanel.operators.postings import filter_civilian, select_complete_postings
from skillpanel.operators.similarity import (
    find_approximate_neighbours,
    count_edit_patterns,
    build_one_edit_edges,
    build_sparse_vectors,
)
from skillpanel.operators.skills import (
    clean_classified_skills,
    clean_skills,
    join_classified_skills,
    join_posting_columns,
)
from skillpanel.runtime import checkpoint, materialize, sized_for

# Maps each output count column to its occupation type.
HIRING_COUNTS = {
    "n_top_manager": "is_top_manager",
    "n_professional": "is_professional",
    "n_middle_manager": "is_middle_manager",
    "n_other": "other",
}


def clean_employer_names(postings: DataFrame) -> DataFrame:
    """Return each raw employer name with its normalized form and posting row count."""
    names = select_complete_postings(postings, "employer")
    counts = names.groupBy("employer").agg(F.count("*").alias("n"))
    normalized_name = normalize_employer(F.col("employer")).alias("employer_clean")
    return counts.select("employer", normalized_name, "n")


def group_name_typos(postings: DataFrame, min_length: int = 8) -> DataFrame:
    """Group normalized names into connected components of single-edit matches.

    Each group is labelled with its most frequent name. Names shorter than ``min_length`` are not
    matched, because distinct short names often differ by only one character.
    """
    names = (
        clean_employer_names(postings)
        .groupBy("employer_clean")
        .agg(F.sum("n").alias("n"))
        .filter("employer_clean <> ''")
    )
    nodes = checkpoint(names).withColumn("node", F.monotonically_increasing_id())
    candidates = nodes.filter(f"length(employer_clean) >= {min_length}")
    with sized_for(
        postings.sparkSession, count_edit_patterns(candidates, "employer_clean")
    ):
        edges = build_one_edit_edges(candidates, "employer_clean")
        return label_components(
            nodes, edges, "employer_clean", precedence="(-n, employer_clean)"
        )


def with_employer_groups(postings: DataFrame) -> DataFrame:
    """Add ``employer_group`` from :func:`group_name_typos` to raw postings; null if unnamed."""
    groups = group_name_typos(postings).selectExpr(
        "employer_clean", "group_name AS employer_group"
    )
    group_lookup = (
        clean_employer_names(postings)
        .join(groups, "employer_clean")
        .drop("employer_clean")
    )
    return left_join_skewed(postings, group_lookup, "employer")


def compute_employer_concentration(postings: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and largest employer per metro area, occupation and year."""
    market_cols = ["msa", "soc6", "t"]
    valid_postings = select_complete_postings(
        filter_civilian(postings), *market_cols, "posting_id", "employer_clean"
    )
    return (
        count_distinct_postings(
            valid_postings, [*market_cols, "employer_clean"], "size"
        )
        .groupBy(market_cols)
        .agg(
            F.expr("count(*) AS n_employers"),
            F.expr("sum(size) AS n_postings"),
            F.expr("sum(pow(size, 2)) / pow(sum(size), 2) AS hhi"),
            F.expr(
                "min_by(employer_clean, struct(-size, employer_clean)) AS top_employer"
            ),
        )
    )


def compute_management_mix(postings: DataFrame) -> DataFrame:
    """Compute posting counts by occupation type and the manager share per employer and year."""
    valid_postings = select_complete_postings(
        postings, "posting_id", "t", "occ_type", "employer_clean"
    )
    count_exprs = [
        F.expr(f"sum(if(occ_type = '{occ_type}', n, 0)) AS {name}")
        for name, occ_type in HIRING_COUNTS.items()
    ]
    share_expr = f"(n_top_manager + n_middle_manager) / ({' + '.join(HIRING_COUNTS)})"
    previous_year_window = (
        Window.partitionBy("employer_clean").orderBy("t").rangeBetween(-1, -1)
    )
    return (
        count_distinct_postings(valid_postings, ["employer_clean", "t", "occ_type"])
        .groupBy("employer_clean", "t")
        .agg(*count_exprs)
        .withColumn("manager_share", F.expr(share_expr))
        .withColumn("previous_share", F.max("manager_share").over(previous_year_window))
    )


def compute_skill_adoption(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count total, new, continuing and cumulative employers requesting each skill per year."""
    joined = join_posting_columns(
        postings, clean_skills(skills, ["skill"]), "employer_clean", "t"
    )
    history_window = Window.partitionBy("skill", "employer_clean").orderBy("t")
    return (
        joined.select("skill", "employer_clean", "t")
        .distinct()
        .withColumn("last_asked", F.lag("t").over(history_window))
        .groupBy("skill", "t")
        .agg(
            F.expr("count(*) AS n_employers"),
            F.expr("count_if(last_asked IS NULL) AS n_new"),
            F.expr("count_if(last_asked = t - 1) AS n_continuing"),
        )
        .withColumn(
            "n_ever", F.sum("n_new").over(Window.partitionBy("skill").orderBy("t"))
        )
    )


def compute_adoption_event_study(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Compare the manager shares of skill family adopters with those of control employers.

    Adopters first request the family in year ``cohort``. Each year ``t`` is compared with the year
    before the cohort, using employers that hire in both. Controls have not requested the family by
    ``t`` or the cohort year, whichever is later. Their totals are computed as all employers minus
    adopters to date, which avoids cross joining employers with each other or with cohorts.
    """
    # Use decimals so that subtracting adopters from the total has no floating-point error.
    share_struct = "struct(t, CAST(manager_share AS decimal(19, 18)) AS share)"
    yearly_shares = F.expr(f"collect_list({share_struct}) AS years")
    histories = materialize(
        compute_management_mix(postings).groupBy("employer_clean").agg(yearly_shares)
    )
    classified = clean_classified_skills(skills, "skill_family")
    joined = join_posting_columns(postings, classified, "employer_clean", "t")
    adoptions = joined.groupBy("employer_clean", "skill_family").agg(
        F.min("t").alias("adopted")
    )

    def explode_year_pairs(employers: DataFrame) -> DataFrame:
        return (
            employers.selectExpr("*", "inline(years) AS (base_year, base)")
            .selectExpr("*", "base_year + 1 AS cohort", "inline(years)")
            .filter("t <> base_year")
        )

    def build_aggregates(prefix: str, condition: str = "true") -> list[Column]:
        agg_exprs = {"n": "count(*)", "base": "sum(base)", "share": "sum(share)"}
        filter_clause = f"FILTER (WHERE {condition})"
        return [
            F.expr(f"{agg_expr} {filter_clause} AS {prefix}_{metric}")
            for metric, agg_expr in agg_exprs.items()
        ]

    totals = (
        explode_year_pairs(histories)
        .groupBy("cohort", "t")
        .agg(*build_aggregates("all"))
    )
    mean_exprs = [
        f"double(new_{metric}) / n_adopters AS adopter_{metric}"
        for metric in ("base", "share")
    ] + [
        f"try_divide(double(all_{metric} - early_{metric}), n_controls) AS control_{metric}"
        for metric in ("base", "share")
    ]
    return (
        explode_year_pairs(adoptions.join(histories, "employer_clean"))
        .filter("adopted <= greatest(cohort, t)")
        .groupBy("skill_family", "cohort", "t")
        .agg(*build_aggregates("early"), *build_aggregates("new", "adopted = cohort"))
        .filter("new_n > 0")
        .join(totals, ["cohort", "t"])
        .withColumns(
            {"n_adopters": F.col("new_n"), "n_controls": F.expr("all_n - early_n")}
        )
        .selectExpr(
            "skill_family", "cohort", "t", "n_adopters", "n_controls", *mean_exprs
        )
    )


def build_demand_profiles(
    postings: DataFrame, skills: DataFrame, level: str, min_postings: int = 5
) -> DataFrame:
    """Count postings ``n`` per employer and skill cluster or family.

    Employers whose total ``n_postings`` is below ``min_postings`` are excluded.
    """
    joined = join_classified_skills(postings, skills, level, "employer_clean")
    return (
        count_postings_per_item(joined, ["employer_clean"], level)
        .withColumn("n_postings", F.max("n").over(Window.partitionBy("employer_clean")))
        .filter(f"{level} IS NOT NULL AND n_postings >= {min_postings}")
    )


def find_employer_peers(
    postings: DataFrame, skills: DataFrame, k: int = 5
) -> DataFrame:
    """Find each employer's ``k`` approximate nearest neighbours by skill cluster demand."""
    profiles = build_demand_profiles(postings, skills, "skill_cluster")
    neighbours = find_approximate_neighbours(
        build_sparse_vectors(profiles, "employer_clean", "skill_cluster"), k
    )
    return neighbours.selectExpr(
        "entity AS employer_clean", "place", "neighbour AS peer", "cosine"
    )
