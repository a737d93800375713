"""Clean skill rows, compute each posting's skill breadth, and join skills to postings.

Duplicate rows cause join fan-out, so they are collapsed into a ``copies`` count first. A row that
occurs a million times is then shuffled once per task and joined once.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import require_columns
from skillpanel.functions.text import (
    clean_name,
    is_text_marker,
    known_number,
    known_text,
    strip_controls,
)
from skillpanel.operators.postings import (
    POSTING_KEY,
    filter_non_null,
    filter_with_posting_id,
    select_keyed_postings,
)
from skillpanel.runtime import (
    num_cpu_bound_partitions,
    run_concurrently,
    repartition_by_row_count,
    repartition_if_small,
    num_tasks_for_rows,
)


class SkillLevel(NamedTuple):
    """A level of the skill hierarchy, with its name column and per-posting distinct count column."""

    kind: str
    column: str
    breadth: str


SKILL = SkillLevel("skill", "skill", "s_n")
CLUSTER = SkillLevel("cluster", "skill_cluster", "sc_n")
FAMILY = SkillLevel("family", "skill_family", "scf_n")
LEVELS = (SKILL, CLUSTER, FAMILY)
NAME_COLUMNS = tuple(level.column for level in LEVELS)
BREADTH_COLUMNS = tuple(level.breadth for level in LEVELS)

# An id with more skill or posting rows than this is a hot key, too large for a single task.
MAX_SKILL_ROWS_PER_ID = 20_000
MAX_POSTING_ROWS_PER_ID = 2_000


def mark_cleaned(skills: DataFrame) -> DataFrame:
    """Flag the names as cleaned in the schema metadata before writing them for downstream jobs.

    Those jobs then treat a name that was cleaned to ``na`` or an empty string as a real value.
    """
    return skills.withMetadata("skill", {"cleaned": True})


def _is_cleaned(rows: DataFrame) -> bool:
    return rows.schema["skill"].metadata.get("cleaned", False)


def _filter_with_name(raw: DataFrame, name_col: str) -> DataFrame:
    require_columns(raw, [*POSTING_KEY, "skill", name_col], "the skill rows")
    return raw.filter(
        F.col(name_col).isNotNull()
        if _is_cleaned(raw)
        else ~is_text_marker(F.col(name_col))
    )


def filter_valid_skill_rows(raw: DataFrame) -> DataFrame:
    """Keep the raw rows that have a posting id and a skill."""
    return repartition_if_small(
        filter_with_posting_id(_filter_with_name(raw, "skill")), "posting_id"
    )


def clean_skills(
    raw: DataFrame, name_cols: Sequence[str] = NAME_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, posting key and cleaned ``name_cols`` of the valid rows."""
    require_columns(raw, name_cols, "the skill rows")
    valid_rows = filter_valid_skill_rows(raw)
    if _is_cleaned(raw):
        return valid_rows.select(*keep, *POSTING_KEY, *name_cols)
    cleaned_cols = [
        (strip_controls if name == "skill" else clean_name)(F.col(name)).alias(name)
        for name in name_cols
    ]
    return valid_rows.select(*keep, *POSTING_KEY, *cleaned_cols)


def clean_classified_skills(
    raw: DataFrame, parent_col: str, *name_cols: str
) -> DataFrame:
    """Apply :func:`clean_skills` to the rows with a value in the given cluster or family column."""
    return clean_skills(_filter_with_name(raw, parent_col), [parent_col, *name_cols])


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    group_cols = [name for name in rows.columns if name != "copies"]
    copies_expr = "sum(copies)" if "copies" in rows.columns else "count(*)"
    return rows.groupBy(*group_cols).agg(F.expr(f"{copies_expr} AS copies"))


def join_posting_columns(
    raw_postings: DataFrame, skills: DataFrame, *columns: str
) -> DataFrame:
    """Join the given cleaned posting columns and the posting's ``copies`` onto skill rows.

    Postings missing any of those columns are dropped. Both join inputs come directly from a
    shuffle, which lets adaptive query execution (AQE) split the skill rows of a hot key.
    """
    postings = collapse_duplicates(
        select_keyed_postings(filter_non_null(raw_postings, *columns), *columns)
    )
    return skills.join(postings, list(POSTING_KEY))


def build_baskets(skills: DataFrame, column: str = "skill") -> DataFrame:
    """Return one row per posting with the distinct values of ``column`` in ``items``.

    Sets are partially aggregated before the shuffle, so their size is bounded by the vocabulary.
    """
    return skills.groupBy(*POSTING_KEY).agg(F.collect_set(column).alias("items"))


def compute_skill_breadth(skills: DataFrame) -> DataFrame:
    """Return one row per posting with its distinct skill count in ``s_n``."""
    return build_baskets(skills).selectExpr(*POSTING_KEY, "bigint(size(items)) AS s_n")


def has_hot_id(rows: DataFrame, max_rows: int = MAX_POSTING_ROWS_PER_ID) -> bool:
    """Estimate from a sample whether any posting id has roughly ``max_rows`` rows or more.

    An id at the limit is sampled 100 times on average, and fewer than 50 times with probability
    around 1e-8. The check only selects the query plan and never affects the output.
    """
    sampled = (
        filter_with_posting_id(rows)
        .select("posting_id")
        .sample(min(100 / max_rows, 1.0), seed=0)
    )
    return not sampled.groupBy("posting_id").count().filter("count >= 50").isEmpty()


def _build_mention_rows(raw: DataFrame, levels: Sequence[SkillLevel]) -> DataFrame:
    """Return the posting key and a ``mention`` struct (names and ``copies``) per valid skill row.

    If a hot id is detected, duplicates are collapsed in an extra shuffle. This bounds a posting's
    mentions by the vocabulary size, regardless of how many rows share its id.
    """
    name_cols = [level.column for level in levels]
    rows = clean_skills(raw, name_cols).selectExpr("*", "1L AS copies")
    if has_hot_id(raw, MAX_SKILL_ROWS_PER_ID):
        rows = collapse_duplicates(rows)
    return rows.selectExpr(
        *POSTING_KEY, f"struct({', '.join(name_cols)}, copies) AS mention"
    )


def _group_by_posting(
    rows: DataFrame, n_rows: int, levels: Sequence[SkillLevel], *extra_aggs: Column
) -> DataFrame:
    """Group rows by posting id and month, partitioning by id only.

    Counting distinct ids across the months of a year then needs no additional shuffle of the rows.
    """
    grouped = (
        repartition_by_row_count(rows, n_rows, "posting_id")
        .groupBy(*POSTING_KEY)
        .agg(
            F.expr("collect_list(mention) AS mentions"),
            F.expr("sum(mention.copies) AS n_mentions"),
            *extra_aggs,
        )
    )
    breadth_exprs = [
        f"bigint(size(array_except(mentions.{level.column}, array(NULL)))) AS {level.breadth}"
        for level in levels
    ]
    return grouped.selectExpr("*", *breadth_exprs)


def build_skill_profiles(
    raw: DataFrame, levels: Sequence[SkillLevel] = LEVELS
) -> DataFrame:
    """Return one row per posting with its breadth per level and its cleaned rows in ``mentions``.

    ``n_mentions`` is the row count including duplicates.
    """
    return _group_by_posting(_build_mention_rows(raw, levels), raw.count(), levels)


def join_profiles(
    postings: DataFrame,
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    levels: Sequence[SkillLevel] = LEVELS,
    counts: Sequence[int] = (),
) -> DataFrame:
    """Join cleaned postings to :func:`build_skill_profiles` by id and month, adding ``copies``.

    By default the tables are unioned and shuffled once, and a single aggregation collects both the
    posting and its skills. If ``raw_postings`` has a hot id, a sort-merge join is used instead so
    that AQE can split skewed partitions, and the result is rebalanced before its mentions are
    exploded. Both raw tables are counted unless ``counts`` supplies their row counts.
    """
    skew_tasks = [
        partial(_build_mention_rows, raw_skills, levels),
        partial(has_hot_id, raw_postings),
    ]
    count_tasks = [] if counts else [raw_postings.count, raw_skills.count]
    mentions, is_skewed, *counted = run_concurrently(
        postings.sparkSession, skew_tasks + count_tasks
    )
    n_postings, n_skills = counts or counted
    n_rows = n_postings + n_skills
    if is_skewed:
        profiles = _group_by_posting(mentions, n_skills, levels).hint("merge")
        joined = collapse_duplicates(postings).join(profiles, list(POSTING_KEY))
        return joined.repartition(
            max(num_cpu_bound_partitions(joined), num_tasks_for_rows(n_rows))
        )
    counted = (
        postings
        if "copies" in postings.columns
        else postings.selectExpr("*", "1L AS copies")
    )
    posting_struct = F.struct(counted.drop(*POSTING_KEY).columns).alias("posting")
    unioned = mentions.unionByName(
        counted.select(*POSTING_KEY, posting_struct), allowMissingColumns=True
    )
    grouped = _group_by_posting(
        unioned, n_rows, levels, F.expr("collect_list(posting) AS postings")
    )
    return (
        grouped.filter("n_mentions > 0")
        .selectExpr("*", "inline(postings)")
        .drop("postings")
    )


def explode_mentions(profiles: DataFrame) -> DataFrame:
    """Explode to one row per posting and mention, multiplying the ``copies`` of both sides.

    ``n_joined`` holds the posting's total joined row count and is set only on its first mention.
    """
    passthrough_cols = [
        name
        for name in profiles.columns
        if name not in ("mentions", "n_mentions", "copies")
    ]
    rows = profiles.selectExpr(
        "*", "posexplode(mentions) AS (place, mention)"
    ).selectExpr(
        *passthrough_cols,
        "mention.*",
        "copies AS posting_copies",
        "if(place = 0, copies * n_mentions, NULL) AS n_joined",
    )
    return rows.withColumn("copies", F.expr("copies * posting_copies")).drop(
        "posting_copies"
    )


def join_classified_skills(
    raw_postings: DataFrame, raw_skills: DataFrame, parent_col: str, *columns: str
) -> DataFrame:
    """Join postings with non-null ``columns`` to their skills that have a cluster or family.

    Unlike :func:`join_posting_columns`, this normally puts all rows of an id in one partition.
    """
    postings = select_keyed_postings(filter_non_null(raw_postings, *columns), *columns)
    levels = [level for level in LEVELS if level.column == parent_col]
    classified = _filter_with_name(raw_skills, parent_col)
    return explode_mentions(join_profiles(postings, raw_postings, classified, levels))


def join_taxonomy(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Join the taxonomy on the raw skill name, without stripping control characters."""
    rows = raw.filter(~is_text_marker(F.col("skill"))).select(
        known_number(F.col("posting_id")).alias("posting_id"),
        "ym",
        "skill",
        *[
            known_text(F.col(level.column)).alias(level.column)
            for level in (CLUSTER, FAMILY)
        ],
    )
    return rows.join(taxonomy, "skill").select(
        *rows.columns, *taxonomy.drop("skill").columns
    )


def filter_tagged(rows: DataFrame) -> DataFrame:
    """Keep the rows whose skill belongs to at least one taxonomy category."""
    return rows.filter("num_categories > 0")
