"""Test sketch-based approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

from skillpanel.analysis import jobs
from tests.comparison import query_cleaned_views

POSTING_SKILL_JOIN_SQL = "ads JOIN skill_rows USING (ym, posting_id)"


def assert_close_counts(estimates, exact_counts):
    """Assert that at least 95% of estimates are within max(5%, 1) and all are within max(15%, 3)."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimates, exact_counts)
    )
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert sum(error <= max(0.05 * exact, 1) for error, exact in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)


def test_approx_cluster_postings_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT soc2, t, skill_cluster, count(DISTINCT posting_id) FROM {POSTING_SKILL_JOIN_SQL}
                WHERE soc2 <> '55' AND skill_cluster IS NOT NULL GROUP BY ALL"""
    estimates = jobs.approx_cluster_postings(spark, data_dir).collect()
    assert_close_counts(estimates, query_cleaned_views(data_dir, exact_sql))


def test_approx_employer_reach_within_tolerance(spark, data_dir):
    exact_counts = query_cleaned_views(
        data_dir,
        f"""SELECT DISTINCT skill, t, count(DISTINCT employer) OVER (PARTITION BY skill, t),
                count(DISTINCT employer) OVER (PARTITION BY skill ORDER BY t)
            FROM {POSTING_SKILL_JOIN_SQL} WHERE employer IS NOT NULL""",
    )
    estimates = jobs.approx_skill_employer_reach(spark, data_dir).collect()
    for col_index in (2, 3):
        assert_close_counts(
            *(
                [(*row[:2], row[col_index]) for row in rows]
                for rows in (estimates, exact_counts)
            )
        )


def test_approx_wage_quartiles_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT skill, list(wage_a ORDER BY wage_a)
               FROM paid_ads JOIN basket_skills USING (ym, posting_id) GROUP BY skill"""
    wages_by_skill = dict(query_cleaned_views(data_dir, exact_sql))
    estimates = jobs.approx_skill_wage_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (name, len(w)) for name, w in wages_by_skill.items()
    )
    for row in estimates:
        for quantile, wage in zip((0.25, 0.5, 0.75), row[2:]):
            min_rank = bisect_left(wages_by_skill[row.skill], wage) + 1
            max_rank = bisect_right(wages_by_skill[row.skill], wage)
            tolerance = 0.01 * row.n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_pairs_with_exact_counts(spark, data_dir):
    exact_sql = f"""SELECT employer, skill, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
                FROM {POSTING_SKILL_JOIN_SQL} WHERE employer IS NOT NULL
                GROUP BY employer, skill QUALIFY 5000 * n >= total"""
    actual = jobs.approx_heavy_employer_skills(spark, data_dir).collect()
    assert actual and sorted(map(tuple, actual)) == sorted(
        query_cleaned_views(data_dir, exact_sql)
    )
