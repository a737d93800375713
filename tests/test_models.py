"""Test regressions against dense linear algebra and trained models against held-out rows."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from skillpanel.errors import InputError
from skillpanel.models import embeddings, forecast, imputation, wages
from skillpanel.sources.tables import read_table
from tests.brute_force import build_employer_profiles
from tests.builders import collect_multiset, make_posting, skill, make_df

POSITIVE_PAY_SQL = "paid_ads WHERE wage_a > 0 AND soc2 <> '55'"


def _check_fixed_effects(fit_pdf):
    factors = {
        "employer_clean": "employer_effect",
        "soc6": "occupation_effect",
        "t": "year_effect",
    }
    assert fit_pdf.fitted.to_numpy() == approx(
        fit_pdf[list(factors.values())].sum(axis=1).to_numpy()
    )
    # A fit is the least-squares solution iff its residuals sum to zero within every factor level.
    residuals = fit_pdf.n * (fit_pdf.log_wage_mean - fit_pdf.fitted)
    for factor_col, effect_col in factors.items():
        assert fit_pdf.groupby(factor_col)[effect_col].nunique().max() == 1
        assert residuals.groupby(fit_pdf[factor_col]).sum().abs().max() < 1e-7


@pytest.mark.parametrize(
    "max_direct_unknowns", [4096, 0], ids=["direct", "distributed"]
)
def test_fixed_effects_with_disconnected_employers(spark, max_direct_unknowns):
    rng = random.Random(0)
    cells = [
        (rng.choice("ABC"), rng.choice(["11", "13", "15"]), 2015 + i % 2)
        for i in range(20)
    ]
    cells += [("D", "41", 2019), ("D", "43", 2019), *[("E", "47", 2020)] * 3]
    postings = [
        make_posting(
            i, year * 100 + 1, soc, employer=name, min_salary=rng.uniform(2e4, 9e4)
        )
        for i, (name, soc, year) in enumerate(cells)
    ]
    fit_pdf = wages.fit_fixed_effects(
        make_df(spark, "postings", postings), max_direct_unknowns
    ).toPandas()
    assert len(fit_pdf) == len(set(cells))
    _check_fixed_effects(fit_pdf)


def _read_report_row(report_dir, target):
    (part_file,) = (report_dir / f"{target}_test_score").glob("part-*")
    return pd.read_csv(part_file, sep="\t").iloc[0]


def test_held_out_postings_are_excluded_from_training(spark):
    train_rows = [
        make_posting(1, soc="11-1021", naics3="111", employer="Early", min_salary=3e4)
    ]
    test_rows = [
        make_posting(i, 202101, "15-1132", "511", employer="Late", min_salary=9e4)
        for i in (2, 3)
    ]
    skill_rows = [
        skill(1, "early"),
        skill(2, "late", "C", ym=202101),
        skill(3, "late", ym=202101),
    ]
    postings_df = make_df(spark, "postings", train_rows + test_rows)
    skills_df = make_df(spark, "posting_skills", skill_rows)

    def collect_predictions(df):
        return [row[4] for row in df.collect()]

    assert (
        collect_predictions(imputation.impute_occupations(postings_df, skills_df))
        == ["11"] * 3
    )
    assert collect_predictions(imputation.impute_industries(postings_df)) == [11] * 3
    assert collect_predictions(wages.predict_wages(postings_df, skills_df)) == approx(
        [3e4] * 3
    )
    with pytest.raises(InputError, match="to learn from"):
        imputation.impute_industries(make_df(spark, "postings", test_rows))


def test_held_out_skill_families_are_masked(spark):
    rows = [skill(1, "abcde", family="Hidden"), skill(1, "b", family="Near")]
    rows += [skill(2, "alone", family="Hidden")] * 3 + [
        skill(3, "c", family="Common")
    ] * 2
    held_out_df = imputation.impute_skill_families(
        make_df(spark, "posting_skills", rows)
    ).where("is_test")
    assert collect_multiset(held_out_df) == Counter(
        [("abcde", 1, True, "Hidden", "Near"), ("alone", 1, True, "Hidden", "Common")]
    )


def test_forecast_totals_extrapolates_trend_and_seasonality_despite_outliers():
    def true_total(month):
        return 1e4 * 1.01**month * (1.2 if month % 12 == 2 else 1)

    totals = {
        m: round(true_total(m) * (0.5 if m in (52, 53) else 1))
        for m in range(96)
        if m != 30
    }
    expected = [true_total(month) for month in range(96, 108)]
    assert list(forecast.forecast_totals(totals, range(96, 108))) == approx(
        expected, rel=0.01
    )


def _make_two_occupation_data(spark):
    """Build postings with disjoint cooking and coding skills; cooks switch to coding in 2016."""
    rng = random.Random(1)
    postings = []
    skills = [skill(-1, "lone")]
    specs = [
        ("35", 2015, "cook"),
        ("35", 2016, "code"),
        ("15", 2015, "code"),
        ("15", 2016, "code"),
    ]
    specs += [(f"4{i}", 2015, ("cook", "code")[i % 2]) for i in range(10)]
    for posting_id, (soc, year, skill_group) in enumerate(specs * 20):
        postings.append(make_posting(posting_id, year * 100 + 1, soc))
        skills += [
            skill(posting_id, f"{skill_group}{i}", ym=year * 100 + 1)
            for i in rng.sample(range(8), 4)
        ]
    return make_df(spark, "postings", postings), make_df(
        spark, "posting_skills", skills
    )


def test_embedding_nearest_neighbours_share_skill_group(spark):
    embeddings_df = embeddings.train_skill_embeddings(
        _make_two_occupation_data(spark)[1]
    )
    vectors = {row.skill: row.embedding for row in embeddings_df.collect()}
    assert [np.linalg.norm(vector) for vector in vectors.values()] == approx([1] * 17)
    related = (
        embeddings.find_related_skills(embeddings_df)
        .where(F.col("skill") != "lone")
        .collect()
    )
    assert len(related) == 16 * 5
    for row in related:
        assert row.skill[:4] == row.related_skill[:4]
        assert row.cosine == approx(
            np.dot(vectors[row.skill], vectors[row.related_skill])
        )


def test_skills_over_broadcast_limit_are_still_used_as_context(spark, monkeypatch):
    skills_df = _make_two_occupation_data(spark)[1]
    broadcast_rows = sorted(embeddings.train_skill_embeddings(skills_df).collect())
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_SKILLS", 2)
    joined_rows = sorted(embeddings.train_skill_embeddings(skills_df).collect())
    assert [row.embedding for row in joined_rows] == [
        approx(row.embedding) for row in broadcast_rows
    ]
