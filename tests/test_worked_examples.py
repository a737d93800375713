"""Test analyses on small synthetic datasets against hand-calculated results."""

import math

from pytest import approx

from skillpanel.analysis import employers, places, trends
from tests.builders import collect_multiset, make_posting, skill, make_df

CODER = "15-1132"
COOK = "35-2014"
CHIEF = "11-1011"


def make_postings_and_skills(spark, *listings):
    """Build the postings and skills DataFrames from (year, soc, employer, skills) tuples.

    Skills are given as a string of one-letter names. Each skill's family is its uppercased name.
    """
    postings, skills = [], []
    for posting_id, (year, soc, employer, skill_names) in enumerate(listings):
        postings.append(
            make_posting(posting_id, 100 * year + 1, soc, employer=employer)
        )
        skills += [
            skill(posting_id, name, None, name.upper(), 100 * year + 1)
            for name in skill_names
        ]
    return make_df(spark, "postings", postings), make_df(
        spark, "posting_skills", skills
    )


def test_shift_share_separates_mix_and_rate_effects(spark):
    # Coders account for 1/2 of 2015 postings with a skill rate of 1/2, and 3/4 of 2016 postings
    # with a rate of 1. Cook postings never list skill "a".
    before = [
        (2015, CODER, "x", "a"),
        (2015, CODER, "x", "b"),
        *[(2015, COOK, "x", "b")] * 2,
    ]
    after = [
        *[(2016, CODER, "x", "a")] * 3,
        (2016, COOK, "x", "b"),
        (2016, CHIEF, "x", "a"),
    ]
    result_df = trends.compute_shift_share(
        *make_postings_and_skills(spark, *before, *after)
    ).filter("skill_family = 'A'")
    assert set(collect_multiset(result_df)) == {(2016, "A", 1 / 4, 3 / 4, 1 / 2, 3 / 8)}


def test_adoption_distinguishes_new_continuing_and_returning_employers(spark):
    years_by_employer = {
        "Tarn": (2015, 2016),
        "Tarn, Inc.": (2016,),
        "Velmor": (2015, 2017),
        "Oske": (2017,),
    }
    listings = [
        (year, CODER, employer, "a")
        for employer, years in years_by_employer.items()
        for year in years
    ]
    result_df = employers.compute_skill_adoption(
        *make_postings_and_skills(spark, *listings)
    ).drop("skill")
    assert set(collect_multiset(result_df)) == {
        (2015, 2, 2, 0, 2),
        (2016, 1, 0, 1, 2),
        (2017, 2, 1, 0, 3),
    }


def test_later_adopter_is_control_only_before_adoption(spark):
    early_adopter = [
        (2015, CODER, "Tarn", ""),
        (2016, CHIEF, "Tarn", "a"),
        (2017, CHIEF, "Tarn", ""),
    ]
    late_adopter = [
        (2015, CHIEF, "Oske", ""),
        (2016, CODER, "Oske", ""),
        (2017, CODER, "Oske", "a"),
    ]
    result_df = employers.compute_adoption_event_study(
        *make_postings_and_skills(spark, *early_adopter, *late_adopter)
    ).filter("cohort = 2016")
    assert set(collect_multiset(result_df.drop("skill_family", "cohort"))) == {
        (2016, 1, 1, 0, 1, 1, 0),
        (2017, 1, 0, 0, 1, None, None),
    }


def test_restatement_reassigns_earlier_postings_to_current_cluster(spark):
    rows = [
        skill(1, "a", "Old"),
        skill(2, "a"),
        skill(3, "a", "New", ym=201601),
        skill(4, "b"),
    ]
    result_df = trends.restate_cluster_demand(
        make_df(spark, "posting_skills", rows)
    ).filter("t = 2015")
    assert set(collect_multiset(result_df)) == {
        (2015, "Old", 1, 0, 0, 1),
        (2015, "New", 0, 2, 2, 0),
    }


def test_nearest_metro_area_is_null_without_candidates(spark):
    rows = [
        make_posting(1, lat=1.0, lon=2.0, msa="na"),
        make_posting(2, lat=-999.0, lon=2.0, msa="1"),
    ]
    result_df = places.assign_nearest_metro_areas(make_df(spark, "postings", rows))
    assert set(collect_multiset(result_df)) == {(201501, 1, 1.0, 2.0, None, None)}
