"""Test the skill and employer network jobs against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pytest import approx

from skillpanel.analysis import jobs, network
from tests import brute_force
from tests.builders import collect_multiset, skill, make_df
from tests.comparison import query_cleaned_views


def test_centrality_matches_power_iteration(spark, messy_dir):
    baskets = brute_force.read_baskets(messy_dir)
    skill_index = {
        name: i
        for i, name in enumerate({name for basket in baskets for name in basket})
    }
    weights = np.zeros((len(skill_index), len(skill_index)))
    for (a, b), n in brute_force.count_basket_pairs(baskets).items():
        weights[skill_index[a], skill_index[b]] = weights[
            skill_index[b], skill_index[a]
        ] = n
    scores = np.full(len(skill_index), 1 / len(skill_index))
    degrees = np.maximum(weights.sum(axis=0), 1)
    for _ in range(200):
        scores = 0.85 * (weights @ (scores / degrees))
        scores += (1 - scores.sum()) / len(skill_index)

    actual = jobs.skill_centrality(spark, messy_dir).collect()
    assert sorted(row.skill for row in actual) == sorted(skill_index)
    for row in actual:
        assert row.n_links == np.count_nonzero(weights[skill_index[row.skill]])
        assert row.score == approx(scores[skill_index[row.skill]], rel=1e-7)


def test_isolated_skill_gets_only_teleport_probability(spark):
    skills_df = make_df(
        spark, "posting_skills", [skill(1, "a"), skill(1, "b"), skill(2, "c")]
    )
    actual = {
        row.skill: row[1:] for row in network.compute_centrality(skills_df).collect()
    }
    assert actual == {
        "a": (1, approx(20 / 43)),
        "b": (1, approx(20 / 43)),
        "c": (0, approx(3 / 43)),
    }


def test_skill_link_groups_match_connected_components(spark, data_dir):
    baskets = brute_force.read_baskets(data_dir)
    skill_counts = Counter(name for basket in baskets for name in basket)
    edges = [
        (a, b)
        for (a, b), n in brute_force.count_basket_pairs(baskets).items()
        if n >= 5 and 20 * n >= skill_counts[a] + skill_counts[b] - n
    ]
    components = brute_force.find_connected_components(skill_counts, edges)
    expected = Counter(
        (name, min(component), len(component)) for name, component in components.items()
    )
    assert collect_multiset(jobs.skill_link_groups(spark, data_dir)) == expected


def test_skill_bundles_match_frequent_itemsets(spark, data_dir):
    baskets = brute_force.read_baskets(data_dir)
    expected = brute_force.brute_force_frequent_itemsets(
        baskets, max(10, math.ceil(len(baskets) / 500))
    )
    actual = jobs.frequent_skill_bundles(spark, data_dir).collect()
    assert Counter((tuple(row.skills), row.n) for row in actual) == Counter(
        expected.items()
    )
    assert all(
        row[1:] == (len(row.skills), row.n, row.n / len(baskets)) for row in actual
    )


def test_planted_communities_are_detected_and_tracked_across_years(spark):
    a, b, c, d = ([f"{letter}{i}" for i in range(6)] for letter in "abcd")
    # In the last year all postings sample the same skills, so no pair co-occurs above chance.
    planted = {
        2015: [a, b, c + d],
        2016: [a + b, c, d],
        2017: [a + b, c, d],
        2018: [a + b],
    }
    rng, rows = random.Random(0), []
    for year, groups in planted.items():
        for posting_id, group in enumerate(groups * 150):
            names = [*rng.sample(group, 4), "asked by all"]
            rows += [skill(posting_id, name, ym=year * 100 + 1) for name in names]
    members_df = network.detect_yearly_communities(
        make_df(spark, "posting_skills", rows)
    )

    communities = defaultdict(list)
    for row in network.add_community_lineage(members_df).collect():
        communities[row.t, row.community, row.event, row.community_size].append(
            row.skill
        )
    assert all(
        name in skills and len(skills) == n
        for (_, name, _, n), skills in communities.items()
    )
    assert sorted(
        (t, event, sorted(skills)) for (t, _, event, _), skills in communities.items()
    ) == [
        (2015, "new", a),
        (2015, "new", b),
        (2015, "new", c + d),
        (2016, "merged", a + b),
        (2016, "split", c),
        (2016, "split", d),
        (2017, "continued", a + b),
        (2017, "continued", c),
        (2017, "continued", d),
    ]


def test_sample_data_communities_align_with_skill_families(spark, data_dir):
    family_by_skill = dict(
        query_cleaned_views(
            data_dir, "SELECT skill, mode(skill_family) FROM skill_rows GROUP BY 1"
        )
    )
    members = [
        r
        for r in jobs.skill_communities(spark, data_dir).collect()
        if family_by_skill[r.skill]
    ]
    agreement = defaultdict(list)
    for a, b in combinations(members, 2):
        if a.t == b.t:
            agreement[a.community == b.community].append(
                family_by_skill[a.skill] == family_by_skill[b.skill]
            )
    assert np.mean(agreement[True]) > 4 * np.mean(agreement[False])


def test_employer_name_groups(spark, data_dir):
    posting_counts = dict(
        query_cleaned_views(
            data_dir, "SELECT employer_clean, count(*) FROM ads GROUP BY ALL"
        )
    )
    posting_counts.pop(None, None)
    long_names = [name for name in posting_counts if len(name) >= 8]
    edges = [
        pair
        for pair in combinations(long_names, 2)
        if brute_force.is_one_edit_apart(*pair)
    ]
    expected = Counter(
        (
            name,
            posting_counts[name],
            min(group, key=lambda member: (-posting_counts[member], member)),
            len(group),
        )
        for name, group in brute_force.find_connected_components(
            posting_counts, edges
        ).items()
    )
    assert (
        edges
        and collect_multiset(jobs.employer_name_groups(spark, data_dir)) == expected
    )


def test_employer_peers(spark, data_dir):
    profiles = brute_force.build_employer_profiles(data_dir, "skill_cluster")
    employer_index = {name: i for i, (name, _) in enumerate(profiles.index)}
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))

    peers_pdf = (
        jobs.approx_employer_peers(spark, data_dir).toPandas().sort_values("place")
    )
    expected_cosines = cosines[
        peers_pdf.employer_clean.map(employer_index), peers_pdf.peer.map(employer_index)
    ]
    assert (
        peers_pdf.cosine.to_numpy() == approx(expected_cosines)
        and peers_pdf.cosine.min() > 0
    )
    assert peers_pdf.cosine.sum() >= 0.95 * np.sort(cosines)[:, -5:].sum()
    for _, peers in peers_pdf.groupby("employer_clean"):
        assert (
            list(peers.place) == [1, 2, 3, 4, 5][: len(peers)] and peers.peer.is_unique
        )
        assert peers.cosine.round(9).is_monotonic_decreasing
