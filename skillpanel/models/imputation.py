"""Impute missing occupations, industries and skill families.

Each model is a count table joined to the rows being scored, so it scales to any number of
employers or skills and is trained in a single aggregation.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.functions.codes import is_well_formed_soc
from skillpanel.models.evaluation import FIRST_TEST_YEAR, is_test_posting
from skillpanel.operators.lookups import left_join_skewed
from skillpanel.operators.postings import POSTING_KEY, select_keyed_postings
from skillpanel.operators.skills import clean_skills
from skillpanel.runtime import materialize

# Feature -> pseudo-count (in postings) that smooths its counts towards the label prior.
OCCUPATION_SMOOTHING = {"skill": 20, "skill_cluster": 20, "skill_family": 20}
INDUSTRY_SMOOTHING = {"employer_clean": 0.1, "soc2": 20, "fips_state": 5000}
# A skill is held out if the length of its name is a multiple of this.
TEST_SKILL_EVERY = 5


def _collect_sets(columns: Iterable[str]) -> list[Column]:
    return [F.expr(f"collect_set({name}) AS {name}") for name in columns]


def _hashed_features_sql(smoothing: Mapping[str, float]) -> str:
    """Build SQL that hashes a posting's feature values into (feature, smoothing) structs."""
    hash_exprs = [
        f"transform({name}, x -> (xxhash64('{name}', x) AS feature, {strength}D AS smoothing))"
        for name, strength in smoothing.items()
    ]
    return f"concat({', '.join(hash_exprs)})"


def predict_naive_bayes(
    examples: DataFrame, smoothing: Mapping[str, float], target: str
) -> DataFrame:
    """Predict a two-digit code for every posting, training on ``label`` before the test period.

    ``examples`` has one row per posting and an array of distinct values for each column named in
    ``smoothing``. Postings with no known feature values get the most frequent label.
    """
    keys = [*POSTING_KEY, "is_test", "label"]
    examples = examples.withColumn("is_test", is_test_posting())
    examples = materialize(
        examples.selectExpr(*keys, f"{_hashed_features_sql(smoothing)} AS features")
    )
    is_training = "NOT is_test AND label IS NOT NULL"
    label_counts = dict(examples.filter(is_training).groupBy("label").count().collect())
    if not label_counts and not examples.isEmpty():
        raise InputError(
            f"no posting before {FIRST_TEST_YEAR} has a {target} to learn from"
        )
    priors = {
        label: count / sum(label_counts.values())
        for label, count in label_counts.items()
    } or {"0": 1.0}

    features = examples.selectExpr(*keys, "inline_outer(features)")
    log_likelihoods, scores = [], []
    for i, (label, prior) in enumerate(sorted(priors.items())):
        count_sql = f"sum(if(taught = {label!r}, count, 0))"
        log_likelihoods.append(
            F.expr(f"log1p({count_sql} / (smoothing * {prior}D)) AS for_{i}")
        )
        scores.append(
            f"(nvl(sum(for_{i}), 0) + {math.log(prior)}D AS score, {label!r} AS guess)"
        )
    training_label = F.expr("if(is_test, NULL, label) AS taught")
    counts = features.groupBy("feature", "smoothing", training_label).count()
    model = counts.groupBy("feature", "smoothing").agg(
        F.sum("count").alias("n"), *log_likelihoods
    )
    best_label = F.expr(f"greatest({', '.join(scores)}, NULL).guess").cast(
        examples.schema["label"].dataType
    )
    scored_features = left_join_skewed(features, model.drop("smoothing"), "feature")
    predictions = scored_features.groupBy(keys).agg(best_label.alias("guess"))
    return predictions.toDF(
        *POSTING_KEY, "is_test", f"{target}_known", f"{target}_predicted"
    )


def impute_occupations(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Predict the occupation family of every posting that has skills, from those skills alone."""
    label = F.min(F.when(is_well_formed_soc(F.col("soc")), F.col("soc2"))).alias(
        "label"
    )
    labels = (
        select_keyed_postings(postings, "soc", "soc2").groupBy(*POSTING_KEY).agg(label)
    )
    skill_features = (
        clean_skills(skills)
        .groupBy(*POSTING_KEY)
        .agg(*_collect_sets(OCCUPATION_SMOOTHING))
    )
    return predict_naive_bayes(
        labels.join(skill_features, list(POSTING_KEY)), OCCUPATION_SMOOTHING, "soc2"
    )


def impute_industries(postings: DataFrame) -> DataFrame:
    """Predict the sector of every posting from its employer, occupation family and state."""
    examples = (
        select_keyed_postings(postings, "naics2", *INDUSTRY_SMOOTHING)
        .groupBy(*POSTING_KEY)
        .agg(F.min("naics2").alias("label"), *_collect_sets(INDUSTRY_SMOOTHING))
    )
    return predict_naive_bayes(examples, INDUSTRY_SMOOTHING, "naics2")


def _select_top_family(
    counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Select the family with the largest ``n`` per group, breaking ties by ascending name."""
    top_family = F.expr(
        f"min_by(skill_family, (-round(n, 6), skill_family)) AS {output_col}"
    )
    return counts.filter("skill_family IS NOT NULL").groupBy(keys).agg(top_family)


def impute_skill_families(skills: DataFrame) -> DataFrame:
    """Predict each skill's family from the families of co-occurring skills.

    Each posting contributes one vote per skill, split evenly across the families in that posting,
    which avoids generating skill pairs. Family labels of held-out skills are excluded.
    """
    is_test = f"length(skill) % {TEST_SKILL_EVERY} = 0"
    skill_rows = clean_skills(skills, ["skill", "skill_family"])
    label_counts = materialize(
        skill_rows.groupBy("skill", "skill_family").agg(F.count("*").alias("n"))
    )
    # Append a NULL family with weight 1 so the same aggregation also counts each skill's postings.
    votes = materialize(
        skill_rows.withColumn("family", F.expr(f"if({is_test}, NULL, skill_family)"))
        .groupBy(*POSTING_KEY)
        .agg(
            F.collect_set("skill").alias("skills"),
            F.collect_set("family").alias("families"),
        )
        .withColumn("skill_family", F.expr("explode(concat(families, array(NULL)))"))
        .withColumn("skill", F.explode("skills"))
        .groupBy("skill", "skill_family")
        .agg(F.expr("sum(if(skill_family IS NULL, 1, 1 / size(families))) AS n"))
    )
    family_counts = (
        label_counts.filter(f"NOT {is_test}")
        .groupBy("skill_family")
        .agg(F.sum("n").alias("n"))
    )
    most_frequent_family = _select_top_family(family_counts, [], "family").scalar()
    return (
        votes.filter("skill_family IS NULL")
        .selectExpr("skill", "bigint(n) AS n_postings", f"{is_test} AS is_test")
        .join(
            _select_top_family(label_counts, ["skill"], "family_known"), "skill", "left"
        )
        .join(_select_top_family(votes, ["skill"], "family_predicted"), "skill", "left")
        .withColumn(
            "family_predicted", F.coalesce("family_predicted", most_frequent_family)
        )
    )
