"""Regressions of advertised log wages. Spark aggregates the normal equations in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.analysis.wages import select_positive_wages
from skillpanel.errors import InputError
from skillpanel.functions.periods import to_month_index
from skillpanel.functions.wages import is_valid_wage
from skillpanel.models.evaluation import FIRST_TEST_YEAR, is_test_posting
from skillpanel.operators.linear import MAX_DIRECT_UNKNOWNS, solve_least_squares
from skillpanel.operators.lookups import left_join_skewed
from skillpanel.operators.postings import POSTING_KEY, select_keyed_postings
from skillpanel.operators.skills import (
    build_baskets,
    clean_classified_skills,
    clean_skills,
)
from skillpanel.runtime import materialize, materialize_with_metrics

# Ridge penalty per predictor kind. Predictors with rarer values are regularized more strongly.
PREDICTOR_PENALTIES = {
    "intercept": 0,
    "trend": 1,
    "soc2": 1,
    "soc6": 3,
    "naics2": 10,
    "fips_state": 10,
    "msa": 50,
    "skill_family": 20,
    "skill_cluster": 50,
}
EMPLOYER_PENALTY = 5


def _terms_sql(value_sql: str = "1D") -> str:
    """Build SQL that converts ``labels``, an array of (kind, text) structs, to hashed model terms."""
    return f"transform(labels, label -> struct(xxhash64(label) AS term, {value_sql} AS value))"


def _label_sql(kind: str, text_sql: str) -> str:
    return f"struct('{kind}' AS kind, string({text_sql}) AS text)"


def _label_array_sql(kind: str, array_col: str) -> str:
    return (
        f"transform(coalesce({array_col}, array()), item -> {_label_sql(kind, 'item')})"
    )


def fit_fixed_effects(
    postings: DataFrame, max_direct_unknowns: int = MAX_DIRECT_UNKNOWNS
) -> DataFrame:
    """Fit log wage as employer effect + occupation effect + year effect, by exact least squares.

    There can be millions of employers, so their effects are absorbed (Frisch-Waugh-Lovell):
    demeaning within each employer leaves only occupation and year effects to solve for. Each
    employer's effect is then its mean residual.
    """
    keys = ["employer_clean", "soc6", "t"]
    cells = materialize(
        select_positive_wages(postings, *keys)
        .groupBy(keys)
        .agg(F.expr("count(*) AS n"), F.expr("avg(ln(wage_a)) AS log_wage_mean"))
        .selectExpr(
            "*", "xxhash64('soc6', soc6) AS occupation", "xxhash64('t', t) AS year"
        )
    )
    observations = cells.selectExpr(
        "transform(array(occupation, year), term -> struct(term AS term, 1D AS value)) AS terms",
        "log_wage_mean AS response",
        "double(n) AS weight",
    )
    # Each cell is exploded into two terms; the factors of 2 correct for the double counting.
    employer_sums = (
        cells.withColumn("term", F.explode(F.array("occupation", "year")))
        .groupBy("employer_clean", "term")
        .agg(F.expr("double(sum(n)) AS value"), F.expr("sum(n * log_wage_mean) AS pay"))
        .groupBy("employer_clean")
        .agg(
            F.expr("collect_list(struct(term, value)) AS terms"),
            F.expr("sum(pay) / 2 AS response"),
            F.expr("-2 / sum(value) AS weight"),
        )
    )
    within_employers = observations.unionByName(employer_sums.drop("employer_clean"))
    effects = solve_least_squares(
        within_employers, max_direct_unknowns=max_direct_unknowns
    )

    for factor in ("occupation", "year"):
        cells = cells.join(effects.toDF(factor, f"{factor}_effect"), factor, "left")
    cells = cells.fillna(0.0, ["occupation_effect", "year_effect"])
    residual = "(log_wage_mean - occupation_effect - year_effect)"
    employer_effects = cells.groupBy("employer_clean").agg(
        F.expr(f"sum(n * {residual}) / sum(n) AS employer_effect")
    )
    effect_cols = ["employer_effect", "occupation_effect", "year_effect"]
    return cells.join(employer_effects, "employer_clean").selectExpr(
        *keys,
        "n",
        "log_wage_mean",
        f"{' + '.join(effect_cols)} AS fitted",
        *effect_cols,
    )


def estimate_skill_prices(
    postings: DataFrame, skills: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Ridge regression of log pay on skill clusters, occupation family and year.

    A term's ``multiplier`` is the factor by which it raises pay, all other terms being equal.
    """
    wages = (
        select_positive_wages(postings, "soc2", "t")
        .groupBy(*POSTING_KEY, "soc2", "t")
        .agg(F.expr("count(*) AS weight"), F.expr("avg(ln(wage_a)) AS response"))
    )
    clusters = build_baskets(
        clean_classified_skills(skills, "skill_cluster"), "skill_cluster"
    )
    base_labels = ", ".join(
        [
            _label_sql("intercept", "''"),
            _label_sql("soc2", "soc2"),
            _label_sql("year", "t"),
        ]
    )
    cluster_labels = _label_array_sql("cluster", "items")
    observations = materialize(
        wages.join(clusters, list(POSTING_KEY), "left").selectExpr(
            "weight",
            "response",
            f"concat(array({base_labels}), {cluster_labels}) AS labels",
        )
    )
    terms = (
        observations.withColumn("label", F.explode("labels"))
        .groupBy("label")
        .agg(F.sum("weight").alias("n"))
        .withColumn("term", F.xxhash64("label"))
    )
    coefficients = solve_least_squares(
        observations.withColumn("terms", F.expr(_terms_sql())),
        terms.filter("label.kind <> 'intercept'").withColumn("penalty", F.lit(penalty)),
    )
    return terms.join(coefficients, "term").selectExpr(
        "label.kind AS term_kind",
        "label.text AS term",
        "n",
        "exp(coefficient) AS multiplier",
    )


def _build_posting_features(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Build one row per posting with its observed wage, employer, month and feature ``labels``."""
    code_cols = ["soc2", "soc6", "naics2", "fips_state", "msa"]
    skill_cols = ["skill_family", "skill_cluster"]
    annual, hourly = F.col("wage_a"), F.col("wage_h")
    valid_wage = F.when(is_valid_wage(annual, hourly) & (annual > 0), annual)
    posting_features = (
        select_keyed_postings(
            postings, *code_cols, "employer_clean", "wage_a", "wage_h"
        )
        .groupBy(*POSTING_KEY)
        .agg(
            F.avg(valid_wage).alias("wage_known"),
            *[
                F.expr(f"min({name}) AS {name}")
                for name in (*code_cols, "employer_clean")
            ],
        )
    )
    skill_features = (
        clean_skills(skills, skill_cols)
        .groupBy(*POSTING_KEY)
        .agg(*[F.expr(f"collect_set({name}) AS {name}") for name in skill_cols])
    )
    base_labels = [_label_sql(kind, "''") for kind in ("intercept", "trend")]
    scalar_labels = ", ".join(
        base_labels + [_label_sql(name, name) for name in code_cols]
    )
    array_labels = [_label_array_sql(name, name) for name in skill_cols]
    return posting_features.join(skill_features, list(POSTING_KEY), "left").select(
        *POSTING_KEY,
        is_test_posting().alias("is_test"),
        "wage_known",
        "employer_clean",
        (to_month_index(F.col("ym")) / 12 - FIRST_TEST_YEAR).alias("years"),
        F.expr(f"concat(array({scalar_labels}), {', '.join(array_labels)}) AS labels"),
    )


def predict_wages(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Predict each posting's annual wage from occupation, industry, location, skills and employer.

    A ridge regression with a linear trend extrapolates wages to later years. Each employer's mean
    residual, shrunk towards zero, is then added. Values unseen in training contribute nothing.
    """
    is_training = "NOT is_test AND wage_known < double('inf')"
    features, metrics = materialize_with_metrics(
        _build_posting_features(postings, skills),
        rows="count(*)",
        training=f"count_if({is_training})",
    )
    if metrics["rows"] and not metrics["training"]:
        raise InputError(
            f"no posting before {FIRST_TEST_YEAR} advertises pay to learn from"
        )
    value_sql = "if(label.kind = 'trend', years, 1)"
    train_df = features.filter(is_training).withColumn("response", F.log("wage_known"))
    penalty_entries = ", ".join(
        f"'{kind}', {penalty}" for kind, penalty in PREDICTOR_PENALTIES.items()
    )
    labels = train_df.selectExpr("explode(labels) AS label").distinct()
    coefficients = solve_least_squares(
        train_df.selectExpr(
            f"{_terms_sql(value_sql)} AS terms", "response", "1 AS weight"
        ),
        labels.selectExpr(
            "xxhash64(label) AS term", f"map({penalty_entries})[label.kind] AS penalty"
        ),
    )

    passthrough_cols = [*POSTING_KEY, "is_test", "wage_known"]
    fitted = materialize(
        features.withColumn("label", F.explode("labels"))
        .withColumns({"term": F.xxhash64("label"), "value": F.expr(value_sql)})
        .join(coefficients, "term")
        .groupBy(*passthrough_cols, "employer_clean")
        .agg(F.expr("sum(value * coefficient) AS log_wage"))
    )
    residual = f"if({is_training}, ln(wage_known) - log_wage, NULL)"
    employer_premiums = fitted.groupBy("employer_clean").agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"sum({residual}) / (count_if({is_training}) + {EMPLOYER_PENALTY}) AS premium"
        ),
    )
    return left_join_skewed(fitted, employer_premiums, "employer_clean").selectExpr(
        *passthrough_cols, "exp(log_wage + coalesce(premium, 0)) AS wage_predicted"
    )
