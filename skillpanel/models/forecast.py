"""Forecast each skill cluster's monthly demand as its share of forecast total postings.

Per-cluster counts are too noisy to estimate seasonality, so seasonality and growth are estimated
from the total. Only a level and a damped trend are fitted per cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.analysis.trends import compute_monthly_cluster_demand
from skillpanel.functions.periods import from_month_index

HALF_LIFE_MONTHS = 18
# Prior standard deviation of the monthly drift in a cluster's log share.
SHARE_DRIFT = 0.01


def forecast_totals(totals: dict[int, int], months: range) -> np.ndarray:
    """Forecast a monthly series from its median yearly growth, seasonality and recent level.

    Medians make the forecast robust to downturns of a few months. Missing months are allowed.
    """
    past_months = np.array(sorted(totals))
    log_totals = np.log([totals[month] for month in past_months])
    yoy_growth = [
        np.log(totals[month] / totals[month - 12])
        for month in past_months
        if month - 12 in totals
    ]
    growth = np.median(yoy_growth[-60:]) / 12 if yoy_growth else 0.0
    detrended = log_totals - growth * (past_months - months[0])
    years = past_months // 12
    deviations = detrended - np.array(
        [detrended[years == year].mean() for year in years]
    )
    by_month = [deviations[past_months % 12 == month] for month in range(12)]
    seasonality = np.array(
        [np.median(values) if len(values) > 1 else 0.0 for values in by_month]
    )
    level = (detrended - seasonality[past_months % 12])[-12:].mean()
    future_months = np.array(months)
    return np.exp(
        level + growth * (future_months - months[0]) + seasonality[future_months % 12]
    )


def _fit_share_models(
    history: DataFrame, totals: dict[int, int], start_month: int
) -> DataFrame:
    """Model each cluster's share of postings as ``share * exp(drift * (month - centre))``.

    The drift is estimated by one Newton step of a Poisson regression that down-weights older
    months. A normal prior shrinks it towards zero for small clusters.
    """
    past_months = np.array(sorted(totals))
    weights = 0.5 ** ((start_month - past_months) / HALF_LIFE_MONTHS) * [
        totals[month] for month in past_months
    ]
    centre = np.average(past_months, weights=weights)
    variance = np.average((past_months - centre) ** 2, weights=weights)
    weighted_count = f"pow(0.5, ({start_month} - month) / {HALF_LIFE_MONTHS}) * n"
    return history.groupBy("skill_cluster").agg(
        F.expr(f"sum({weighted_count}) / {weights.sum()}D AS share"),
        F.expr(
            f"""sum({weighted_count} * (month - {centre}D))
                / (sum({weighted_count}) * {variance}D + {SHARE_DRIFT**-2}D) AS drift"""
        ),
        F.expr(f"{centre}D AS centre"),
    )


def forecast_cluster_demand(skills: DataFrame, year: int) -> DataFrame:
    """Forecast monthly demand for ``year`` from earlier data, with actual and prior-year counts.

    The forecast is the median of a Poisson count, which minimizes the expected absolute error.
    """
    months = range(year * 12, year * 12 + 12)
    monthly = compute_monthly_cluster_demand(skills)
    counts = monthly.filter("skill_cluster IS NOT NULL")
    is_past = F.col("month") < months[0]
    # Collects only one row per month. The fallback is safe: no history means no clusters to forecast.
    past_totals = (
        monthly.filter(is_past).filter("skill_cluster IS NULL").select("month", "n")
    )
    totals = dict(past_totals.collect()) or {months[0] - 1: 1}

    total_forecast = pa.table(
        {"month": list(months), "total": forecast_totals(totals, months)}
    )
    expected_count = "(total * share * exp(drift * (month - centre)))"
    prior_year_counts = counts.selectExpr(
        "skill_cluster", "month + 12 AS month", "n AS n_year_before"
    )
    return (
        _fit_share_models(counts.filter(is_past), totals, months[0])
        .withColumn("month", F.expr(f"explode(sequence({months[0]}, {months[-1]}))"))
        .join(skills.sparkSession.createDataFrame(total_forecast), "month")
        .join(counts, ["skill_cluster", "month"], "left")
        .join(prior_year_counts, ["skill_cluster", "month"], "left")
        .withColumn("ym", from_month_index(F.col("month")))
        .selectExpr(
            "skill_cluster",
            "ym",
            "coalesce(n, 0) AS n_actual",
            "coalesce(n_year_before, 0) AS n_year_before",
            f"double(floor({expected_count} + 1 - ln(2))) AS n_forecast",
        )
    )
