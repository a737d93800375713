"""Calibrate posting weights by iterative proportional fitting, also known as raking."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.postings import select_complete_postings
from skillpanel.operators.wages import in_survey_years, get_survey_employment

# Margin -> the column that its targets are proportional to, in fitting order.
MARGINS = {"naics2": "industry_size", "soc2": "employment"}


def _rake(cells: pd.DataFrame, iterations: int) -> pd.DataFrame:
    """Rake one year's contingency table, which has only a few hundred cells of two-digit codes."""
    targets = {
        margin: cells[size_col]
        * (cells["n"].sum() / cells.groupby(margin)[size_col].first().sum())
        for margin, size_col in MARGINS.items()
    }
    weighted_counts = cells["n"].astype(float)
    for _ in range(iterations):
        for margin, target in targets.items():
            weighted_counts *= target / weighted_counts.groupby(
                cells[margin]
            ).transform("sum")
    return cells[["t", "soc2", "naics2", "n"]].assign(
        weight=weighted_counts / cells["n"]
    )


def compute_posting_weights(
    postings: DataFrame, wage_survey: DataFrame, iterations: int = 20
) -> DataFrame:
    """A ``weight`` per year, occupation family and sector that makes years comparable.

    Weighted postings follow each year's surveyed employment by occupation family, and in every
    year the sector mix of all years together. Weights average 1 within a year.
    """
    employment = (
        get_survey_employment(wage_survey)
        .groupBy("t", F.substring("soc", 1, 2).alias("soc2"))
        .agg(F.sum("employment").alias("employment"))
        .where("employment > 0")
    )
    cells = (
        select_complete_postings(
            postings.where(in_survey_years()), "t", "soc2", "naics2"
        )
        .groupBy("t", "soc2", "naics2")
        .agg(F.count("*").alias("n"))
        .join(employment, ["t", "soc2"])
        .withColumn("industry_size", F.sum("n").over(Window.partitionBy("naics2")))
    )
    return cells.groupBy("t").applyInPandas(
        lambda year_cells: _rake(year_cells, iterations),
        "t int, soc2 string, naics2 bigint, n bigint, weight double",
    )
