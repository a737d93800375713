"""Evaluate predictions on held-out rows.

A predictions DataFrame needs the columns ``is_test``, ``<target>_known`` and ``<target>_predicted``.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skillpanel.runtime import cached
from skillpanel.sources.delimited import write_tsv

log = logging.getLogger(__name__)

# Split by time to match how the models are used: test postings are later than all training data.
FIRST_TEST_YEAR = 2021


def is_test_posting() -> Column:
    """Return whether a posting's month falls in the held-out test period."""
    return F.col("ym") >= FIRST_TEST_YEAR * 100


def _report_metric(
    predictions: DataFrame, target: str, output_dir: str, metric_sql: str
) -> Row:
    test_df = predictions.filter(f"is_test AND {target}_known IS NOT NULL")
    with cached(test_df.selectExpr("count(*) AS n_tested", metric_sql)) as metrics:
        write_tsv(metrics, output_dir, f"{target}_test_score")
        result = metrics.first()
    log.info("held-out score for %s: %s", target, result.asDict())
    return result


def report_accuracy(predictions: DataFrame, target: str, output_dir: str) -> Row:
    """Write, log and return the classification accuracy on held-out rows."""
    metric_sql = f"avg(int({target}_known = {target}_predicted)) AS accuracy"
    return _report_metric(predictions, target, output_dir, metric_sql)


def report_log_error(predictions: DataFrame, target: str, output_dir: str) -> Row:
    """Write, log and return the log-scale RMSE on held-out rows."""
    metric_sql = (
        f"sqrt(avg(pow(ln({target}_predicted / {target}_known), 2))) AS log_rmse"
    )
    return _report_metric(predictions, target, output_dir, metric_sql)
