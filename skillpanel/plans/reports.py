"""Data quality reports on input that a job could not use."""

import logging

from pyspark.sql import DataFrame

from skillpanel.runtime import cached
from skillpanel.sources import files
from skillpanel.sources.delimited import write_tsv

log = logging.getLogger(__name__)


def write_report(findings: DataFrame, folder: str, name: str) -> None:
    """Overwrite a TSV report, and log a warning with its path if it is not empty."""
    with cached(findings):
        write_tsv(findings, folder, name)
        if count := findings.count():
            log.warning(
                "%d %s: see %s", count, name.replace("_", " "), files.join(folder, name)
            )
