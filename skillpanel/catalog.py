"""Registry of batch jobs by name. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skillpanel.analysis import jobs as analysis_jobs
from skillpanel.audits import jobs as audit_jobs
from skillpanel.models import jobs as model_jobs
from skillpanel.plans import panel_jobs, table_jobs

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (panel_jobs, table_jobs, audit_jobs, analysis_jobs, model_jobs)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
