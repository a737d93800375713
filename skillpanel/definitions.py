"""Reference DuckDB SQL queries that define each job's expected output.

Each query uses ordinary joins over the raw tables and is not optimized for scale. It lives in the
``sql`` directory next to the job's code, and the tests compare its result with the job's.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from a package."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def with_cleaned_input_views(query: str) -> str:
    """Prepend the definitions of the shared cleaned input views to a query that reads them."""
    return f"{load_sql('skillpanel', 'cleaned_inputs')}SELECT * FROM (\n{query})"


def definition(package: str, name: str) -> str:
    """Return a job's reference query as one statement over views named after the input tables."""
    return with_cleaned_input_views(load_sql(package, name))
