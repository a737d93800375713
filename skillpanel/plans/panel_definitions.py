"""SQL definitions of the standard panel runs; see :mod:`skillpanel.definitions`."""

from collections.abc import Sequence

from skillpanel.definitions import with_cleaned_input_views, load_sql

_TO_2020 = "(t = 2007 OR t BETWEEN 2010 AND 2020)"
_TO_2023 = "(t = 2007 OR t BETWEEN 2010 AND 2023)"
_MAIN_RUN = f"{_TO_2020} AND soc2 <> '55' AND naics3 IS NOT NULL"
_AD_WAGES = """,
    avg(wage_a) AS wage_a_mean, stddev_samp(wage_a) AS wage_a_std,
    avg(wage_h) AS wage_h_mean, stddev_samp(wage_h) AS wage_h_std"""
_SURVEY_WAGES = """,
    avg(a_mean * emp_share) AS wage_a_weighted_mean,
    if(grouping(soc6) = 1, stddev_samp(a_mean * emp_share), NULL) AS wage_a_weighted_std,
    avg(h_mean * emp_share) AS wage_h_weighted_mean,
    if(grouping(soc6) = 1, stddev_samp(h_mean * emp_share), NULL) AS wage_h_weighted_std"""


def _build_panel_sql(
    dims: Sequence[str], postings: str, wages: str = "", extra: str = ""
) -> str:
    has_entity = " AND ".join(f"{dim} IS NOT NULL" for dim in dims)
    query = load_sql("skillpanel.plans", "panel_template").format(
        dims=", ".join(dims),
        has_entity=has_entity,
        postings=postings,
        wages=wages,
        extra=extra,
    )
    return with_cleaned_input_views(query)


PANEL_INDUSTRY_OCCUPATION = _build_panel_sql(
    ["naics3", "soc6"], f"FROM ads WHERE {_MAIN_RUN}"
)
PANEL_OCCUPATION = _build_panel_sql(["soc6"], f"FROM civilian_ads WHERE {_TO_2023}")
PANEL_EMPLOYER = _build_panel_sql(
    ["employer"], f"FROM ads WHERE {_TO_2020} AND employer IS NOT NULL"
)
PANEL_COUNTY = _build_panel_sql(
    ["fips"], f"FROM ads WHERE {_TO_2020} AND fips IS NOT NULL"
)
PANEL_OCCUPATION_TYPE = _build_panel_sql(
    ["occ_type"], f"FROM ads WHERE {_TO_2020} AND soc IS NOT NULL"
)
PANEL_INDUSTRY = _build_panel_sql(
    ["naics4"], f"FROM ads WHERE {_TO_2020} AND naics2 NOT IN (32, 92)"
)
PANEL_MONTHLY = _build_panel_sql(
    ["soc4"], f"SELECT * REPLACE (ym AS t) FROM civilian_ads WHERE {_TO_2020}"
)
PANEL_ADVERTISED_WAGES = _build_panel_sql(
    ["naics3", "soc6"], f"FROM paid_ads WHERE {_MAIN_RUN}", _AD_WAGES
)
PANEL_PREDICTED_WAGES = _build_panel_sql(
    ["naics3", "soc6"],
    f"""FROM ads JOIN estimates_1 USING (posting_id) JOIN estimates_2 USING (posting_id)
        WHERE {_MAIN_RUN}""",
)
PANEL_SURVEY_WAGES = _build_panel_sql(
    ["naics3", "soc6"],
    f"FROM paid_ads JOIN published_wages USING (soc, t) WHERE {_MAIN_RUN}",
    _AD_WAGES + _SURVEY_WAGES,
)
PANEL_FROM_FACT_TABLE = _build_panel_sql(
    ["naics2", "occ_type"],
    f"FROM ads WHERE {_TO_2023} AND soc IS NOT NULL AND naics3 IS NOT NULL",
)
PANEL_RELOAD = _build_panel_sql(["naics2", "soc2"], f"FROM ads WHERE {_MAIN_RUN}")
PANEL_RESUME = _build_panel_sql(
    ["soc2"],
    f"FROM civilian_ads WHERE {_TO_2020}",
    extra=", if(t <= 2014, 1, 2) AS attempt",
)
PANEL_YEAR_UPSERT = _build_panel_sql(
    ["naics2"],
    f"FROM ads WHERE {_TO_2023} AND naics3 IS NOT NULL",
    extra=", if(t < 2020, 1, 2) AS load_no",
)
