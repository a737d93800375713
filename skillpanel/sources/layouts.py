"""Declared schemas of the zipped text files: header names, column names and types."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillpanel.functions.codes import industry_code
from skillpanel.functions.text import (
    known_number,
    known_text,
    non_empty,
    parse_digits,
    parse_number,
)


@dataclass(frozen=True)
class Field:
    """Mapping from a source header to an output column, with the parser for its values."""

    header: str
    column: str
    parse: Callable[[Column], Column] = known_text
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """Schema and read options for one archive type.

    ``member`` selects a file by name substring. If unset, the archive must contain exactly one file.
    """

    dataset: str
    fields: tuple[Field, ...]
    encoding: str = "latin-1"
    member: str | None = None

    def with_headers(self, **headers: str) -> "Layout":
        """Return a copy with supplier-specific header names for the given columns."""
        fields = [
            replace(f, header=headers.get(f.column, f.header)) for f in self.fields
        ]
        return replace(self, fields=tuple(fields))


def _parse_amount(text: Column) -> Column:
    return known_number(parse_number(text))


def _parse_flag(text: Column) -> Column:
    # Fast path: nearly every value is a plain 0 or 1, which needs no regex.
    number = F.when(text.isin("0", "1"), text.cast("double")).otherwise(
        parse_number(text)
    )
    return F.when(number.isin(0, 1), number.cast("int"))


POSTING_LAYOUT = Layout(
    "Main",
    (
        Field("JobId", "posting_id", parse_digits),
        Field("SOC", "soc"),
        Field("SOCName", "soc_name"),
        Field("Employer", "employer"),
        Field("Sector", "sector"),
        Field("SectorName", "sector_name"),
        Field("NAICS3", "naics3", industry_code),
        Field("NAICS4", "naics4", industry_code),
        Field("NAICS5", "naics5", industry_code),
        Field("NAICS6", "naics6", industry_code),
        Field("City", "city"),
        Field("State", "state_name"),
        Field("County", "county"),
        Field("FIPSState", "fips_state"),
        Field("FIPSCounty", "fips_county"),
        Field("FIPS", "fips"),
        Field("Lat", "lat", _parse_amount),
        Field("Lon", "lon", _parse_amount),
        Field("MSA", "msa"),
        Field("MSAName", "msa_name"),
        Field("MinSalary", "min_salary", _parse_amount, required=False),
        Field("MaxSalary", "max_salary", _parse_amount, required=False),
        Field("MinHrlySalary", "min_hourly", _parse_amount, required=False),
        Field("MaxHrlySalary", "max_hourly", _parse_amount, required=False),
    ),
)

SKILL_LAYOUT = Layout(
    "Skill",
    (
        Field("JobId", "posting_id", parse_digits),
        Field("Skill", "skill"),
        Field("SkillCluster", "skill_cluster"),
        Field("SkillClusterFamily", "skill_family"),
        Field("IsSpecialized", "is_specialized", _parse_flag, required=False),
        Field("IsBaseline", "is_baseline", _parse_flag, required=False),
        Field("IsSoftware", "is_software", _parse_flag, required=False),
    ),
)

# Releases up to 2011 flag occupation group rows in GROUP; later releases use OCC_GROUP.
WAGE_RELEASE_LAYOUT = Layout(
    "Wages",
    (
        Field("OCC_CODE", "occ_code", non_empty),
        Field("OCC_TITLE", "occ_title", non_empty),
        Field("GROUP", "grp", non_empty, required=False),
        Field("OCC_GROUP", "occ_group", non_empty, required=False),
        Field("TOT_EMP", "tot_emp", non_empty),
        Field("H_MEAN", "h_mean", non_empty),
        Field("A_MEAN", "a_mean", non_empty),
    ),
    encoding="utf-8-sig",
    member="national",
)
