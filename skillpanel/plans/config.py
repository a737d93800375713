"""Configuration for a panel run."""

from dataclasses import dataclass, replace

from skillpanel.errors import InputError
from skillpanel.functions.codes import MILITARY_SOC2

YEARLY = "y"
MONTHLY = "m"
ALL_MONTHS = tuple(range(1, 13))

# Maps each dimension to its data type and the column that must be non-null when it is selected.
DIMENSIONS = {
    "soc": ("string", "soc"),
    "soc_name": ("string", "soc"),
    "soc2": ("string", "soc"),
    "soc4": ("string", "soc"),
    "soc6": ("string", "soc"),
    "occ_type": ("string", "occ_type"),
    "naics2": ("bigint", "naics3"),
    "naics3": ("bigint", "naics3"),
    "naics4": ("bigint", "naics3"),
    "naics5": ("bigint", "naics3"),
    "naics6": ("bigint", "naics3"),
    "employer": ("string", "employer"),
    "employer_clean": ("string", "employer_clean"),
    "employer_group": ("string", "employer_group"),
    "fips": ("string", "fips"),
    "fips_state": ("string", "fips"),
    "fips_county": ("string", "fips"),
    "sector": ("string", None),
    "sector_name": ("string", None),
    "city": ("string", None),
    "state_name": ("string", None),
    "county": ("string", None),
    "msa": ("string", None),
    "msa_name": ("string", None),
    "lat": ("double", None),
    "lon": ("double", None),
}
# Dimension aliases, accepted as input and used in folder names.
DIMENSION_SHORT_NAMES = {"employer": "firm", "state_name": "state"}


def get_delivered_years(last_year: int) -> tuple[int, ...]:
    """Return the years with complete deliveries: 2007, then 2010 through ``last_year``."""
    return (2007, *range(2010, last_year + 1))


@dataclass(frozen=True)
class PanelConfig:
    """Grouping dimensions and posting filters for a panel.

    An occupation dimension drops postings without a code and those in ``exclude_soc2``; an
    industry dimension does the same with ``exclude_naics2``. Period totals therefore depend on
    the dimensions. ``last_month`` (yyyymm) sets an inclusive cutoff for a partially delivered year.
    """

    dims: tuple[str, ...] = ("naics3", "soc6")
    grain: str = YEARLY
    years: tuple[int, ...] = get_delivered_years(2020)
    months: tuple[int, ...] = ALL_MONTHS
    last_month: int | None = None
    exclude_soc2: tuple[str, ...] = (MILITARY_SOC2,)
    exclude_naics2: tuple[int, ...] = ()
    ad_wages: bool = False
    strip_employer_controls: bool = False
    max_records_per_archive: int | None = None
    table_prefix: str = ""

    def __post_init__(self):
        full_names = {short: full for full, short in DIMENSION_SHORT_NAMES.items()}
        object.__setattr__(
            self, "dims", tuple(full_names.get(dim, dim) for dim in self.dims)
        )
        if unknown := [dim for dim in self.dims if dim not in DIMENSIONS]:
            raise InputError(
                f"unknown dimensions {unknown}; choose from {', '.join(DIMENSIONS)}"
            )
        if not self.dims or len(set(self.dims)) < len(self.dims):
            raise InputError("name at least one dimension, and each only once")
        if self.grain not in (YEARLY, MONTHLY):
            raise InputError(
                f"the grain is '{YEARLY}' or '{MONTHLY}', not {self.grain!r}"
            )
        if not set(self.months) <= set(ALL_MONTHS):
            raise InputError(f"months run from 1 to 12, got {list(self.months)}")

    def for_debugging(self) -> "PanelConfig":
        """Return a debug config: four months, 10,000 records per archive, ``test_`` table prefix."""
        return replace(
            self,
            years=(2015, 2017),
            months=(1, 2),
            strip_employer_controls=True,
            max_records_per_archive=10_000,
            table_prefix="test_",
        )

    @property
    def file_months(self) -> list[int]:
        """The months to read, as yyyymm."""
        months = {year * 100 + month for year in self.years for month in self.months}
        return sorted(
            ym for ym in months if self.last_month is None or ym <= self.last_month
        )

    @property
    def required(self) -> list[str]:
        """The cleaned columns that must be non-null for a posting to be kept."""
        return sorted({DIMENSIONS[dim][1] for dim in self.dims} - {None})

    @property
    def folder_name(self) -> str:
        """The output folder name, such as ``naics3_soc6_y`` or ``firm_y_wage``."""
        parts = [DIMENSION_SHORT_NAMES.get(dim, dim) for dim in self.dims] + [
            self.grain
        ]
        return "_".join(parts + ["wage"] if self.ad_wages else parts)
