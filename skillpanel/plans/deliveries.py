"""Jobs that read zipped deliveries: ingestion, redelivery handling, and end-to-end panel runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpanel.errors import InputError
from skillpanel.functions.periods import format_month
from skillpanel.operators.skills import clean_skills, mark_cleaned
from skillpanel.plans.config import PanelConfig
from skillpanel.plans.panel import (
    NO_WAGE_SOURCES,
    WageSources,
    get_input_columns,
    get_report_folder,
    run_panel,
)
from skillpanel.plans.panel_store import PanelStore
from skillpanel.plans.panel_tables import Panel
from skillpanel.plans.reports import write_report
from skillpanel.runtime import materialize, materialize_with_metrics, run_concurrently
from skillpanel.sources.archives import (
    Unpacked,
    get_first_archive_per_month,
    list_monthly_archives,
    unpack_archives,
)
from skillpanel.sources.layouts import POSTING_LAYOUT, SKILL_LAYOUT, Layout
from skillpanel.sources.tables import store_table
from skillpanel.sources.unzip import SOUND
from skillpanel.sources.versioned import VersionedTable

FEED_MONTH_KEY = ["feed", "ym"]


def _unpack_first_deliveries(deliveries: DataFrame, layout: Layout) -> Unpacked:
    return unpack_archives(
        get_first_archive_per_month(list_monthly_archives(deliveries, layout)), layout
    ).checkpointed()


def _write_by_month(
    rows: DataFrame, source: Unpacked, output_dir: str, table_name: str
) -> DataFrame:
    writes = [
        partial(store_table, rows, output_dir, f"{table_name}.parquet", ["ym"]),
        partial(
            store_table, source.quarantine(), output_dir, f"{table_name}_quarantine"
        ),
    ]
    return run_concurrently(rows.sparkSession, writes)[0]


def ingest_postings(
    deliveries: DataFrame, output_dir: str, layout: Layout = POSTING_LAYOUT
) -> DataFrame:
    """Unpack each feed month's first posting archive into the typed table ``postings``.

    Invalid archives and records with extra fields are written to ``postings_quarantine``.
    """
    unpacked = _unpack_first_deliveries(deliveries, layout)
    rows = unpacked.records().selectExpr(
        *FEED_MONTH_KEY, *[field.column for field in layout.fields]
    )
    return _write_by_month(rows, unpacked, output_dir, "postings")


def ingest_skills(
    deliveries: DataFrame, output_dir: str, layout: Layout = SKILL_LAYOUT
) -> DataFrame:
    """Unpack each feed month's first skill archive into the cleaned table ``posting_skills``.

    The skill type flags are null if missing from an archive. Invalid archives and records with
    extra fields are written to ``posting_skills_quarantine``.
    """
    unpacked = _unpack_first_deliveries(deliveries, layout)
    flag_cols = [field.column for field in layout.fields if not field.required]
    rows = mark_cleaned(clean_skills(unpacked.records(), keep=["feed", *flag_cols]))
    reordered = rows.select(*rows.drop(*flag_cols).columns, *flag_cols)
    return _write_by_month(reordered, unpacked, output_dir, "posting_skills")


def ingest_deliveries(
    deliveries: DataFrame,
    output_dir: str,
    layouts: tuple[Layout, Layout] = (POSTING_LAYOUT, SKILL_LAYOUT),
) -> list[DataFrame]:
    """Ingest postings and skills concurrently and return both stored tables."""
    steps = [
        partial(step, deliveries, output_dir, layout)
        for step, layout in zip((ingest_postings, ingest_skills), layouts)
    ]
    return run_concurrently(deliveries.sparkSession, steps)


def find_skipped_months(postings: Unpacked, skills: Unpacked) -> DataFrame:
    """Return feed months with a missing or invalid posting or skill archive, with both statuses."""
    statuses = [
        unpacked.verdicts().selectExpr(*FEED_MONTH_KEY, f"status AS {name}")
        for unpacked, name in ((postings, "posting_archive"), (skills, "skill_archive"))
    ]
    joined = statuses[0].join(statuses[1], FEED_MONTH_KEY, "full").fillna("missing")
    return joined.filter(f"posting_archive <> '{SOUND}' OR skill_archive <> '{SOUND}'")


def _require_skill_archives(
    posting_archives: DataFrame, skill_archives: DataFrame
) -> None:
    unmatched = posting_archives.join(skill_archives, FEED_MONTH_KEY, "left_anti")
    labels = unmatched.select(
        F.concat_ws(" ", "feed", format_month(F.col("ym"))).alias("month")
    )
    if examples := [row.month for row in labels.distinct().orderBy("month").take(5)]:
        raise InputError(
            f"postings were delivered without a skill archive: {', '.join(examples)}"
        )


def run_panel_from_archives(
    deliveries: DataFrame,
    config: PanelConfig,
    output_dir: str,
    wages: WageSources = NO_WAGE_SOURCES,
    strict: bool = False,
    layouts: tuple[Layout, Layout] = (POSTING_LAYOUT, SKILL_LAYOUT),
) -> Panel:
    """Build and write the eight panel tables from zipped deliveries.

    A feed month is used only if its first posting archive and its first skill archive are both
    valid; skipped months are reported. With ``strict``, a missing skill archive raises instead.
    """
    spark = deliveries.sparkSession
    archive_listings = [
        list_monthly_archives(deliveries, layout, config.file_months)
        for layout in layouts
    ]
    if strict:
        _require_skill_archives(*archive_listings)
    scans = [
        unpack_archives(
            get_first_archive_per_month(archives),
            layout,
            config.max_records_per_archive,
        )
        for archives, layout in zip(archive_listings, layouts)
    ]
    postings, skills = run_concurrently(spark, [scan.checkpointed for scan in scans])

    skipped_months = materialize(find_skipped_months(postings, skills))
    skipped_keys = skipped_months.select(FEED_MONTH_KEY)
    posting_rows = postings.without(skipped_keys).records(
        get_input_columns(config, wages)
    )
    skill_rows = skills.without(skipped_keys).records()
    quarantined = postings.quarantine().unionByName(skills.quarantine())
    report_dir = get_report_folder(output_dir, config)
    steps = [
        partial(run_panel, posting_rows, skill_rows, config, output_dir, wages),
        partial(write_report, skipped_months, report_dir, "feed_months_left_out"),
        partial(store_table, quarantined, report_dir, "quarantine"),
    ]
    return run_concurrently(spark, steps)[0]


def revise_panel_for_redeliveries(
    deliveries: DataFrame,
    config: PanelConfig,
    output_dir: str,
    layouts: tuple[Layout, Layout] = (POSTING_LAYOUT, SKILL_LAYOUT),
) -> DataFrame:
    """Load the panel from the earliest valid deliveries, update to the latest, and report changes.

    Only years with a redelivery are recomputed. An invalid archive never replaces existing data.
    """
    spark = deliveries.sparkSession
    scans = [
        unpack_archives(
            list_monthly_archives(deliveries, layout, config.file_months), layout
        )
        for layout in layouts
    ]
    postings, skills = run_concurrently(spark, [scan.checkpointed for scan in scans])
    version_key = "struct(modified_at, file_path)"
    versions, redelivery_metrics = materialize_with_metrics(
        postings.verdicts()
        .unionByName(skills.verdicts())
        .filter(F.col("status") == SOUND)
        .groupBy(*FEED_MONTH_KEY, "dataset")
        .agg(
            F.expr(f"min({version_key}).file_path AS old"),
            F.expr(f"max({version_key}).file_path AS new"),
        )
        .withColumn("n_datasets", F.count("*").over(Window.partitionBy(FEED_MONTH_KEY)))
        .filter("n_datasets = 2"),
        years="collect_set(if(old = new, NULL, int(ym DIV 100)))",
    )

    def read_version(version_col: str) -> tuple[DataFrame, DataFrame]:
        paths = versions.selectExpr(f"{version_col} AS file_path")
        return (
            postings.only(paths).records(get_input_columns(config)),
            skills.only(paths).records(),
        )

    store = PanelStore(spark, output_dir, config)
    load_no = store.next_load_no()
    store.load(*read_version("old"), config.years, load_no)
    changes = store.revise(
        *read_version("new"), sorted(redelivery_metrics["years"]), load_no + 1
    )
    return store_table(changes, get_report_folder(output_dir, config), "revisions")


class SkillRecordStore:
    """Incrementally updated skill records from the latest valid archive of each feed month.

    A ledger tracks every processed archive. It is committed after the records, so an interrupted
    merge can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.records = VersionedTable(spark, folder, "skill_records", ["ym"])
        self.ledger = VersionedTable(spark, folder, "skill_archive_ledger")

    def merge(self, deliveries: DataFrame, layout: Layout = SKILL_LAYOUT) -> None:
        """Unpack unprocessed archives and overwrite only the affected month partitions."""
        archives = list_monthly_archives(deliveries, layout)
        if self.ledger.exists():
            archives = archives.join(
                self.ledger.read(), ["file_path", "modified_at"], "left_anti"
            )
            if archives.isEmpty():
                return
        unpacked = unpack_archives(archives, layout).checkpointed()
        new_entries = unpacked.verdicts().select(
            *FEED_MONTH_KEY, "file_path", "modified_at", "status"
        )
        ledger = (
            new_entries.unionByName(self.ledger.read())
            if self.ledger.exists()
            else new_entries
        )
        version_key = [*FEED_MONTH_KEY, "file_path", "modified_at"]
        latest = _get_latest_valid_archives(ledger).select(version_key)
        archives_to_load = materialize(
            latest.join(new_entries, version_key, "left_semi")
        )

        months = [row.ym for row in archives_to_load.select("ym").distinct().collect()]
        rows = clean_skills(
            unpacked.only(archives_to_load).records(), keep=["feed", "file_path"]
        )
        if self.records.exists():
            unchanged_rows = self.records.read(months).join(
                archives_to_load, FEED_MONTH_KEY, "left_anti"
            )
            rows = rows.unionByName(unchanged_rows)
        self.records.replace(mark_cleaned(rows), months)
        self.ledger.replace(ledger)

    def summary(self) -> DataFrame:
        """Return each stored feed month's archive and valid version, record and posting counts."""
        counts = (
            self.records.read()
            .groupBy(*FEED_MONTH_KEY, "file_path")
            .agg(
                F.expr("count(*) AS n_records"),
                F.expr("count(DISTINCT posting_id) AS n_postings"),
            )
        )
        versions = _get_latest_valid_archives(self.ledger.read()).select(
            *FEED_MONTH_KEY, "n_versions"
        )
        return counts.join(versions, FEED_MONTH_KEY).select(
            *FEED_MONTH_KEY, "file_path", "n_versions", "n_records", "n_postings"
        )


def _get_latest_valid_archives(ledger: DataFrame) -> DataFrame:
    latest = (
        ledger.filter(F.col("status") == SOUND)
        .groupBy(FEED_MONTH_KEY)
        .agg(
            F.expr("max(struct(modified_at, file_path)) AS latest"),
            F.expr("count(*) AS n_versions"),
        )
    )
    return latest.select(*FEED_MONTH_KEY, "latest.*", "n_versions")


def get_earliest_deliveries(archives: DataFrame) -> DataFrame:
    """Return the earliest archive of each feed month by modification time."""
    earliest_path = F.expr("min(struct(modified_at, file_path)).file_path AS file_path")
    paths = archives.groupBy(FEED_MONTH_KEY).agg(earliest_path).select("file_path")
    return archives.join(paths, "file_path", "left_semi")
