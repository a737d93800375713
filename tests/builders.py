"""Build small input tables and archives for tests. All names and values are synthetic."""

import io
import re
import zipfile
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skillpanel.sources.layouts import POSTING_LAYOUT, SKILL_LAYOUT
from skillpanel.sources.tables import SCHEMAS

POSTING_HEADER = [field.header for field in POSTING_LAYOUT.fields]
SKILL_HEADER = [field.header for field in SKILL_LAYOUT.fields if field.required]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name, rows):
    """Build the named input table from dicts, filling missing columns with null."""
    columns = re.findall(r"(\w+) ([\w<>]+)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(col, _ARROW_TYPES[dtype]) for col, dtype in columns])
    )


def make_df(spark, name, rows):
    """Like :func:`make_arrow_table`, but return a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write all input tables to a folder, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def make_posting(posting_id, ym=201501, soc="15-1132", naics3="511", **extra_cols):
    """Build a raw posting row."""
    return {
        "posting_id": posting_id,
        "ym": ym,
        "soc": soc,
        "naics3": naics3,
        **extra_cols,
    }


def skill(posting_id, name, cluster=None, family=None, ym=201501, **extra_cols):
    """Build a raw skill row."""
    skill_cols = {"skill": name, "skill_cluster": cluster, "skill_family": family}
    return {"posting_id": posting_id, "ym": ym, **skill_cols, **extra_cols}


def make_zip(members, encoding="latin-1", compression=zipfile.ZIP_DEFLATED):
    """Build zip file bytes from a mapping of member name to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode(encoding))
    return buffer.getvalue()


def make_tsv(*records):
    """Format records as tab-separated lines without quoting."""
    return "".join("\t".join(map(str, record)) + "\n" for record in records)


def make_posting_archive(*records, header=POSTING_HEADER):
    """Build a posting archive from dicts keyed by header name; missing fields default to ``na``."""
    lines = [[record.get(name, "na") for name in header] for record in records]
    return make_zip({"postings.txt": make_tsv(header, *lines)})


def make_skill_archive(*records, header=SKILL_HEADER):
    """Build a skill archive from (id, skill, cluster, family) tuples."""
    return make_zip({"skills.txt": make_tsv(header, *records)})


def make_delivery(path, content, day=1):
    """Build a row of the deliveries table."""
    modified_at = datetime(2024, 1, day, tzinfo=timezone.utc)
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def _make_edge_case_rows():
    nan = float("nan")
    hot_key_cols = {
        "employer": "Hotco, Inc.",
        "msa": "1",
        "sector": "51",
        "fips": "1001",
        "naics4": "5112",
    }
    skill_names = [
        "\t",
        "n\ta",
        "Na",
        " padded ",
        'say "hi"',
        "back\\slash",
        "É\x85",
        "\U0001f600",
        "Ａ",
    ]
    employers = [
        "\n",
        ", Inc.",
        "Inc.",
        ' "A"\r\nB\t',
        "#1 Co. Ltd",
        "\U0001f600",
        "Ａ",
        "NULL",
    ]
    soc_codes = [
        "-",
        "--11",
        "11",
        " 15-1132",
        "15-1132\n",
        "151132",
        "55-1011",
        "33-1011",
        "+5-1000",
    ]
    naics_codes = [
        "511\n",
        "0511",
        "511.00",
        "5",
        "0",
        "1234567890",
        "٥١١",
        "-511",
        "511.0",
    ]
    salary_ranges = [
        (0.0, 0.0),
        (nan, 5e4),
        (-999.0, 7e4),
        (-4e4, None),
        (9e4, 1e4),
        (0.1, 0.1),
        (-1.0, 1.0),
    ]
    return {
        "postings": [
            *[make_posting(7, 201703, min_salary=50_000.1, **hot_key_cols)] * 300,
            make_posting(7, 201703, "11-1021", min_salary=9e4, **hot_key_cols),
            make_posting(7, 201704, min_salary=6e4, min_hourly=0.0, **hot_key_cols),
            make_posting(7, 201801, max_salary=6e4, max_hourly=30.0, **hot_key_cols),
            *[
                make_posting(i, 201703, min_salary=1e4, **hot_key_cols)
                for i in (None, -999, -5, 0, 2**63 - 1)
            ],
            *[
                make_posting(10 + i, employer=name, msa="1")
                for i, name in enumerate(employers)
            ],
            *[
                make_posting(20 + i, soc=soc, min_salary=4e4, **hot_key_cols)
                for i, soc in enumerate(soc_codes)
            ],
            *[
                make_posting(30 + i, naics3=code, fips="100\n")
                for i, code in enumerate(naics_codes)
            ],
            *[
                make_posting(40 + i, min_salary=a, max_salary=b, **hot_key_cols)
                for i, (a, b) in enumerate(salary_ranges)
            ],
        ],
        "posting_skills": [
            *[
                skill(7, f"Hot {i % 70}", f"Heat {i % 3}", "Warmth", 201703)
                for i in range(600)
            ],
            *[
                skill(7, "Hot 0", "Heat 0", "Warmth", ym)
                for ym in (201702, 201704, 201801, 201805)
            ],
            *[
                skill(i, "Hot 0", "Heat 0", None, 201703)
                for i in (None, -999, -5, 0, 2**63 - 1)
            ],
            *[
                skill(
                    i,
                    name,
                    skill_names[i % 9],
                    skill_names[i % 4],
                    is_software=i % 3,
                    is_baseline=-999,
                )
                for i in range(10, 50)
                for name in [*skill_names[i % 3 :], "NA", None]
            ],
        ],
        "predicted_wages_1": [
            {"posting_id": 7, "pred_wage": wage}
            for wage in (1e4, 1e4, 3e4, 0.0, None, nan)
        ],
        "predicted_wages_2": [
            {"posting_id": 7, "pred_wage": wage} for wage in (2e4, 3e4, -999.0)
        ],
        "wage_survey": [
            {"occ_code": code, "occ_group": "detailed", "survey_year": year, **measures}
            for code in ("15-1132", None)
            for year in (2009, 2011, 2015, 2017)
            for measures in (
                {"tot_emp": "100", "h_mean": "40", "a_mean": "83200"},
                {"tot_emp": "**", "h_mean": "-1.5", "a_mean": "0"},
                {"tot_emp": "5", "h_mean": "1e2", "a_mean": "#"},
            )
        ],
        "skill_taxonomy": [
            {
                "skill": "Hot 0",
                "num_categories": 2,
                "categories": ["ÉLAN", "élan", None],
            },
            {"skill": "Hot 0", "num_categories": 1, "categories": None},
            {"skill": "na", "num_categories": 1, "categories": ["Odd"]},
            {"skill": "n\ta", "num_categories": 1, "categories": []},
            {"skill": None, "num_categories": 1, "categories": ["Odd"]},
        ],
    }


def write_messy_copy(source, folder):
    """Copy a folder of tables, adding edge-case values and a heavily duplicated posting."""
    edge_cases = _make_edge_case_rows()
    source_rows = {
        name: pq.read_table(source / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }
    write_tables(
        folder,
        **{name: rows + edge_cases.get(name, []) for name, rows in source_rows.items()},
    )
