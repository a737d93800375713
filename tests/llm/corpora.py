"""Build small corpora for tests. All texts and vectors are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skillpanel.definitions import load_sql

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0",
    "É\xa0\x85 \U0001f600",
    "1234 !!",
    "a\vb\fc",
]

# Names that the operators use for temporary columns, plus some that require quoting.
CONFLICTING_NAMES = [
    *"row results key block digest node draw origin rank salt epochs cutoff vector".split(),
    "a.b",
    "with space",
]


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from tuples of the leading columns; the rest are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(num_partitions)


def make_embeddings(spark, rows):
    """Build an embeddings DataFrame from (id, vector) pairs."""
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df, *extra_names):
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_NAMES, *extra_names]}
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that collected rows retain the columns added by :func:`with_conflicting_columns`."""
    assert rows and all(row[name] == name for row in rows for name in CONFLICTING_NAMES)


def make_random_text(seed, n_words, syllables="ba de ki lo mu na pe ri so tu"):
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def read_stored_rows(folder, name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(Path(folder, f"{name}.parquet"))
    return list(zip(*[table[column].to_pylist() for column in columns]))


def run_reference_sql(folder, job):
    """Run a job's reference SQL in DuckDB against a folder of tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(Path(folder, f"{name}.parquet")))
        return connection.sql(load_sql("skillpanel.llm", job.__name__)).to_arrow_table()
