"""Read and write TSV files with a header, using options that round-trip every value."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skillpanel.errors import InputError, require_columns
from skillpanel.sources import files

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Empty fields are null regardless of nullValue. An unused sentinel keeps "" an empty string.
_READ_OPTIONS = {**_TSV_OPTIONS, "nullValue": "\uffff", "enforceSchema": False}


def write_tsv(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite the TSV table ``name``. Its part files, sorted by name, preserve row order."""
    writer = rows.write.options(**_TSV_OPTIONS, lineSep="\n")
    writer.csv(files.join(folder, name), mode="overwrite")


def read_tsv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`write_tsv`, failing on a header mismatch or malformed value."""
    path = files.join(folder, name)
    part_files = files.list_names(spark, path, "part-00000*")
    if not part_files:
        raise InputError(f"missing table {path}")
    header = files.read_first_line(spark, files.join(path, part_files[0])).split("\t")
    if header != schema.names:
        raise InputError(f"{path} has the header {header}, expected {schema.names}")
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path, schema)


def read_named_columns(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str],
    encoding: str = "UTF-8",
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read a TSV file or folder as string columns. The header must include ``required_columns``.

    Large files are splittable only when ``line_breaks_in_fields`` is false.
    """
    if not files.exists(spark, path):
        raise InputError(f"missing file {path}")
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=line_breaks_in_fields, encoding=encoding
    )
    df = reader.csv(str(path))
    require_columns(df, required_columns, str(path))
    return df
