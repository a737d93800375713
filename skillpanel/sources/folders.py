"""List delivery folders breadth-first on the executors.

Spark's built-in file index is unsuitable because it skips empty files and names that start with
``_`` or ``.``.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skillpanel.errors import InputError
from skillpanel.runtime import materialize_with_metrics
from skillpanel.sources import files
from skillpanel.sources.unzip import resolve_file_system

_FILE_ENTRY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("size_bytes", pa.int64()),
        ("file_uri", pa.string()),
        ("is_folder", pa.bool_()),
    ]
)


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.to_pylist():
            fs, path = resolve_file_system(folder["file_uri"])
            file_infos = fs.get_file_info(FileSelector(path))
            # Hadoop writes a .crc checksum file next to each file it copies to a local disk.
            checksum_names = {f".{info.base_name}.crc" for info in file_infos}
            entries = [
                {
                    "file_path": f"{folder['file_path']}/{info.base_name}".removeprefix(
                        "/"
                    ),
                    "modified_at": info.mtime,
                    "size_bytes": info.size,
                    "file_uri": f"{folder['file_uri']}/{info.base_name}",
                    "is_folder": info.type == FileType.Directory,
                }
                for info in file_infos
                if info.base_name not in checksum_names
            ]
            yield pa.RecordBatch.from_pylist(entries, _FILE_ENTRY_SCHEMA)


def _walk_folders(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """Recursively list files. ``roots`` maps each ``file_path`` prefix to its root folder."""
    if missing := [
        folder for folder in roots.values() if not files.exists(spark, folder)
    ]:
        raise InputError(f"missing folder {missing[0]}")
    uris = [files.qualify_path(spark, folder) for folder in roots.values()]
    folders_df = spark.createDataFrame(
        pa.table({"file_path": list(roots), "file_uri": uris})
    )
    file_dfs, n_folders = [], len(roots)
    while n_folders:
        repartitioned_df = folders_df.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        entries_df, metrics = materialize_with_metrics(
            repartitioned_df.mapInArrow(
                _list_folders, from_arrow_schema(_FILE_ENTRY_SCHEMA)
            ),
            n="count_if(is_folder)",
        )
        file_dfs.append(entries_df.where("NOT is_folder").drop("is_folder"))
        folders_df = entries_df.where("is_folder").select(folders_df.columns)
        n_folders = metrics["n"]
    return reduce(DataFrame.unionByName, file_dfs)


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` by relative path, without opening them."""
    return _walk_folders(spark, {"": root})


def discover_files(spark: SparkSession, feed_dirs: Sequence[str]) -> DataFrame:
    """List the files with ``.zip`` in their name under each feed folder, as ``feed/...`` paths."""
    dirs_by_feed = {}
    for folder in feed_dirs:
        feed = files.qualify_path(spark, folder).rpartition("/")[2]
        if feed in dirs_by_feed:
            raise InputError(f"two feed folders are named {feed}")
        dirs_by_feed[feed] = folder
    return _walk_folders(spark, dirs_by_feed).where(
        "contains(substring_index(file_path, '/', -1), '.zip')"
    )
