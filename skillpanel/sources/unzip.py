"""Decompress zip archives inside a task, which Spark's built-in readers do not support.

Each member is streamed and split into blocks of complete records. Field splitting, type casting
and cleaning happen in Spark, after the blocks have been repartitioned across the cluster.
"""

import io
import itertools
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Field and record delimiters after unquoting. Unicode reserves both for internal use.
FIELD_SEPARATOR = "\uffff"
_RECORD_END = "\ufffe"
RECORDS_PER_BLOCK = 2_000
BLOCKS_PER_BATCH = 32
CHUNK_CHARACTERS = 2**20
# A record longer than this is assumed to be missing its closing quote or line terminator.
MAX_RECORD_CHARACTERS = 2**22

SOUND = "sound"
UNREADABLE = "unreadable"
MEMBER_COUNT = "member_count"
MISSING_MEMBER = "missing_member"

BLOCK_FIELDS = [
    pa.field("status", pa.string()),
    pa.field("header", pa.list_(pa.string())),
    pa.field("first_record", pa.int64()),
    pa.field("records", pa.list_(pa.string())),
]
CONTENT_COLUMNS = ("file_bytes", "file_uri")

# Exceptions raised by the zip and compression modules on truncated, corrupt or encrypted input.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Matches an opening quote at the start of a field, the quoted text and an optional closing quote.
_QUOTED = re.compile(r'"(?<![^\t\n]")([^"]*(?:""[^"]*)*)("?)')
_EMPTY_LINES = re.compile(r"\n\n+")


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task is retried."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises read errors as StorageError, to distinguish them from corruption."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # zipfile seeks before the start of short files and expects an OSError.
            raise OSError(str(error)) from error

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _find_last_record_boundary(text: str) -> int:
    """Return the offset just after the last unquoted newline, or 0 if there is none."""
    boundary = unquoted_start = 0
    for match in _QUOTED.finditer(text):
        boundary = text.rfind("\n", unquoted_start, match.start()) + 1 or boundary
        unquoted_start = match.end()
    return text.rfind("\n", unquoted_start) + 1 or boundary


def _split_records(text: str) -> list[str]:
    """Split text that ends on a record boundary. Only quoted fields add Python-level iterations."""
    parts = _QUOTED.split("\n" + text)
    unquoted_parts = (
        _EMPTY_LINES.sub("\n", part.replace("\r\n", "\n")) for part in parts[::3]
    )
    parts[::3] = [
        part.replace("\t", FIELD_SEPARATOR).replace("\n", _RECORD_END)
        for part in unquoted_parts
    ]
    parts[1::3] = [part.replace('""', '"') for part in parts[1::3]]
    has_trailing_newline = parts[-1].endswith(_RECORD_END)
    del parts[2::3]
    return "".join(parts).split(_RECORD_END)[1 : -1 if has_trailing_newline else None]


def _iter_record_lists(chunks: Iterable[str]) -> Iterator[list[str | None]]:
    buffer, skipping_line = "", False
    for chunk in chunks:
        buffer += chunk
        while buffer:
            if skipping_line:
                _, newline, buffer = buffer.partition("\n")
                skipping_line = not newline
            boundary = _find_last_record_boundary(buffer)
            yield _split_records(buffer[:boundary])
            buffer = buffer[boundary:]
            if len(buffer) <= MAX_RECORD_CHARACTERS:
                break
            yield [None]
            skipping_line = True
    yield _split_records(buffer)


def frame_records(chunks: Iterable[str]) -> Iterator[str | None]:
    """Yield records from arbitrarily chunked text, skipping empty lines and removing quoting.

    A record that exceeds :data:`MAX_RECORD_CHARACTERS` is yielded as None. Only its first line is
    discarded, and parsing resumes on the next line.
    """
    return itertools.chain.from_iterable(_iter_record_lists(chunks))


def _open_archive(file_bytes: bytes | None, file_uri: str | None) -> BinaryIO:
    if file_uri is None:
        return io.BytesIO(file_bytes)
    fs, path = resolve_file_system(file_uri)
    return _StoredFile(fs.open_input_file(path))


def _choose_member(
    source: BinaryIO, member: str | None
) -> tuple[str, zipfile.ZipInfo | None]:
    """Return the archive's status and the member to read, if any.

    All checksums are verified first, so that no records are emitted from a corrupt archive.
    """
    try:
        with zipfile.ZipFile(source) as archive:
            if archive.testzip() is not None:
                return UNREADABLE, None
            members = archive.infolist()
    except _DAMAGE:
        return UNREADABLE, None
    if member is None:
        return (SOUND, members[0]) if len(members) == 1 else (MEMBER_COUNT, None)
    matches = [info for info in members if member in info.filename]
    return (SOUND, matches[0]) if matches else (MISSING_MEMBER, None)


def _iter_blocks(
    source: BinaryIO, encoding: str, member: str | None, max_records: int | None
) -> Iterator[dict]:
    """Yield a status block for the archive, followed by its record blocks."""
    status, member_info = _choose_member(source, member)
    if member_info is None:
        yield {"status": status, "first_record": 0}
        return
    with zipfile.ZipFile(source) as archive, archive.open(member_info) as member_file:
        reader = io.TextIOWrapper(member_file, encoding, "replace", newline="\n")
        records = frame_records(iter(partial(reader.read, CHUNK_CHARACTERS), ""))
        metadata = {
            "status": status,
            "header": (next(records, "") or "").split(FIELD_SEPARATOR),
        }
        yield {**metadata, "first_record": 0}
        limited_records = itertools.islice(records, max_records)
        first_record = 1
        while block := list(itertools.islice(limited_records, RECORDS_PER_BLOCK)):
            yield {**metadata, "first_record": first_record, "records": block}
            first_record += len(block)


def decompress_archives(
    batches: Iterable[pa.RecordBatch],
    encoding: str,
    member: str | None,
    max_records: int | None,
) -> Iterator[pa.RecordBatch]:
    """Decompress archives into blocks of records, passing through the non-content columns."""

    def iter_batch_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_index in range(batch.num_rows):
            (archive,) = batch.slice(row_index, 1).to_pylist()
            with _open_archive(
                *[archive.pop(name, None) for name in CONTENT_COLUMNS]
            ) as source:
                for block in _iter_blocks(source, encoding, member, max_records):
                    yield archive | block

    for batch in batches:
        passthrough_fields = [
            field for field in batch.schema if field.name not in CONTENT_COLUMNS
        ]
        schema = pa.schema(passthrough_fields + BLOCK_FIELDS)
        blocks = iter_batch_blocks(batch)
        while output_rows := list(itertools.islice(blocks, BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)
