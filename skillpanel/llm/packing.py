"""Pack documents into training sequences of several context sizes (after Yao et al., 2025)."""

import itertools
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillpanel.errors import InputError, require_columns
from skillpanel.llm.arrays import release_memory, rebatch_by_size
from skillpanel.llm.frames import choose_num_partitions
from skillpanel.llm.sharding import stored_size_bytes
from skillpanel.llm.tokens import TOKEN_DTYPE, Encoder, Vocabulary

# Bytes of text to tokenize per task, and to pack together per pool.
TASK_BYTES = 2**26
POOL_BYTES = 2**23

PIECE_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
    offset long, context int, step_id long, replica int, instance long"""


@dataclass(frozen=True)
class Layout:
    """Context size of each tier, in ascending order, and the shape of a data-parallel step."""

    contexts: tuple[int, ...] = (512, 1024, 2048, 4096)
    replicas: int = 8
    tokens_per_replica: int = 8192

    def __post_init__(self):
        if not self.contexts or list(self.contexts) != sorted(set(self.contexts)):
            raise InputError("contexts must be ascending")
        if (
            min(self.contexts[0], self.replicas) < 1
            or self.tokens_per_replica < self.contexts[-1]
        ):
            raise InputError(
                "sizes must be positive, and a replica must hold the longest context"
            )


class Piece(NamedTuple):
    """A span of ``length`` tokens at ``start`` in the pool's document ``doc``. Sorts by length."""

    length: int
    doc: int
    start: int


class TieredPiecePool:
    """Pieces not yet packed, in sorted lists keyed by the smallest context size that fits them."""

    def __init__(self, doc_lengths: Sequence[int], contexts: Sequence[int]):
        self._contexts = contexts
        max_context = contexts[-1]
        self.waiting: dict[int, list[Piece]] = {
            context: [] for context in reversed(contexts)
        }
        pieces = (
            Piece(min(max_context, length - start), doc, start)
            for doc, length in enumerate(doc_lengths)
            for start in range(0, length, max_context)
        )
        for piece in sorted(pieces):
            self._route(piece)

    def _route(self, piece: Piece) -> None:
        insort(
            self.waiting[self._contexts[bisect_left(self._contexts, piece.length)]],
            piece,
        )

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits ``capacity``, or return None if the pool is empty.

        If no piece fits, split the shortest one, return its prefix and requeue the remainder.
        """
        tiers = [tier for tier in self.waiting.values() if tier]
        for tier in tiers:
            if n_fitting := bisect_left(tier, (capacity + 1,)):
                return tier.pop(n_fitting - 1)
        if not tiers:
            return None
        length, doc, start = tiers[-1].pop(0)
        self._route(Piece(length - capacity, doc, start + capacity))
        return Piece(capacity, doc, start)


def pack_tiers(
    doc_lengths: Sequence[int], contexts: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents into windows, keyed by context size. Only the last window may be partial.

    Tiers are packed by best fit, longest context first. Each window starts with a piece from its
    own tier and falls back to shorter tiers once no piece from its own tier fits.
    """
    pool = TieredPiecePool(doc_lengths, contexts)
    windows = {context: [] for context in pool.waiting}
    for context, tier_pieces in pool.waiting.items():
        while tier_pieces:
            window, remaining = [], context
            while remaining and (piece := pool.take(remaining)):
                window.append(piece)
                remaining -= piece.length
            windows[context].append(window)
    return windows


def attention_cost(window: Iterable[Piece]) -> int:
    """Return the quadratic attention cost of a window when attention is masked to each piece."""
    return sum(piece.length**2 for piece in window)


def iter_balanced_steps(
    windows: list[list[Piece]], replicas: int, per_replica: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group windows of one context size into training steps of (replica, window) pairs.

    Each step takes windows of similar attention cost and assigns them to replicas in snake order,
    which balances the load and avoids stragglers.
    """
    by_cost = sorted(windows, key=attention_cost, reverse=True)
    snake_order = [*range(replicas), *reversed(range(replicas))]
    for start in range(0, len(by_cost), replicas * per_replica):
        yield list(
            zip(
                itertools.cycle(snake_order),
                by_cost[start : start + replicas * per_replica],
            )
        )


def _pack_pool(
    doc_ids: list[int | None], documents: list[bytes], layout: Layout, first_id: int
) -> Iterator[tuple]:
    """Yield the piece rows of one pool. Sequence, step and instance ids start at ``first_id``."""
    lengths = [len(ids) // TOKEN_DTYPE.itemsize for ids in documents]
    sequence_ids = itertools.count(first_id)
    step_ids = itertools.count(first_id)
    for context, windows in pack_tiers(lengths, layout.contexts).items():
        steps = iter_balanced_steps(
            windows, layout.replicas, layout.tokens_per_replica // context
        )
        for step, step_id in zip(steps, step_ids):
            for (replica, window), sequence_id in zip(step, sequence_ids):
                offset = 0
                for length, doc, start in window:
                    ids = documents[doc][
                        start
                        * TOKEN_DTYPE.itemsize : (start + length)
                        * TOKEN_DTYPE.itemsize
                    ]
                    placement = sequence_id, offset, context, step_id, replica
                    yield doc_ids[doc], start, length, ids, lengths[
                        doc
                    ], *placement, first_id + doc
                    offset += length


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, layout: Layout = Layout()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    A piece holds ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. Tokens are stored in ``ids`` as little-endian 32-bit integers.
    The piece is placed at ``offset`` in ``sequence_id``, a window of ``context`` tokens that
    ``replica`` trains on in step ``step_id``. Generated ids are unique but not consecutive.

    Documents are partitioned round-robin, regardless of their keys, and packed in pools of bounded
    size. A document is split only if it exceeds the longest context, or to fill a gap that no whole
    piece fits. Each pool therefore leaves at most one sequence to be padded, and at most one
    partial step per context size.

    A null or empty text yields only the end-of-document token. Duplicate rows and null ids are
    packed normally; ``instance`` identifies the input row a piece came from and distinguishes such
    rows. Other input columns are ignored. Empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    n_tasks = choose_num_partitions(
        texts, texts.agg(F.sum(stored_size_bytes("text"))).first()[0] or 0, TASK_BYTES
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocab.value)
        first_id = TaskContext.get().partitionId() << 36
        for pool in rebatch_by_size(batches, POOL_BYTES):
            release_memory()
            doc_ids = pool["doc_id"].to_pylist()
            pieces = _pack_pool(
                doc_ids, encoder.documents(pool["text"]), layout, first_id
            )
            while rows := list(itertools.islice(pieces, 512)):
                yield pa.record_batch(list(zip(*rows)), schema)
                first_id += len(rows)

    # Sort within partitions so that packing is deterministic across task retries.
    partitioned = texts.repartition(n_tasks).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    )
    return partitioned.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its context and the piece ``lengths``."""
    pad_literal = f"X'{pad_id.to_bytes(TOKEN_DTYPE.itemsize, 'little').hex()}'"
    concat_expr = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    return (
        pieces.groupBy("sequence_id", "context", "step_id", "replica")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
            )
        )
        .withColumns(
            {
                "ids": F.expr(
                    f"rpad({concat_expr}, context * {TOKEN_DTYPE.itemsize}, {pad_literal})"
                ),
                "doc_ids": F.col("parts.doc_id"),
                "lengths": F.col("parts.length"),
            }
        )
        .drop("parts")
    )
