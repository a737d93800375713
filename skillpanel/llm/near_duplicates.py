"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Each distinct text is a *node*, and nodes that match on a band share a *bucket*. Bucket sizes are
not capped, but two passes avoid enumerating all pairs of a large cluster:

1. Each node is compared with one *pivot*, the most central node of its largest bucket. This costs
   one comparison per node and connects most of each cluster. A pivot and its matches form a *star*.
2. Only pairs that share a bucket but not a star are compared next. Signatures are compared in
   bounded-size *tiles*, and the texts of the remaining pairs in bounded-size *cells*.

Both passes prune by signature first, then verify every edge on the full shingle sets.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.errors import require_columns
from skillpanel.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_contiguous_array,
    slice_by_cost,
    concat_ranges,
    find_run_offsets,
    mix64,
    estimate_text_bytes,
    rebatch_by_key,
)
from skillpanel.llm.frames import wrap_rows, map_text_batches
from skillpanel.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    verify_candidate_pairs,
    filter_candidate_pairs,
    sketch_texts,
)
from skillpanel.operators.graph import label_components
from skillpanel.runtime import materialize

# Size limits: nodes per side of a tile, and nodes and shingles per side of a cell.
TILE_NODES = 256
CELL_NODES = 64
MAX_SHINGLES_PER_CELL = 2**18

_TEXT_BATCH_BYTES = 2**21
_EDGE_SCHEMA = "a long, b long"


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def _to_signature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(column)[0].reshape(len(column), -1)


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share ``buckets`` with other nodes, with ``text`` and ``pivot``."""
    banded = nodes.select(
        "node", F.posexplode(similarity.buckets()).alias("band", "bucket")
    )
    shared_buckets = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    members = materialize(
        banded.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.expr("collect_list(struct(band, bucket)) AS buckets"),
            F.expr("max(struct(count, bucket)).bucket AS largest"),
            F.expr("sum(count) AS centrality"),
        )
    )
    pivots = materialize(
        members.selectExpr("node", "centrality", "explode(buckets.bucket) AS largest")
        .groupBy("largest")
        .agg(F.expr("max_by(node, centrality) AS pivot"))
    )
    candidates = (
        members.join(pivots, "largest").join(nodes, "node").join(texts, "digest")
    )
    return materialize(
        candidates.select("node", "pivot", "buckets", "n_shingles", "signature", "text")
    )


def _verify_pivot_pairs(
    batches: Iterable[pa.RecordBatch],
    similarity: SimilarityConfig,
    checkpoints: list[tuple[int, int]],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = sum(estimate_text_bytes(batch[side].field("text")) for side in "ab")
        for part in slice_by_cost(costs, _TEXT_BATCH_BYTES):
            node, signature, text = pa.concat_arrays(batch[part].columns).flatten()
            nodes, rows, inverse = np.unique(
                node, return_index=True, return_inverse=True
            )
            a, b = inverse.reshape(2, -1)
            a, b = filter_candidate_pairs(
                _to_signature_matrix(signature)[rows], a, b, checkpoints
            )
            b, a = verify_candidate_pairs(text.take(rows), nodes, b, a, similarity)
            yield pa.record_batch({"a": nodes[a], "b": nodes[b]})


def _find_pivot_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the verified edges from each node ``a`` to its pivot ``b``."""
    node_struct = "struct(node, signature, text)"
    members = candidates.filter("node <> pivot").selectExpr(
        "pivot", f"{node_struct} AS a"
    )
    pairs = members.join(
        candidates.selectExpr("node AS pivot", f"{node_struct} AS b"), "pivot"
    )
    verify = partial(
        _verify_pivot_pairs, similarity=similarity, checkpoints=similarity.checkpoints()
    )
    return materialize(pairs.select("a", "b").mapInArrow(verify, _EDGE_SCHEMA))


def _assign_stars_and_chunks(
    candidates: DataFrame, pivot_edges: DataFrame
) -> DataFrame:
    """Add each node's ``star`` (its pivot if matched, else itself) and a bounded-size ``chunk``.

    Nodes in a chunk have the same pivot and star, since such nodes tend to have the same neighbors.
    """
    rows = (
        candidates.drop("text")
        .join(pivot_edges.toDF("node", "star"), "node", "left")
        .withColumns(
            {"star": F.nvl("star", "node"), "kin": F.xxhash64("pivot", "star")}
        )
    )
    n_chunks_expr = f"ceil(greatest(count(*) / {CELL_NODES}, sum(n_shingles) / {MAX_SHINGLES_PER_CELL})) AS n"
    with_chunk_counts = rows.join(
        materialize(rows.groupBy("kin").agg(F.expr(n_chunks_expr))), "kin"
    )
    chunked = with_chunk_counts.withColumn(
        "chunk", F.expr("xxhash64(kin, pmod(xxhash64(node), n))")
    )
    return materialize(chunked.drop("kin", "n", "pivot"))


def _build_tiles(nodes: DataFrame) -> DataFrame:
    """Hash-partition each bucket that spans several stars into blocks, and pair them into tiles.

    The bucket's largest star gets separate blocks, which are never paired with each other. ``side``
    is 0 for a block paired with itself, and 1 or 2 otherwise.
    """
    members = nodes.select("*", F.inline("buckets")).drop("buckets")
    multi_star_buckets = materialize(
        members.groupBy("bucket", "star")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(star, count) AS main_star"),
            F.expr(f"ceil(max(count) / {TILE_NODES}) AS n_main"),
            F.expr(f"ceil((sum(count) - max(count)) / {TILE_NODES}) AS n_other"),
        )
        .filter("n_other > 0")
    )
    block_expr = "if(star = main_star, n_other + pmod(hash(node), n_main), pmod(hash(node), n_other))"
    partners_expr = "sequence(0L, if(star = main_star, 0, n_main) + n_other - 1)"
    return (
        members.join(multi_star_buckets, "bucket")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "CASE WHEN block = partner THEN 0 WHEN block < partner THEN 1 ELSE 2 END AS side",
            *["band", "node", "star", "chunk", "n_shingles", "signature"],
        )
    )


def _iter_tile_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the row index pairs to compare. ``tiles`` must hold complete tiles."""
    side = tiles["side"].to_numpy()
    tile_runs, side_runs = (
        find_run_offsets(tiles["tile"].to_numpy(), *keys) for keys in ([], [side])
    )
    tile_end, side_end = (
        np.repeat(runs[1:], np.diff(runs)) for runs in (tile_runs, side_runs)
    )
    rows = np.arange(len(tiles))
    partner_start = np.where(side == 0, rows + 1, side_end)
    for part in slice_by_cost(tile_end - partner_start, 2**17):
        counts = tile_end[part] - partner_start[part]
        yield np.repeat(rows[part], counts), concat_ranges(partner_start[part], counts)


def _filter_tile_pairs(
    batches: Iterable[pa.RecordBatch],
    similarity: SimilarityConfig,
    checkpoints: list[tuple[int, int]],
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that pass signature filtering, as lists per ``cell`` (pair of chunks)."""
    for tiles in rebatch_by_key(batches, "tile"):
        columns = ("band", "node", "star", "chunk", "n_shingles")
        band, node, star, chunk, size = (tiles[name].to_numpy() for name in columns)
        signatures = _to_signature_matrix(tiles["signature"])
        band_keys = signatures.view(f"S{similarity.band_rows}")
        for a, b in _iter_tile_pairs(tiles):
            smaller = np.minimum(size[a], size[b])
            larger = np.maximum(size[a], size[b])
            is_candidate = (star[a] != star[b]) & (
                100 * smaller >= similarity.percent * larger
            )
            a, b = filter_candidate_pairs(
                signatures, a[is_candidate], b[is_candidate], checkpoints
            )
            # Deduplicate pairs that share several bands by emitting them only for the first one.
            is_first_band = (band_keys[a] == band_keys[b]).argmax(axis=1) == band[a]
            a, b = a[is_first_band], b[is_first_band]
            cell = mix64(chunk[a].view(np.uint64)) + mix64(chunk[b].view(np.uint64))
            order = np.argsort(cell, kind="stable")
            cell_offsets = find_run_offsets(cell[order])
            list_offsets = pa.array(cell_offsets, pa.int32())
            yield pa.record_batch(
                {
                    "cell": cell[order][cell_offsets[:-1]].view(np.int64),
                    "a": pa.ListArray.from_arrays(list_offsets, node[a[order]]),
                    "b": pa.ListArray.from_arrays(list_offsets, node[b[order]]),
                }
            )


def _verify_cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify the pairs in each cell. An input row holds either lists of pairs or a node's text."""
    for table in rebatch_by_key(batches, "cell"):
        cell_offsets = find_run_offsets(table["cell"].to_numpy())
        costs = np.add.reduceat(
            estimate_text_bytes(table["text"]), cell_offsets[:-1], dtype=int
        )
        for part in slice_by_cost(costs, _TEXT_BATCH_BYTES):
            cells = table[cell_offsets[part.start] : cell_offsets[part.stop]]
            texts = cells.filter(cells["node"].is_valid()).sort_by("node")
            nodes, stars = texts["node"].to_numpy(), texts["star"].to_numpy()
            a, b = (
                np.searchsorted(nodes, flatten_lists(cells[side])[0]) for side in "ab"
            )
            a, b = verify_candidate_pairs(
                to_contiguous_array(texts["text"]), stars, a, b, similarity
            )
            yield pa.record_batch({"a": stars[a], "b": stars[b]})


def _find_edges_between_stars(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all stars that have a verified candidate pair between them."""
    filter_pairs = partial(
        _filter_tile_pairs, similarity=similarity, checkpoints=similarity.checkpoints()
    )
    tiles = _build_tiles(nodes).repartition("tile").sortWithinPartitions("tile", "side")
    pairs = materialize(
        tiles.mapInArrow(filter_pairs, "cell long, a array<long>, b array<long>")
        .groupBy("cell")
        .agg(F.expr("collect_list(struct(a, b)) AS lists"))
        .selectExpr("cell", "flatten(lists.a) AS a", "flatten(lists.b) AS b")
    )
    cell_nodes = pairs.selectExpr("cell", "explode(array_union(a, b)) AS node")
    cell_texts = cell_nodes.join(nodes.select("node", "star"), "node").join(
        texts, "node"
    )
    cells = pairs.unionByName(cell_texts, allowMissingColumns=True)
    verify = partial(_verify_cells, similarity=similarity)
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify, _EDGE_SCHEMA)
    )


def _group_texts(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest`` and sketch, and each digest's connected component label."""
    require_columns(docs, ["doc_id", "text"], "documents")
    keyed = docs.select(
        "doc_id", F.col("text").cast("string"), _text_digest().alias("digest")
    )
    sketch = partial(sketch_texts, similarity=similarity)
    sketches = materialize(
        map_text_batches(keyed, sketch, SKETCH_SCHEMA, 2**19).drop("text")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    candidates = _find_candidates(nodes, texts, similarity)
    pivot_edges = _find_pivot_edges(candidates, similarity)
    cross_star_edges = _find_edges_between_stars(
        _assign_stars_and_chunks(candidates, pivot_edges),
        candidates.select("node", "text"),
        similarity,
    )
    label_expr = "struct(first_id IS NULL AS unnamed, first_id, digest)"
    edges = pivot_edges.union(materialize(cross_star_edges))
    groups = label_components(
        nodes.select("node", "digest", "first_id"), edges, label_expr, label_expr
    )
    return sketches, groups.select("digest", "group_name")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are ASCII-lowercased and compared as sets of word shingles; a text shorter than a shingle
    counts as one shingle. ``component_id`` is the smallest id in the row's connected component, and
    ``kept`` flags the rows with that id. Other input columns are ignored.

    A text that is null or has no words has no shingles and matches nothing. Duplicate input rows
    each produce an output row. Ids are not used for matching, so rows with the same id can be in
    different components. Null ids sort last and are kept only if all ids in the component are null.
    Empty input returns no rows.
    """
    sketches, groups = _group_texts(docs, similarity)
    return (
        sketches.join(groups, "digest", "left")
        .selectExpr(
            "doc_id", "n_shingles", "nvl(group_name.first_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component of :func:`find_near_duplicate_groups`, with all columns.

    The retained row has the smallest id. Rows without words belong to no group and are all kept.
    """
    _, groups = _group_texts(docs, similarity)
    canonical_digests = groups.filter("digest = group_name.digest").select("digest")
    rows = wrap_rows(
        docs, digest=_text_digest(), rank=F.struct(F.isnull("doc_id"), "doc_id")
    )
    exact_deduped = rows.groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    blank_docs = docs.filter(r"text IS NULL OR NOT text RLIKE '[^\\x20\\x09-\\x0D]'")
    return (
        exact_deduped.join(canonical_digests, "digest", "left_semi")
        .select("row.*")
        .union(blank_docs)
    )
