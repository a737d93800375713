"""Cosine-similarity nearest neighbour search, and linking of names at edit distance 1.

Similarities are computed per block with matrix multiplication inside tasks. Each block has a
bounded row count and emits only its top matches, so the full set of pairs is never materialized.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.operators.ordering import top_n_per_group, with_row_numbers
from skillpanel.runtime import (
    checkpoint,
    num_cpu_bound_partitions,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Cosines are rounded to this many decimals for ranking; ties are broken by ascending name.
TIE_DECIMALS = 9
_MATCH_SCHEMA = (
    "entity string, neighbour string, cosine double, rounded double, n_shared bigint"
)


def build_sparse_vectors(
    counts: DataFrame, entity_col: str, feature_col: str
) -> DataFrame:
    """Return one row per ``entity`` with a sparse ``vector`` of (feature hash, ``n``) entries."""
    entry = f"struct(xxhash64({feature_col}) AS feature, double(n) AS value)"
    vectors = counts.groupBy(entity_col).agg(F.expr(f"collect_list({entry}) AS vector"))
    return vectors.withColumnRenamed(entity_col, "entity")


def _pack_vector(codes: Sequence[int], values: Sequence[float]) -> bytes:
    """Serialize a vector using the smallest lossless dtypes, recorded in a two-byte header."""
    codes = np.asarray(codes)
    values = np.asarray(values, dtype=float)
    codes = codes.astype(np.min_scalar_type(codes.max()))
    if np.array_equal(values, values.round().clip(0, 2**32 - 1)):
        values = values.astype(np.min_scalar_type(int(values.max())))
    return (
        (codes.dtype.char + values.dtype.char).encode()
        + codes.tobytes()
        + values.tobytes()
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, values = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("code", "value")
        )
        packed = pa.array(map(_pack_vector, codes, values), pa.binary())
        yield pa.record_batch({"entity": batch["entity"], "packed": packed})


def _unpack_vector(vector: bytes) -> tuple[np.ndarray, np.ndarray]:
    code_dtype = np.dtype(chr(vector[0]))
    value_dtype = np.dtype(chr(vector[1]))
    n = (len(vector) - 2) // (code_dtype.itemsize + value_dtype.itemsize)
    return np.frombuffer(vector, code_dtype, n, 2), np.frombuffer(
        vector, value_dtype, n, 2 + n * code_dtype.itemsize
    )


def _stored(vectors: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Materialize and return the vectors, their ``packed`` form (sent to blocks) and the count."""
    vectors, metrics = materialize_with_metrics(vectors, n="count(*)")
    entries = vectors.selectExpr("entity", "inline(vector)")
    codes = with_row_numbers(entries.select("feature").distinct(), ["feature"], "code")
    packed = (
        entries.join(materialize(codes), "feature")
        .groupBy("entity")
        .agg(F.expr("collect_list(struct(code, value)) AS entries"))
        .select("entity", "entries.code", "entries.value")
        .mapInArrow(_pack_batches, "entity string, packed binary")
    )
    return vectors, materialize(packed).withColumn("to_beat", F.lit(0.0)), metrics["n"]


def _update_cosine_thresholds(
    packed: DataFrame, top_matches: DataFrame, k: int
) -> DataFrame:
    """Set ``to_beat`` to each entity's ``k``-th best cosine so far, the cutoff for its top k."""
    thresholds = top_matches.filter(f"place = {k}").selectExpr(
        "entity", "rounded AS to_beat"
    )
    return (
        packed.drop("to_beat")
        .join(thresholds, "entity", "left")
        .fillna({"to_beat": 0.0})
    )


def _find_top_k_matches(block: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar candidates (``offered``) per query row (``seeks``) in a block.

    Self-matches and matches below the query's ``to_beat`` threshold are dropped.
    """
    block = block.sort_by("entity").combine_chunks()
    codes, values = zip(*map(_unpack_vector, block["packed"].to_pylist()))
    _, col_idx = np.unique(np.concatenate(codes), return_inverse=True)
    dense = np.zeros((len(block), col_idx.max() + 1))
    row_idx = np.repeat(np.arange(len(block)), list(map(len, codes)))
    dense[row_idx, col_idx] = np.concatenate(values)

    queries = np.flatnonzero(block["seeks"].to_numpy())
    candidates = np.flatnonzero(block["offered"].to_numpy())
    norms = np.linalg.norm(dense, axis=1)
    cosines = (
        dense[queries]
        @ dense[candidates].T
        / np.outer(norms[queries], norms[candidates])
    )
    entity_ids = pc.rank(block["entity"], tiebreaker="dense").to_numpy()
    cosines[entity_ids[queries, None] == entity_ids[candidates]] = 0
    rounded = cosines.round(TIE_DECIMALS)
    top_k = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    thresholds = block["to_beat"].to_numpy()[queries, None]
    meets_threshold = np.take_along_axis(rounded, top_k, axis=1) >= thresholds
    query_idx, rank = np.nonzero(
        meets_threshold & (np.take_along_axis(cosines, top_k, axis=1) > 0)
    )
    match_idx = top_k[query_idx, rank]
    nonzero = dense != 0
    return pa.table(
        {
            "entity": block["entity"].take(queries[query_idx]),
            "neighbour": block["entity"].take(candidates[match_idx]),
            "cosine": cosines[query_idx, match_idx],
            "rounded": rounded[query_idx, match_idx],
            "n_shared": (
                nonzero[queries[query_idx]] & nonzero[candidates[match_idx]]
            ).sum(axis=1),
        }
    )


def _match_within_blocks(
    rows: DataFrame, block_cols: Sequence[str], k: int
) -> DataFrame:
    partitioned = rows.repartition(num_cpu_bound_partitions(rows), *block_cols)
    return partitioned.groupBy(*block_cols).applyInArrow(
        lambda block: _find_top_k_matches(block, k), _MATCH_SCHEMA
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["entity"], [F.desc("rounded"), "neighbour"], k)


def _match_all_blocks(
    queries: DataFrame,
    n_query_blocks: int,
    candidates: DataFrame,
    n_candidate_blocks: int,
    k: int,
) -> DataFrame:
    """Compare every query block with every candidate block and keep the top ``k`` per query."""
    query_rows = queries.selectExpr(
        "*",
        "true AS seeks",
        "false AS offered",
        f"pmod(hash(entity), {n_query_blocks}) AS down",
        f"explode(sequence(0, {n_candidate_blocks - 1})) AS across",
    )
    candidate_rows = candidates.selectExpr(
        "*",
        "false AS seeks",
        "true AS offered",
        f"explode(sequence(0, {n_query_blocks - 1})) AS down",
        f"pmod(hash(entity), {n_candidate_blocks}) AS across",
    )
    return _rank_matches(
        _match_within_blocks(
            query_rows.unionByName(candidate_rows), ["down", "across"], k
        ),
        k,
    )


def find_exact_neighbours(
    vectors: DataFrame, k: int = 5, block_size: int = 256
) -> DataFrame:
    """Return each entity's ``k`` nearest neighbours, ranked by ``place``, in quadratic time.

    Intended for code lists such as occupations or skills; see :func:`find_approximate_neighbours`.
    """
    _, packed, n_vectors = _stored(vectors)
    n_blocks = n_vectors // block_size + 1
    return _match_all_blocks(packed, n_blocks, packed, n_blocks, k)


def _match_lsh_blocks(
    vectors: DataFrame, packed: DataFrame, orderings: range, k: int, block_size: int
) -> DataFrame:
    """Match entities within consecutive blocks of several locality-sensitive (LSH) orderings.

    Each ordering sorts entities by a weighted MinHash signature, with the same seed for all
    entities (Moulton and Jiang, 2018). Splitting it into equal-sized blocks avoids hot buckets.
    """
    uniform = "(shiftrightunsigned(xxhash64(e.feature, ordering), 11) + 1) / pow(2, 53)"
    exponential = f"-ln({uniform}) / (pow(e.value, 2) + 1e-300) AS wait"
    samples = f"transform(vector, e -> ({exponential}, if(e.value > 0, e.feature, ~e.feature) AS feature))"
    replicated = vectors.repartition(
        num_cpu_bound_partitions(vectors), "entity"
    ).selectExpr("*", f"explode(sequence({orderings[0]}, {orderings[-1]})) AS ordering")
    signatures = replicated.selectExpr(
        "entity",
        "ordering",
        f"slice(sort_array({samples}).feature, 1, 6) AS signature",
        "xxhash64(entity, ordering) AS tiebreak",
    )
    numbered = with_row_numbers(
        checkpoint(signatures), ["ordering", "signature", "tiebreak"]
    )
    blocks = numbered.selectExpr(
        "entity", "ordering", f"(row_no - 1) DIV {block_size} AS block"
    )
    rows = blocks.join(packed, "entity").selectExpr(
        "*", "true AS seeks", "true AS offered"
    )
    return _match_within_blocks(rows, ["ordering", "block"], k)


def _match_neighbours_of_neighbours(
    vectors: DataFrame, top_matches: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Match each entity's neighbours with each other (NN-Descent; Dong, Charikar and Li, 2011).

    A neighbourhood is an entity plus its ``2 * k`` closest known forward or reverse neighbours, so
    it stays small even for hubs. Neighbourhoods are hashed into ``n_blocks`` blocks.
    """
    both_directions = "array((entity AS hub, neighbour AS member), (neighbour AS hub, entity AS member))"
    edges = top_matches.selectExpr("rounded", f"inline({both_directions})").distinct()
    neighbourhoods = top_n_per_group(
        edges, ["hub"], [F.desc("rounded"), "member"], 2 * k
    ).selectExpr(
        f"pmod(xxhash64(hub), {n_blocks}) AS block",
        "explode(array(hub, member)) AS entity",
    )
    rows = neighbourhoods.distinct().join(vectors, "entity")
    return _match_within_blocks(
        rows.selectExpr("*", "true AS seeks", "true AS offered"), ["block"], k
    )


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int = 5,
    quality: float = 0.98,
    block_size: int = 512,
    orderings_per_pass: int = 8,
    n_probes: int = 256,
    patience: int = 8,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per entity, with their exact cosines.

    Each pass takes linear time and searches new LSH orderings and the neighbours of the neighbours
    found so far. The result is scored against the exact neighbours of ``n_probes`` sampled
    entities, and passes continue until the probes' cosine sum reaches the fraction ``quality`` of
    the exact sum. Raises ``RuntimeError`` after ``patience`` consecutive passes without
    improvement.
    """
    vectors, packed, n_vectors = _stored(vectors)
    n_blocks = n_vectors // block_size + 1
    probe_vectors = materialize(packed.orderBy(F.xxhash64("entity")).limit(n_probes))

    def sum_probe_cosines(matches: DataFrame) -> float:
        probe_matches = matches.join(probe_vectors, "entity", "left_semi")
        return round(probe_matches.agg(F.sum("cosine")).first()[0] or 0.0, TIE_DECIMALS)

    exact_score = sum_probe_cosines(
        _match_all_blocks(probe_vectors, 1, packed, n_blocks, k)
    )
    top_matches, scores = None, []
    while len(scores) <= patience or scores[-1] > scores[-1 - patience]:
        start = len(scores) * orderings_per_pass
        orderings = range(start, start + orderings_per_pass)
        queries = (
            packed
            if top_matches is None
            else _update_cosine_thresholds(packed, top_matches, k)
        )
        candidates = _match_lsh_blocks(vectors, queries, orderings, k, block_size)
        if top_matches is not None:
            two_hop_matches = _match_neighbours_of_neighbours(
                queries, top_matches, n_blocks * (2 * k + 1), k
            )
            candidates = candidates.unionByName(two_hop_matches).unionByName(
                top_matches.drop("place")
            )
        deduplicated = candidates.repartition("entity").dropDuplicates(
            ["entity", "neighbour"]
        )
        top_matches = materialize(_rank_matches(deduplicated, k))
        scores.append(sum_probe_cosines(top_matches))
        log.info(
            "pass %d: probe cosines %.1f of %.1f", len(scores), scores[-1], exact_score
        )
        if scores[-1] >= quality * exact_score:
            return top_matches
    raise RuntimeError(
        f"the search stalled at {scores[-1] / exact_score:.1%} of the true cosines"
    )


def count_edit_patterns(names: DataFrame, name_col: str) -> int:
    """Count the rows :func:`build_one_edit_edges` shuffles: one per character and gap per name."""
    return names.selectExpr(f"nvl(sum(2L * length({name_col}) + 1), 0)").first()[0]


def build_one_edit_edges(names: DataFrame, name_col: str) -> DataFrame:
    """Build edges connecting ``node``s whose names differ by one insert, delete or substitution.

    A pattern is a name with a wildcard replacing a character or inserted in a gap. Names share a
    pattern if and only if they are one edit apart, so each is linked only to the smallest node
    with that pattern. Patterns are shuffled as hashes, and only repeated hashes are compared as
    text. The number of names sharing a pattern is bounded by the alphabet size.
    """
    prefix = f"substring({name_col}, 1, slot DIV 2)"
    suffix = f"substring({name_col}, (slot + 1) DIV 2 + 1)"
    hashed = (
        names.repartition(num_cpu_bound_partitions(names), "node")
        .selectExpr(
            "node", name_col, f"explode(sequence(0, 2 * length({name_col}))) AS slot"
        )
        .selectExpr(
            "node", "slot", f"xxhash64(slot DIV 2, {prefix}, {suffix}) AS pattern"
        )
    )
    with_counts = hashed.withColumn(
        "sharing", F.count("*").over(Window.partitionBy("pattern"))
    )
    candidates = with_counts.filter("sharing > 1").join(
        names.select("node", name_col), "node"
    )
    min_node = F.min("node").over(Window.partitionBy(F.expr(prefix), F.expr(suffix)))
    return candidates.select(F.col("node").alias("a"), min_node.alias("b")).filter(
        "a <> b"
    )
