"""Near-duplicate detection: MinHash LSH candidate generation, Bayesian pruning and exact shingle set verification.

Pairs within a bucket are never materialised, since one duplicate group may hold a third of the corpus:

1. Documents with identical shingle sets are collapsed to one representative.
2. Every member of a bucket is compared with the bucket's leader, the member with the highest total bucket load. Among
   variants of one text, that is the one closest to the original. This connects most of a group in linear time.
3. In buckets that still hold several components, members of different components are compared tile by tile, and each
   pair only in its first matching band. This ensures that no edge that would merge two groups is lost.

Comparisons run in cells: bounded sets of documents, split into a left and a right side and processed by one task.
Tile cells are first joined to signatures only. Full shingle sets are fetched just for pairs that pass pruning.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from carbonpanel.llm.blocks import blocks
from carbonpanel.llm.components import connected_components
from carbonpanel.llm.corpus import has_unique_ids, text_or_empty
from carbonpanel.llm.minhash import MinHash, prune_candidate_pairs
from carbonpanel.llm.staging import (
    StagedTable,
    join_lookup,
    is_broadcastable,
    stage,
    anti_join_keys,
)
from carbonpanel.operators.skew import skew_join

# Approximate tile size in documents or shingles, whichever limit is reached first.
TILE_DOCUMENTS = 256
TILE_SHINGLES = 500_000

_LEFT, _RIGHT, _BOTH = 1, 2, 3
_SIGNATURE_SCHEMA = "node long, n_shingles long, set_digest binary, signature binary"
_SHINGLE_SCHEMA = f"{_SIGNATURE_SCHEMA}, shingles binary"
_CELL_COLUMNS = ("cell_owner", "cell_row", "cell_column")
_ASSIGNMENT_COLUMNS = (*_CELL_COLUMNS, "band", "side", "node", "component")
_EDGE_COLUMNS = ("first", "second")
# Upper bound on the broadcast size of a row with a few numeric columns.
_ROW_BYTES = 96


def group_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. The similarity
    threshold is inclusive. Null texts and texts without words match nothing. Rows that share an id are treated
    as one document with the edges of all its texts. A row with a null id cannot be matched: it is kept,
    with a null component.
    """
    signatures, roots = _find_roots(docs, method, has_unique_ids(docs))
    return _join_staged(signatures, roots, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`group_near_duplicates`.

    If several rows share the retained id, keep the one with the lowest hash.
    """
    unique_ids = has_unique_ids(docs)
    retained_docs = anti_join_keys(
        docs,
        col("doc_id"),
        _find_roots(docs, method, unique_ids)[1].table.select("node"),
    )
    if unique_ids:
        return retained_docs
    hash_window = Window.partitionBy("row.doc_id").orderBy(xxhash64(to_json("row")))
    row_structs = retained_docs.dropna(subset="doc_id").select(struct("*").alias("row"))
    deduplicated = (
        row_structs.withColumn("rank", row_number().over(hash_window))
        .where("rank = 1")
        .select("row.*")
    )
    return deduplicated.union(retained_docs.where("doc_id IS NULL"))


def _find_roots(
    docs: DataFrame, method: MinHash, unique_ids: bool
) -> tuple[DataFrame, StagedTable]:
    """Return the signatures of all rows and the ``node`` to ``root`` mapping of the duplicates to drop."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return df if unique_ids else df.distinct()

    texts = docs.select(
        col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    signatures = stage(
        texts.mapInArrow(
            partial(_compute_signatures, method, False), _SIGNATURE_SCHEMA
        ),
        "signatures",
    ).table
    eligible = signatures.where("n_shingles > 0 AND node IS NOT NULL")
    digest_groups = eligible.groupBy("set_digest").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    eligible = _join_staged(
        eligible,
        stage(digest_groups.where("first < last").drop("last"), "copied_sets"),
        "set_digest",
        "left",
    )
    exact_edges = eligible.where("node > first").select("node", "first")

    members = _bucket_members(
        deduplicate(eligible.where("first IS NULL OR node = first")), method
    )
    candidates = stage(
        members.table.groupBy("node").agg(F.sum("bucket_load").alias("reach")),
        "candidates",
    )
    hinted_candidates = candidates.table.hint(
        "broadcast"
        if is_broadcastable(_ROW_BYTES * candidates.rows)
        else "shuffle_hash"
    )
    shingled = texts.join(hinted_candidates, "node", "left_semi").mapInArrow(
        partial(_compute_signatures, method, True), _SHINGLE_SCHEMA
    )
    shingle_sets = stage(deduplicate(shingled), "shingle_sets")
    prune_cells = partial(_prune_cells, method)
    verify_cells = partial(_verify_cells, method)

    with_leaders = _with_bucket_leaders(members, candidates)
    roots = connected_components(
        _map_cells(
            _assign_leader_cells(with_leaders),
            shingle_sets.table,
            verify_cells,
            _EDGE_COLUMNS,
        )
    )
    to_verify = _map_cells(
        _assign_tile_cells(with_leaders, roots),
        shingle_sets.table.drop("shingles"),
        prune_cells,
        _ASSIGNMENT_COLUMNS,
    )
    roots = connected_components(
        _map_cells(to_verify, shingle_sets.table, verify_cells, _EDGE_COLUMNS)
        .union(roots.table)
        .union(exact_edges)
    )
    shingle_sets.discard()
    return signatures, roots


def _join_staged(
    df: DataFrame, lookup: StagedTable, key: str, how: str = "inner"
) -> DataFrame:
    return join_lookup(df, lookup.table, [key], _ROW_BYTES * lookup.rows, how)


def _bucket_members(signatures: DataFrame, method: MinHash) -> StagedTable:
    """Stage the members of non-singleton LSH buckets. ``load`` is the tile capacity that a document uses."""
    load = greatest(
        lit(TILE_SHINGLES // TILE_DOCUMENTS), least("n_shingles", lit(TILE_SHINGLES))
    )
    bucket = expr(
        f"xxhash64(band, substr(signature, band * {method.band_size} + 1, {method.band_size}))"
    )
    entries = signatures.withColumn("band", explode(lit(list(range(method.n_bands)))))
    entries = entries.select("node", load.alias("load"), "band", bucket.alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("bucket_load")
    )
    members = _join_staged(
        entries, stage(buckets.where("size > 1"), "shared_buckets"), "bucket"
    )
    return stage(
        members, "bucket_members", n_buckets=zeroifnull(ceil(F.sum(1 / col("size"))))
    )


def _with_bucket_leaders(members: StagedTable, candidates: StagedTable) -> DataFrame:
    """Add each bucket's ``leader`` and its ``reach``, the total load of all buckets containing the leader."""
    max_reach = F.max(struct("reach", col("node").alias("leader"))).alias("best")
    leaders = (
        _join_staged(members.table, candidates, "node")
        .groupBy("bucket")
        .agg(max_reach)
        .select("bucket", "best.*")
    )
    with_leaders = join_lookup(
        members.table, leaders, ["bucket"], _ROW_BYTES * members.metrics["n_buckets"]
    )
    return stage(with_leaders, "led_buckets").table


def _tile_count(load: Column) -> Column:
    return ceil(load / TILE_SHINGLES)


def _tile_index(n_tiles: Column | str) -> Column:
    return pmod(xxhash64("node"), n_tiles)


def _assign_leader_cells(members: DataFrame) -> DataFrame:
    """Build cell assignments that pair each leader once with every other member of its buckets."""
    cell_key = ["leader", lit(0), _tile_index(_tile_count(col("reach")))]
    assignments = (
        members.where("node != leader")
        .select(*cell_key, explode(array("leader", "node")))
        .toDF(*_CELL_COLUMNS, "node")
    )
    side = when(col("node") == col("cell_owner"), _LEFT).otherwise(_RIGHT)
    return (
        assignments.distinct()
        .select(*_CELL_COLUMNS, lit(0), side, "node", col("node").alias("component"))
        .toDF(*_ASSIGNMENT_COLUMNS)
    )


def _assign_tile_cells(members: DataFrame, roots: StagedTable) -> DataFrame:
    """Build cell assignments for the remaining cross-component pairs.

    Tiles of a bucket's largest component are never compared with each other.
    """
    non_leaders = _join_staged(
        members.where("size > 2 AND node != leader"), roots, "node", "left"
    )
    non_leaders = non_leaders.select(
        "bucket", "band", "node", "load", coalesce("root", "node").alias("component")
    )
    component_loads = non_leaders.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    tile_counts = component_loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        _tile_count(F.max("load")).alias("n_inner"),
        _tile_count(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    to_assign = _join_staged(
        non_leaders, stage(tile_counts.where("n_outer > 0"), "mixed_buckets"), "bucket"
    )

    in_largest = col("component") == col("largest")
    n_outer = col("n_outer")
    other_tile = col("other")
    tile = when(in_largest, n_outer + _tile_index("n_inner")).otherwise(
        _tile_index("n_outer")
    )
    n_paired_tiles = when(in_largest, n_outer).otherwise(n_outer + col("n_inner"))
    side = (
        when(tile < other_tile, _LEFT).when(tile > other_tile, _RIGHT).otherwise(_BOTH)
    )
    assignment = [
        "bucket",
        least(tile, other_tile),
        greatest(tile, other_tile),
        "band",
        side,
        "node",
        "component",
    ]
    return (
        to_assign.withColumn("other", explode(sequence(lit(0), n_paired_tiles - 1)))
        .select(*assignment)
        .toDF(*_ASSIGNMENT_COLUMNS)
    )


def _map_cells(
    assignments: DataFrame, documents: DataFrame, work: Callable, names: tuple[str, ...]
) -> DataFrame:
    """Join assignments to documents and apply ``work`` to each partition's cells, producing long columns ``names``."""
    staged = stage(assignments, "cell_seats")
    documents = documents.drop("n_shingles", "set_digest")
    if is_broadcastable(_ROW_BYTES * staged.rows):
        joined = documents.join(broadcast(staged.table), "node")
    else:
        joined = skew_join(staged.table, documents, ["node"])
    cells = joined.repartition(*_CELL_COLUMNS).sortWithinPartitions(
        *_CELL_COLUMNS, "node"
    )
    return cells.mapInArrow(
        partial(_process_cell_batches, work, names),
        ", ".join(f"{name} long" for name in names),
    )


def _compute_signatures(
    method: MinHash, with_sets: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        shingle_sets = list(method.shingle_sets(block["text"]))
        columns = {
            "node": block["node"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": pa.array(map(bytes, method.sign(shingle_sets)), pa.binary()),
        }
        if with_sets:
            columns["shingles"] = pa.array(
                (shingles.tobytes() for shingles in shingle_sets), pa.binary()
            )
        yield pa.record_batch(columns)


def _process_cell_batches(
    work: Callable, names: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    assignments = (row for batch in batches for row in batch.to_pylist())
    output_rows = work(
        list(cell) for _, cell in groupby(assignments, itemgetter(*_CELL_COLUMNS))
    )
    while chunk := list(islice(output_rows, 10_000)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), list(names))


def _iter_candidate_pairs(
    method: MinHash, cells: Iterable[list[dict]]
) -> Iterator[tuple[list[dict], np.ndarray]]:
    """Yield each cell's assignments and its candidate pairs that pass the sequential test.

    Pairs that matched in an earlier band are excluded, and cells with no remaining pairs are skipped.
    """
    checkpoints = method.checkpoints()
    for assignments in cells:
        sides, components = (
            np.array([row[name] for row in assignments])
            for name in ("side", "component")
        )
        cross_side_mask = (sides[:, None] < sides) & (components[:, None] != components)
        pairs = np.array(
            np.nonzero(
                components[:, None] < components
                if sides[0] == _BOTH
                else cross_side_mask
            )
        )
        signatures = np.frombuffer(
            b"".join(row["signature"] for row in assignments), np.uint8
        ).reshape(len(assignments), -1)
        pairs = prune_candidate_pairs(
            signatures,
            pairs[:, ~method.met_before(signatures, pairs, assignments[0]["band"])],
            checkpoints,
        )
        if pairs.size:
            yield assignments, pairs


def _prune_cells(
    method: MinHash, cells: Iterable[list[dict]]
) -> Iterator[tuple[int, ...]]:
    """Yield the assignments that belong to at least one candidate pair after pruning."""
    for assignments, pairs in _iter_candidate_pairs(method, cells):
        yield from (
            itemgetter(*_ASSIGNMENT_COLUMNS)(assignments[index])
            for index in np.unique(pairs)
        )


def _verify_cells(
    method: MinHash, cells: Iterable[list[dict]]
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the verified edges between components within each cell."""
    for assignments, pairs in _iter_candidate_pairs(method, cells):
        shingle_sets = [
            np.frombuffer(row["shingles"], np.uint64) for row in assignments
        ]
        edges = np.array([row["component"] for row in assignments])[
            pairs[:, method.are_similar(shingle_sets, pairs)]
        ]
        while edges.size:
            low, high = sorted(edges[:, 0].tolist())
            yield high, low
            edges[edges == high] = low
            edges = edges[:, edges[0] != edges[1]]
