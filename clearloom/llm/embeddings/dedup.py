"""Near-duplicate embedding detection that filters on compact codes and fetches full vectors only for candidates.

Identical vectors are deduplicated first. The rest are encoded and assigned to LSH buckets, and large buckets are
split into tiles, each comparing two blocks of bounded size. The first pass over the tiles reads only codes and
selects the vectors whose confidence bound with another vector reaches the threshold. The second pass fetches only
those vectors and verifies their candidate pairs exactly. A tile returns link counts and a spanning forest, never
the full list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from clearloom.llm.batches import to_list_array
from clearloom.llm.components import connected_components
from clearloom.llm.embeddings.buckets import Banding, bandings_by_size, bucket_keys
from clearloom.llm.embeddings.codes import (
    CODE_SCHEMA,
    Codes,
    encode,
    random_rotation,
    normalize_vectors,
)
from clearloom.llm.skew import skew_aware_lookup
from clearloom.sources.workspace import materialize

_TILE_KEYS = ["space", "table", "bucket", "low_block", "high_block"]
_TILE_ASSIGNMENT_KEYS = [*_TILE_KEYS, "block", "node"]
_EXACT_BATCH_ROWS = 32
_ENCODE_BATCH_ROWS = 2048
# Widening the confidence bound is cheap, so nearly all of the false negative budget goes to LSH bucketing.
_ESTIMATE_MISS_FRACTION = 0.01


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the similarity search.

    Attributes:
        threshold: the minimum cosine similarity for a link. Pairs below it are never linked.
        miss: the false negative rate for pairs exactly at the threshold. It is much lower for more similar pairs.
        block_rows: the mean size of the blocks that a large bucket is split into.
        bucket_rows: the size below which a bucket is not worth its overhead. A small label uses a single bucket.
    """

    threshold: float = 0.93
    miss: float = 1e-4
    block_rows: int = 1024
    bucket_rows: int = 256
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors with the same label and length
    are linked if their double-precision cosine similarity is at least the threshold. A row has no links if its id,
    label or vector is null, or if the vector is empty, all zeros or has a null or non-finite element. Duplicate
    rows count as separate vectors.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = has_keys & is_finite & exists(embedding, lambda value: value != 0)
    space = xxhash64("label", size(embedding))
    fingerprint = struct(
        xxhash64(embedding).alias("high"), xxhash64(space, embedding).alias("low")
    )
    hashed = vectors.select(
        col("vec_id").cast("long"),
        embedding,
        space.alias("space"),
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    distinct_vectors = materialize(
        hashed.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "space", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    tile_links = materialize(_search_tiles(distinct_vectors, config))
    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = materialize(
        distinct_vectors.select("fingerprint", "node", "copies")
        .join(degrees, "node", "left")
        .join(connected_components(tile_links.select("node", "root")), "node", "left")
    )
    component = coalesce("component", "node", "vec_id")
    return skew_aware_lookup(
        hashed.select("vec_id", "fingerprint"), groups, "fingerprint", "copies", "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search_tiles(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and ``root`` (smallest reachable node) there."""
    codes = materialize(_encode_vectors(vectors, config))
    tiled = _assign_tiles(codes, config.block_rows).join(
        codes.drop("space", "keys"), "node"
    )
    schema = tiled.select(*_TILE_ASSIGNMENT_KEYS).schema
    candidates = tiled.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _select_candidate_rows(tile, config), schema
    )
    enriched = candidates.join(codes.drop("space", "keys"), "node").join(
        vectors.drop("space", "fingerprint"), "node"
    )
    return enriched.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _compute_tile_links(tile, config),
        "node long, links long, root long",
    )


def _encode_vectors(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    bandings = bandings_by_size(
        config.threshold,
        config.miss * (1 - _ESTIMATE_MISS_FRACTION),
        config.bucket_rows,
    )
    counts = materialize(vectors.groupBy("space").count())
    with_counts = skew_aware_lookup(
        vectors.select("space", "node", "embedding"), counts, "space", "count"
    ).withColumns({"dimensions": size("embedding"), "magnitude": ceil(log2("count"))})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        for batch in batches:
            table = pa.table(batch)
            for group in (
                table.group_by(["dimensions", "magnitude"]).aggregate([]).to_pylist()
            ):
                dimensions = group["dimensions"]
                banding = bandings[group["magnitude"]]
                if dimensions not in rotations:
                    rotations[dimensions] = random_rotation(dimensions, config.seed)
                in_group = (pc.field("dimensions") == dimensions) & (
                    pc.field("magnitude") == group["magnitude"]
                )
                for group_batch in table.filter(in_group).to_batches(
                    _ENCODE_BATCH_ROWS
                ):
                    yield _encode_rows(
                        group_batch, rotations[dimensions], banding, config.seed
                    )

    return with_counts.mapInArrow(
        encode_batches,
        f"space long, node long, bits long, keys array<long>, {CODE_SCHEMA}",
    )


def _encode_rows(
    batch: pa.RecordBatch, rotation: np.ndarray, banding: Banding, seed: int
) -> pa.RecordBatch:
    rotated = normalize_vectors(batch["embedding"]) @ rotation
    keys = to_list_array(
        bucket_keys(rotated > 0, banding, seed).ravel(),
        np.full(len(batch), banding.tables),
    )
    lsh_cols = {
        "space": batch["space"],
        "node": batch["node"],
        "bits": np.full(len(batch), banding.bits),
        "keys": keys,
    }
    return pa.record_batch(lsh_cols | encode(rotated, batch["node"].to_numpy()))


def _assign_tiles(codes: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per vector and assigned tile. Each pair of blocks in a bucket maps to exactly one tile."""
    keys = codes.select("node", "space", posexplode("keys").alias("table", "bucket"))
    node_buckets = keys.select("node", struct("space", "table", "bucket").alias("cell"))
    bucket_sizes = materialize(
        node_buckets.groupBy("cell").count().filter(col("count") > 1)
    )
    n_blocks = ceil(col("count") / block_rows)
    assigned = skew_aware_lookup(node_buckets, bucket_sizes, "cell", "count").select(
        "node",
        "cell.*",
        pmod(xxhash64("node"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    return assigned.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )


def _find_candidate_pairs(
    tile: pa.Table, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks and a mask of the pairs to verify exactly in this tile."""
    tile_info = tile.select([*_TILE_KEYS, "bits"]).slice(0, 1).to_pylist()[0]
    blocks = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    left = np.flatnonzero(blocks == tile_info["low_block"])
    right = np.flatnonzero(blocks == tile_info["high_block"])
    if not len(left) or not len(right):
        return left, right, np.zeros((len(left), len(right)), bool)
    left_codes = Codes.of(tile.take(left))
    right_codes = Codes.of(tile.take(right))
    is_candidate = left_codes.may_reach(
        right_codes, config.threshold, config.miss * _ESTIMATE_MISS_FRACTION
    )
    if tile_info["low_block"] == tile_info["high_block"]:
        is_candidate &= nodes[left, None] < nodes[right]

    # Deduplicate across hash tables: keep each pair only in the first table where it collides.
    prior_banding = Banding(tile_info["bits"], tile_info["table"])
    rows = np.flatnonzero(is_candidate.any(axis=1))
    left_keys, right_keys = (
        bucket_keys(codes.signs, prior_banding, config.seed)
        for codes in (left_codes, right_codes)
    )
    for table in range(prior_banding.tables):
        is_candidate[rows] &= left_keys[rows, table, None] != right_keys[:, table]
    return left, right, is_candidate


def _select_candidate_rows(tile: pa.Table, config: SearchConfig) -> pa.Table:
    left, right, mask = _find_candidate_pairs(tile, config)
    return tile.select(_TILE_ASSIGNMENT_KEYS).take(
        np.union1d(left[mask.any(axis=1)], right[mask.any(axis=0)])
    )


def _compute_tile_links(tile: pa.Table, config: SearchConfig) -> pa.Table:
    tile = tile.sort_by("node")
    left, right, mask = _find_candidate_pairs(tile, config)
    unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
    for start in range(0, len(left), _EXACT_BATCH_ROWS):
        rows = slice(start, start + _EXACT_BATCH_ROWS)
        columns = mask[rows].any(axis=0)
        mask[rows, columns] &= (
            unit_vectors[left[rows]] @ unit_vectors[right[columns]].T
            >= config.threshold
        )

    rows, columns = np.nonzero(mask)
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    degrees = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return pa.table(
        {"node": tile["node"], "links": degrees, "root": tile["node"].take(roots)}
    ).filter(degrees > 0)
