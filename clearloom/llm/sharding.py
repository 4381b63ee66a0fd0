"""Corpus sharding, balanced by byte size using minimax contiguous partitioning.

Identical texts form one atomic group. Groups are ordered with the few heavy ones first and the rest by hash. A
binary search then finds the minimum capacity at which greedy packing fits into the requested number of shards.

The search runs on key range totals instead of collecting every group. Treating a range as divisible at any offset
gives a lower bound on the capacity. Spark then refines only the ranges around shard boundaries. Once every
boundary lies between two groups, the bound is attained and the result is optimal. Only built-in functions are used.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from clearloom.sources.workspace import materialize

_KEY_BITS = 60
# A group is heavy if it exceeds 1 / HEAVY_FRACTION of the mean shard size, so there are fewer than 64 per shard.
HEAVY_FRACTION = 64
# Slots are numbered in this many independent buckets, so that no single task has to process a whole shard.
_CELLS = 2**14


class _KeyRange(NamedTuple):
    """The groups whose keys match ``last_key`` in all but the lowest ``free_bits`` bits."""

    last_key: int
    free_bits: int
    groups: int
    size: int


def assign_shards(
    docs: DataFrame,
    num_shards: int = 16,
    carry: Sequence[Column | str] = (),
    split_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (consecutive from 0) for every row.

    Identical texts share a shard; null and empty texts count as identical and have size 1. A group larger than the
    mean shard size gets its own shard and the others stay balanced. With fewer groups than shards, the last shards
    are empty. Slots are ordered by a hash of ``doc_id``. Duplicate rows and rows with a null id each get a slot.

    Args:
        carry: passthrough columns to return in the ``carried`` struct. Other columns are ignored.
        split_bits: a key range is split into at most ``2 ** split_bits`` subranges. Affects performance only.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = coalesce("text", lit(""))
    passthrough_cols = [struct(*carry).alias("carried")] if carry else []
    key = shiftrightunsigned(xxhash64(text), 64 - _KEY_BITS).alias("key")
    keyed_df = materialize(
        docs.select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            key,
            *passthrough_cols,
        )
    )
    groups = materialize(keyed_df.groupBy("key").agg(F.sum("size").alias("size")))
    return _with_slots(
        keyed_df.withColumn(
            "shard", _build_shard_column(groups, num_shards, split_bits)
        ),
        num_shards,
    ).drop("key")


def write_shards(docs: DataFrame, path: str, num_shards: int = 16) -> None:
    """Write every row as ``slot`` and a ``document`` struct to Parquet under ``path/shard=N``."""
    sharded_df = assign_shards(docs, num_shards, carry=["*"])
    sharded_df.select(
        "shard", "slot", col("carried").alias("document")
    ).write.partitionBy("shard").parquet(path)


def order_heavy_groups(
    sizes: dict[int, int], target_size: float
) -> list[tuple[int, int]]:
    """Order (key, size) pairs by first-fit decreasing bin packing.

    Each bin comes close to ``target_size``, so shard boundaries between heavy groups waste little capacity.
    """
    bins: list[list[tuple[int, int]]] = []
    free_space: list[float] = []
    for key, size in sorted(sizes.items(), key=lambda group: (-group[1], group[0])):
        bin_index = next(
            (index for index, available in enumerate(free_space) if size <= available),
            len(bins),
        )
        if bin_index == len(bins):
            bins.append([])
            free_space.append(target_size)
        bins[bin_index].append((key, size))
        free_space[bin_index] -= size
    return [group for bin_groups in bins for group in bin_groups]


def _build_shard_column(groups: DataFrame, num_shards: int, split_bits: int) -> Column:
    total_size = groups.agg(F.sum("size")).first()[0] or 0
    is_heavy = col("size") > total_size // (num_shards * HEAVY_FRACTION)
    heavy_groups = order_heavy_groups(
        dict(groups.filter(is_heavy).collect()), total_size / num_shards
    )
    heavy_groups = [_KeyRange(key, 0, 1, size) for key, size in heavy_groups]
    light_ranges, pending_ranges = [], {_KeyRange(0, _KEY_BITS, 0, 0)}
    while pending_ranges:
        light_ranges = sorted(
            {*light_ranges} - pending_ranges
            | _split(groups.filter(~is_heavy), pending_ranges, split_bits)
        )
        layout = _RangeLayout(heavy_groups + light_ranges)
        boundaries = layout.minimax_cuts(num_shards)
        pending_ranges = layout.stretches_around(boundaries, 2**split_bits // 2)

    shard_ids = [bisect_left(boundaries, end) for end in layout.ends[1:]]
    last_keys = {
        shard_id: key_range.last_key
        for key_range, shard_id in zip(light_ranges, shard_ids[len(heavy_groups) :])
    }
    light_shard = _binary_search_shard(
        [(key, shard_id) for shard_id, key in last_keys.items()] or [(0, 0)]
    )
    heavy_keys = defaultdict(list)
    for group, shard_id in zip(heavy_groups, shard_ids):
        heavy_keys[shard_id].append(group.last_key)
    return coalesce(
        *(
            when(_isin_long_list("key", keys), shard_id)
            for shard_id, keys in heavy_keys.items()
        ),
        light_shard,
    )


def _split(
    groups: DataFrame, key_ranges: set[_KeyRange], split_bits: int
) -> set[_KeyRange]:
    """Split key ranges into subranges in a single aggregation. Each range yields a bounded number of rows."""
    prefixes_by_bits = defaultdict(list)
    for key_range in key_ranges:
        prefixes_by_bits[key_range.free_bits].append(
            key_range.last_key >> key_range.free_bits
        )
    subrange_bits = (
        when(
            _isin_long_list(f"shiftright(key, {bits})", prefixes),
            max(bits - split_bits, 0),
        )
        for bits, prefixes in prefixes_by_bits.items()
    )
    subranges = (
        groups.withColumn("free_bits", coalesce(*subrange_bits))
        .filter(col("free_bits").isNotNull())
        .groupBy("free_bits", expr("shiftright(key, free_bits)"))
        .agg(
            F.max("key").alias("last_key"),
            count("*").alias("groups"),
            F.sum("size").alias("size"),
        )
    )
    return {_KeyRange(*row) for row in subranges.select(*_KeyRange._fields).collect()}


class _RangeLayout:
    """A contiguous sequence of key ranges, addressed by byte offset from the start."""

    def __init__(self, key_ranges: list[_KeyRange]) -> None:
        self.stretches = key_ranges
        self.ends = [0, *accumulate(key_range.size for key_range in key_ranges)]

    def minimax_cuts(self, num_shards: int) -> list[int]:
        """Return each shard's end offset. The capacity is recomputed whenever the remaining shards need less."""
        boundaries = []
        offset = 0
        capacity = self.ends[-1]
        for remaining_shards in range(num_shards, 0, -1):
            if capacity and self._fits(offset, remaining_shards, capacity - 1):
                capacity = self._least_capacity(offset, remaining_shards, capacity)
            offset = self._fill(offset, capacity)
            boundaries.append(offset)
        return boundaries

    def stretches_around(self, boundaries: list[int], radius: int) -> set[_KeyRange]:
        """Return the splittable key ranges within ``radius`` groups of a shard boundary, where it may move next.

        The result is empty if every boundary already lies between two ranges.
        """
        if set(boundaries) <= set(self.ends):
            return set()
        group_offsets = [
            0,
            *accumulate(key_range.groups for key_range in self.stretches),
        ]
        nearby_ranges = set()
        for boundary in boundaries[:-1]:
            end = bisect_left(self.ends, boundary)
            first = bisect_left(group_offsets, group_offsets[end - 1] - radius)
            last = bisect_right(group_offsets, group_offsets[end] + radius)
            nearby_ranges.update(self.stretches[first : last - 1])
        return {key_range for key_range in nearby_ranges if key_range.groups > 1}

    def _least_capacity(self, offset: int, num_shards: int, max_capacity: int) -> int:
        return bisect_left(
            range(max_capacity),
            True,
            key=lambda capacity: self._fits(offset, num_shards, capacity),
        )

    def _fits(self, offset: int, num_shards: int, capacity: int) -> bool:
        for _ in range(num_shards):
            offset = self._fill(offset, capacity)
        return offset == self.ends[-1]

    def _fill(self, offset: int, capacity: int) -> int:
        limit = offset + capacity
        if limit >= self.ends[-1]:
            return self.ends[-1]
        index = bisect_right(self.ends, limit) - 1
        return self.ends[index] if self.stretches[index].groups == 1 else limit


def _isin_long_list(expression: str, values: Sequence[int]) -> Column:
    """Build a SQL ``IN`` predicate for a large list, avoiding the JVM call that ``isin`` makes per value."""
    return expr(f"{expression} IN ({', '.join(f'{value}L' for value in values)})")


def _binary_search_shard(bounds: Sequence[tuple[int, int]]) -> Column:
    """Binary search ascending (last key, shard) pairs for the first shard whose last key is at least ``key``."""
    if len(bounds) == 1:
        return lit(bounds[0][1])
    lower = bounds[: len(bounds) // 2]
    upper = bounds[len(bounds) // 2 :]
    return when(col("key") <= lower[-1][0], _binary_search_shard(lower)).otherwise(
        _binary_search_shard(upper)
    )


def _with_slots(df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``slot`` by numbering rows within each hash bucket of a shard and adding the bucket's offset.

    Duplicate texts are spread across buckets.
    """
    bucketed_df = df.withColumn(
        "lane", pmod(xxhash64("doc_id", "key"), max(_CELLS // num_shards, 1))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = (
        bucketed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("before"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("doc_id", "key")
    )
    numbered_df = bucketed_df.withColumn("slot", bucket_row_number).join(
        broadcast(offsets), ["shard", "lane"]
    )
    return numbered_df.select(
        *df.columns, (col("before") + col("slot") - 1).alias("slot")
    )
