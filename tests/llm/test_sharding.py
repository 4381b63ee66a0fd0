import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import xxhash

from clearloom.llm import jobs
from clearloom.llm.sharding import (
    HEAVY_FRACTION,
    assign_shards,
    order_heavy_groups,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero, and return the shard sizes in bytes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in sorted(shard_sizes)]


def compute_min_capacity(sizes, num_shards):
    """Return the minimum shard capacity over all contiguous splits, using dynamic programming."""
    prefix_sums = [0, *accumulate(sizes)]
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = [
            min(
                max(min_capacities[split], total - prefix_sums[split])
                for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


@pytest.mark.parametrize("split_bits", [2, 10])
def test_minimises_max_shard_size(spark, split_bits):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{i % 700}" + "é" * (i % 700 % 37) for i in range(900)),
    ]
    texts += ["long" * rng.randrange(200) for _ in range(8)]
    rows = assign_shards(documents(spark, texts), 4, split_bits=split_bits).collect()

    group_sizes = Counter()
    shards_by_content = defaultdict(set)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert row.size == len(content) + 1
        group_sizes[xxhash.xxh64_intdigest(content, 42)] += row.size
        shards_by_content[content].add(row.shard)
    heavy_groups = {
        key: size
        for key, size in group_sizes.items()
        if size > group_sizes.total() // (4 * HEAVY_FRACTION)
    }
    ordered_keys = [
        *dict(order_heavy_groups(heavy_groups, group_sizes.total() / 4)),
        *sorted(group_sizes.keys() - heavy_groups),
    ]
    assert len(rows) == len(texts) and all(
        len(shards) == 1 for shards in shards_by_content.values()
    )
    assert max(get_shard_sizes(rows)) == compute_min_capacity(
        [group_sizes[key] for key in ordered_keys], 4
    )


def test_oversized_group_does_not_skew_remaining_shards(spark):
    texts = [*["the same"] * 1000, *(f"text{i:04}" for i in range(1500)), "z" * 500_000]
    assert (
        get_shard_sizes(assign_shards(documents(spark, texts), 7).collect())
        == [500_001, 9000] + [2700] * 5
    )


def test_handles_small_duplicate_and_empty_inputs(spark):
    rows = assign_shards(
        documents(spark, [(1, "a"), (1, "a"), (None, "bc"), (None, None)])
    ).collect()
    assert get_shard_sizes(rows) == [4, 3, 1]
    assert assign_shards(documents(spark, [])).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, [f"text {i}" for i in range(30)])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("shards/shard=*")
    } == {"shard=0", "shard=1", "shard=2"}
    assert sorted(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*").collect()
    ) == sorted(docs_df.collect())


def test_sample_corpus_produces_sixteen_balanced_shards(spark, sample_dir):
    shard_sizes = get_shard_sizes(jobs.shard_assignments(spark, sample_dir).collect())
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.02 * sum(shard_sizes) / 16
