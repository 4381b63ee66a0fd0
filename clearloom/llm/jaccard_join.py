"""An exact Jaccard self-join on word shingles by vertical partitioning (Rong et al., "FS-Join", ICDE 2017).

Shingles are ordered globally by their 64-bit hash, and the hash range is partitioned into fragments. A document's
shingles in one fragment form a segment. Each fragment's segments are compared independently, and a pair's overlap
is the sum of these partial overlaps. Four lossless steps prune the candidate pairs:

1. Shingles in the first fragment are counted across all documents. A shingle unique to one document cannot be part
   of any overlap, so a document with too many of them has no match. This eliminates most of a corpus.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Prefix filtering: two sets can match only if they share a shingle early enough in both, ordered rarest first.
4. The sets in that shingle's posting list are first compared with the most central one. Only pairs that remain in
   different components are compared afterwards, so a group of near-duplicates has linear rather than quadratic cost.
"""

from fractions import Fraction
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clearloom.llm.batches import (
    chain_hashes,
    hash_words,
    to_list_array,
    split_words,
    make_text_udf,
)
from clearloom.llm.components import connected_components
from clearloom.llm.skew import broadcast_if_small, skew_aware_lookup
from clearloom.sources.workspace import materialize

FRAGMENT_BITS = 2
# The first fragment covers (1 - threshold) of the hash range, the fraction a match may lack, plus this margin.
_FIRST_FRAGMENT_MARGIN = 0.11
_PARITY_WORDS = 4
# Posting lists are compared in blocks of about this size, so that a hot shingle is spread over multiple tasks.
BLOCK_HOLDERS = 1024


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each document.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text with too few words becomes a
    single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, in exact
    arithmetic. A null text, or one without words, has no shingles and no links. ``doc_id`` is the document key:
    duplicate rows produce one output row, and rows with a null id are dropped. Other columns are ignored.
    """
    singletons, clustered = _similarity_join(docs, shingle_words, threshold)
    return singletons.withColumn("component_id", col("doc_id")).unionByName(
        clustered.drop("rows")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each ``jaccard_components`` component, preserving all columns.

    Rows with a null id are kept. Texts are shuffled only if there are too many dropped ids to broadcast.
    """
    _, clustered = _similarity_join(docs, shingle_words, threshold)
    is_root = col("doc_id") == col("component_id")
    affected = materialize(clustered.filter(~is_root | (col("rows") > 1)))
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicated = docs.join(
        broadcast_if_small(affected.filter(is_root).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unaffected.unionByName(duplicated.dropDuplicates(["doc_id"])).select(
        *(f"`{name}`" for name in docs.columns)
    )


def _similarity_join(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the documents pruned by the first fragment, and the rest with their component and row count."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1] and a shingle needs a word")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    singletons = materialize(_find_singletons(texts, shingle_words, min_jaccard))

    signature_udf = make_text_udf(
        partial(_compute_signatures, words=shingle_words),
        "shingles array<long>, parity array<long>",
    )
    remaining = texts.join(
        broadcast_if_small(_get_remaining_ids(texts, singletons)), "doc_id", "left_semi"
    )
    signatures = remaining.select("doc_id", signature_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )
    size = F.size("shingles").cast("long")
    # Empty sets never match, so each gets a unique fingerprint.
    second_hash = when(size > 0, xxhash64(size, "shingles")).otherwise(col("doc_id"))
    fingerprint = struct(xxhash64("shingles").alias("high"), second_hash.alias("low"))
    sets = materialize(
        signatures.withColumns({"size": size, "fingerprint": fingerprint})
    )
    groups = materialize(
        sets.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("members")
        )
    )

    deduped = sets.join(
        groups.select(col("node").alias("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    distinct_sets = materialize(
        deduped.select(col("doc_id").alias("node"), "size", "parity", "shingles")
    )
    members = skew_aware_lookup(
        sets.select("doc_id", "size", "fingerprint"), groups, "fingerprint", "members"
    )
    clustered = (
        members.join(_compute_components(distinct_sets, min_jaccard), "node", "left")
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("n_shingles"),
            F.min(coalesce("component", "node")).alias("component_id"),
            count("*").alias("rows"),
        )
    )
    return singletons, clustered


def _get_remaining_ids(texts: DataFrame, singletons: DataFrame) -> DataFrame:
    return materialize(texts.select("doc_id").join(singletons, "doc_id", "left_anti"))


def _find_singletons(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Find documents with too many unshared shingles in the first fragment to match any other document."""
    share = min(float(1 - threshold) + _FIRST_FRAGMENT_MARGIN, 1)
    fragment_udf = make_text_udf(
        partial(_extract_first_fragment, words=words, share=share),
        "size int, segment array<long>",
    )
    postings = texts.select("doc_id", fragment_udf("text").alias("set")).select(
        "doc_id", "set.size", explode("set.segment").alias("shingle")
    )
    unshared = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter(col("holders") == 1)
        .groupBy("doc_id", col("size").cast("long").alias("n_shingles"))
        .count()
    )
    size = col("n_shingles")
    return unshared.filter(
        (size - col("count")) * threshold.denominator < size * threshold.numerator
    ).drop("count")


def _compute_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    prefixes = materialize(_explode_rare_prefixes(sets, threshold))
    stats = materialize(
        prefixes.groupBy("shingle").agg(
            F.min("entry").alias("centre"), count("*").alias("holders")
        )
    )
    postings = skew_aware_lookup(
        prefixes, stats.filter(col("holders") > 1), "shingle", "holders"
    )

    centre_pairs = materialize(
        _find_candidate_pairs(postings, col("entry"), col("centre"), threshold)
    )
    edges = materialize(_verify_pairs(centre_pairs, sets, threshold))
    components = connected_components(edges)

    # A pair can merge two components only if an endpoint is outside the component of its shingle's centre.
    labelled = _with_component(
        _with_component(postings.filter(col("holders") > 2), components, "entry"),
        components,
        "centre",
    )
    cross_matches = _find_cross_component_matches(materialize(labelled.drop("centre")))
    cross_pairs = _find_candidate_pairs(
        cross_matches, col("entry"), col("outsider"), threshold
    ).join(centre_pairs, ["low", "high"], "left_anti")
    cross_pairs = materialize(cross_pairs)
    cross_edges = (
        cross_pairs
        if cross_pairs.isEmpty()
        else materialize(_verify_pairs(cross_pairs, sets, threshold))
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _find_cross_component_matches(postings: DataFrame) -> DataFrame:
    """Pair each entry outside its centre's component (``outsider``) with its shingle's entries in other components."""
    component = col("entry_component")
    n_blocks = ceil(col("holders") / BLOCK_HOLDERS)
    in_centre_component = component == col("centre_component")
    replicated = postings.filter(~in_centre_component).select(
        "shingle",
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        col("entry").alias("outsider"),
        component.alias("outsider_component"),
    )
    salted = postings.withColumn("block", pmod(xxhash64("entry.node"), n_blocks))
    # A sort-merge join buffers only its right side, here one block. Spark's size estimate ignores the replication.
    joined = replicated.join(salted.hint("merge"), ["shingle", "block"])
    return joined.filter(in_centre_component | (component < col("outsider_component")))


def _explode_rare_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per shared shingle in each set's prefix: its rarest shingles, of which any match must have one.

    The first field of ``entry`` is ``rarer``, the shingle's zero-based position in its set, ordered rarest first.
    The set with the lowest position has the least distinctive content, so it is the centre of that posting list.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shared_counts = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    ranked = (
        skew_aware_lookup(postings, shared_counts, "shingle", "count")
        .groupBy("node")
        .agg(sorted_shingles)
    )

    size = col("size")
    n_unshared = size - F.size("shared")
    prefix_length = (
        floor(
            size * (threshold.denominator - threshold.numerator) / threshold.denominator
        )
        + 1
    )
    shared_prefix = F.slice(
        "shared", 1, greatest(prefix_length - n_unshared, lit(0)).cast("int")
    )
    entries = ranked.join(sets.drop("shingles"), "node").select(
        "node",
        "size",
        "parity",
        n_unshared.alias("unshared"),
        posexplode(shared_prefix).alias("place", "shingle"),
    )
    position = (col("unshared") + col("place")).alias("rarer")
    return entries.select(
        "shingle", struct(position, "node", "size", "parity").alias("entry")
    )


def _with_component(
    rows: DataFrame, components: DataFrame, entry_col: str
) -> DataFrame:
    node = col(entry_col)["node"]
    joined = rows.withColumn("node", node).join(components, "node", "left")
    return joined.withColumn(
        f"{entry_col}_component", coalesce("component", "node")
    ).drop("node", "component")


def _find_candidate_pairs(
    entry_pairs: DataFrame, left: Column, right: Column, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs that pass the positional and parity filters.

    The positional bound assumes that the shingle a pair was joined on is its rarest common shingle.
    """
    total_size = left["size"] + right["size"]
    position_bound = least(left["size"] - left["rarer"], right["size"] - right["rarer"])
    bit_diffs = (
        bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    parity_bound = shiftright(total_size - reduce(add, bit_diffs), 1)
    is_candidate = (
        _meets_threshold(position_bound, total_size, threshold)
        & _meets_threshold(parity_bound, total_size, threshold)
        & (left["node"] != right["node"])
    )
    pair_ids = least(left["node"], right["node"]).alias("low"), greatest(
        left["node"], right["node"]
    ).alias("high")
    return entry_pairs.filter(is_candidate).select(*pair_ids).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity, computed from per-fragment overlaps, meets the threshold."""

    def get_segment(fragment: int) -> Column:
        return F.filter(
            "shingles",
            lambda shingle: shiftrightunsigned(shingle, 64 - FRAGMENT_BITS) == fragment,
        )

    def explode_segments(side: str) -> DataFrame:
        segments = posexplode(
            array(*map(get_segment, range(2**FRAGMENT_BITS)))
        ).alias("fragment", f"{side}_segment")
        return sets.select(
            col("node").alias(side), col("size").alias(f"{side}_size"), segments
        )

    overlaps = (
        pairs.join(explode_segments("high"), "high")
        .join(explode_segments("low"), ["low", "fragment"])
        .groupBy("low", "high", (col("low_size") + col("high_size")).alias("sizes"))
        .agg(
            F.sum(F.size(array_intersect("low_segment", "high_segment"))).alias(
                "overlap"
            )
        )
    )
    return overlaps.filter(
        _meets_threshold(col("overlap"), col("sizes"), threshold)
    ).select("low", "high")


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the text index of each hash."""
    tokens, text_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    words_left = np.cumsum(word_counts)[text_indices] - np.arange(len(text_indices))
    hashes = hash_words(tokens)
    shingles = hashes.copy()
    for step in range(1, words):
        np.copyto(
            shingles[:-step],
            chain_hashes(shingles[:-step], hashes[step:]),
            where=words_left[:-step] > step,
        )
    is_complete = words_left >= np.minimum(word_counts, words)[text_indices]
    shingles = shingles[is_complete]
    text_indices = text_indices[is_complete]
    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_indices)) + 1):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first_occurrence], text_indices[is_first_occurrence]


def _extract_first_fragment(
    texts: pa.Array, words: int, share: float
) -> pa.StructArray:
    """Return each text's shingle count and its segment in the lowest fraction ``share`` of the hash range."""
    shingles, text_indices = _build_shingle_sets(texts, words)
    in_range = shingles <= np.uint64(int(share * 2**64) - 1)
    segments = to_list_array(
        shingles[in_range].view(np.int64),
        np.bincount(text_indices[in_range], minlength=len(texts)),
    )
    sizes = pa.array(np.bincount(text_indices, minlength=len(texts)), pa.int32())
    return pa.StructArray.from_arrays([sizes, segments], ["size", "segment"])


def _compute_signatures(texts: pa.Array, words: int) -> pa.StructArray:
    """Return each text's shingles and a bitmap with the parity of its shingle count in each of 256 hash ranges.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    shingles, text_indices = _build_shingle_sets(texts, words)
    n_bits = 64 * _PARITY_WORDS
    bit_indices = text_indices * n_bits + (
        shingles // np.uint64(2**64 // n_bits)
    ).astype(np.int64)
    parity_bits = np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2
    parity = to_list_array(
        np.packbits(parity_bits).view(np.int64), np.full(len(texts), _PARITY_WORDS)
    )
    sets = to_list_array(
        shingles.view(np.int64), np.bincount(text_indices, minlength=len(texts))
    )
    return pa.StructArray.from_arrays([sets, parity], ["shingles", "parity"])
