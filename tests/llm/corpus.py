"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from clearloom.sources.tables import create_small_table

FUNCTION_WORDS = ("the", "of", "and", "a", "to", "in", "is", "it")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "\0",
    "été\xa0ÉTÉ 😀 İß",
    "a\x1cb\x85c\u2028d",
    "\n\nend\n",
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "words",
    "lines",
    "kept",
    "score",
    "size",
    "key",
    "shard",
    "slot",
    "count",
    "rows",
    "node",
    "pool",
    "host",
    "site",
    "rule",
    "set",
    "ids",
    "quality",
    "component_id",
    "fingerprint",
    "space",
    "n_words",
    "a.b",
)


def prose(
    seed,
    length=120,
    syllables=("ba", "ko", "ri", "ten", "mul", "sa", "ver", "lo", "ding", "es", "pa"),
):
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(length)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, length, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def junk(seed, length=120):
    words = prose(seed, length).split()
    return (
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[: length // 12] for _ in range(12)),
    )[seed % 4]


def make_near_duplicate(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            ([], [f"new{rng.randrange(10**9)}"], [words[index], "the"])
        )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame from texts (assigned IDs from 0) or from (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}
