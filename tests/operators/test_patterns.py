from itertools import product
from random import Random

import pytest

from clearloom.operators.patterns import (
    Pattern,
    TripleTable,
    Var,
    match_patterns,
    optional,
)
from clearloom.sources.tables import create_small_table
from tests.rows import values

X, Y, Z, P = map(Var, "xyzp")

QUERIES = {
    "star": [(0, X, "knows", Y), (0, X, "pays", Z)],
    "one predicate twice": [(0, X, "knows", Y), (0, X, "knows", Z)],
    "chain across graphs": [(0, X, "knows", Y), (1, Y, "pays", Z)],
    "triangle": [(0, X, "knows", Y), (0, Y, "knows", Z), (1, Z, "pays", X)],
    "constant object": [(0, X, "knows", "a"), (1, Y, "pays", X)],
    "constant subject": [(0, "a", "knows", X)],
    "variable predicate": [(0, "a", P, X), (1, X, P, Y)],
    "self loop": [(0, X, P, X)],
}


@pytest.fixture(scope="module")
def triples():
    all_triples = list(product("abcdef", ["knows", "pays"], "abcdef"))
    return [Random(seed).sample(all_triples, 30) for seed in (1, 2)]


@pytest.fixture(scope="module")
def graphs(spark, triples):
    schema = "subject string, predicate string, object string"
    return [
        TripleTable(create_small_table(spark, graph_triples, schema))
        for graph_triples in triples
    ]


def brute_force_matches(triples, query):
    for candidate in product(*(triples[graph] for graph, *_ in query)):
        pairs = [
            pair
            for (_, *terms), triple in zip(query, candidate)
            for pair in zip(terms, triple)
        ]
        binding = {term: value for term, value in pairs if isinstance(term, Var)}
        if all(binding.get(term, term) == value for term, value in pairs):
            yield tuple(binding.values())


@pytest.mark.parametrize("name", QUERIES)
def test_match_finds_every_binding_once(triples, graphs, name):
    result_df = match_patterns(
        *(Pattern(graphs[graph], *terms) for graph, *terms in QUERIES[name])
    )
    expected = sorted(brute_force_matches(triples, QUERIES[name]))
    assert expected
    assert sorted(map(tuple, result_df.collect())) == expected


def test_optional_patterns_keep_unmatched_bindings(spark):
    rows = [
        ("a", "name", "Ada"),
        ("a", "age", "36"),
        ("b", "name", "Bo"),
        ("b", "note", "not a number"),
    ]
    graph = TripleTable(
        create_small_table(
            spark, rows, "subject string, predicate string, object string"
        )
    )
    result_df = optional(
        match_patterns(Pattern(graph, X, "name", Y)),
        Pattern(graph, X, "age", Var("age", "int")),
        default=0,
    )
    assert sorted(values(result_df)) == [("a", "Ada", 36), ("b", "Bo", 0)]


def test_rejects_disconnected_patterns(graphs):
    with pytest.raises(ValueError, match="share no variable"):
        match_patterns(
            Pattern(graphs[0], X, "knows", Y), Pattern(graphs[0], Z, "pays", "a")
        )
