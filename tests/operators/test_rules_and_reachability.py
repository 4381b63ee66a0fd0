import pytest
from pyspark.sql.functions import col

from clearloom.operators.reachability import shortest_distances
from clearloom.operators.rules import failed_rules, evaluate_rules, require_unique
from clearloom.sources.tables import create_small_table
from tests.rows import values


def test_null_result_passes_rule_and_duplicates_count_once(spark):
    df = create_small_table(
        spark, [(1, 2), (2, -3), (2, -3), (3, None)], "id int, value int"
    )
    rules = {
        "positive": col("value") > 0,
        "even": col("value") % 2 == 0,
        "present": col("value").isNotNull(),
    }
    assert values(evaluate_rules(df, rules, once_per="id")) == [
        ("positive", 2, 1),
        ("even", 2, 1),
        ("present", 2, 1),
    ]
    assert values(df, failed_rules(rules)) == [
        None,
        "even,positive",
        "even,positive",
        "present",
    ]


@pytest.mark.parametrize(
    ("ids", "complaint"),
    [(["a", "b", "a"], "2 row.* 'a'"), (["a", None], "1 row.* None")],
)
def test_require_unique_reports_duplicate_or_null_key(spark, ids, complaint):
    with pytest.raises(ValueError, match=complaint):
        require_unique(
            create_small_table(spark, [(key,) for key in ids], "id string"),
            "id",
            "things",
        )


def test_shortest_distances_handles_cycles_self_loops_and_duplicates(spark):
    edges = [
        *zip("abcdefgh", "bcdefgha"),
        ("a", "a"),
        ("a", "b"),
        ("b", "e"),
        ("x", "y"),
        (None, "z"),
        ("a", None),
    ]
    expected = set()
    for origin in "agz":
        visited, frontier, distance = {origin}, {origin}, 0
        while (
            frontier := {
                target for source, target in edges if source in frontier and target
            }
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected |= {(origin, node, distance) for node in frontier}

    origins_df = create_small_table(
        spark, [("a",), ("a",), ("g",), ("z",)], "origin string"
    )
    result_df = shortest_distances(
        create_small_table(spark, edges, "source string, target string"), origins_df
    )
    assert sorted(values(result_df)) == sorted(expected)
