import numpy as np
import pytest
from pyspark.sql.functions import col

from clearloom.llm.jobs import URL_RULES
from clearloom.llm.url_reputation import beta_quantile, classify_urls
from clearloom.sources.tables import create_small_table
from tests.llm.corpus import with_conflicting_columns


def collect_url_verdicts(spark, outcomes, rules=()):
    rows = [(page_id, *outcome) for page_id, outcome in enumerate(outcomes)]
    pages_df = with_conflicting_columns(
        create_small_table(spark, rows, "page_id long, url string, good boolean")
    )
    return sorted(classify_urls(pages_df, rules).collect())


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://a.net/fr/b://c.com/": ("a.net", "/fr/b://c.com/", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://É.NET/es/\n"
        + "x" * 100_000: ("É.net", "/es/\n" + "x" * 100_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(spark, [(url, None) for url in expected] * 2, URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values()
    ] * 2


def test_domain_prior_dominates_until_host_has_enough_samples(spark):
    def make_pages(host, good_count, bad_count):
        return [(f"http://{host}/", True)] * good_count + [
            (f"http://{host}/", False)
        ] * bad_count

    outcomes = [
        page for n in range(12) for page in make_pages(f"h{n}.fine{n % 3}.co.uk", 28, 2)
    ]
    outcomes += [
        page for n in range(12) for page in make_pages(f"h{n}.spam.co.uk", 1, 19)
    ]
    outcomes += (
        make_pages("unlucky.fine0.co.uk", 0, 1)
        + make_pages("hacked.fine1.co.uk", 5, 400)
        + make_pages("lucky.spam.co.uk", 1, 0)
    )
    outcomes += make_pages("awful.com", 0, 150)
    unlabelled_hosts = [
        "new.spam.co.uk",
        "new.fine2.co.uk",
        "me@hacked.fine1.co.uk.:8080",
        "10.0.0.1",
    ]
    verdicts = {
        row.host: row.verdict
        for row in collect_url_verdicts(
            spark,
            outcomes + [(f"http://{host}/", None) for host in unlabelled_hosts],
            URL_RULES,
        )
    }
    assert [verdicts[host] for host in unlabelled_hosts] == [
        "block",
        "allow",
        "block",
        "allow",
    ]
    labelled_hosts = ["unlucky.fine0.co.uk", "hacked.fine1.co.uk", "h1.fine1.co.uk"]
    assert [verdicts[host] for host in labelled_hosts] == ["allow", "block", "allow"]
    assert verdicts["awful.com"] == "allow"


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(4)
    true_rates = rng.beta(14, 6, 400)
    samples = rng.random((400, 8)) < true_rates[:, None]
    rows = collect_url_verdicts(
        spark,
        [
            (f"http://h{host}.example.org/", bool(is_good))
            for host in range(400)
            for is_good in samples[host]
        ],
    )
    estimates = np.array([row.good_rate for row in rows[::8]])
    assert (
        np.abs(estimates - true_rates).mean()
        < 0.65 * np.abs(samples.mean(axis=1) - true_rates).mean()
    )
    assert estimates == pytest.approx((samples.sum(axis=1) + 14) / 28, abs=0.08)


def test_beta_quantile_approximates_empirical_quantile(spark):
    shapes = [(1.0, 1.0), (2.0, 8.0), (0.5, 10.0), (30.0, 5.0), (200.0, 300.0)]
    quantiles_df = create_small_table(spark, shapes, "a double, b double").select(
        beta_quantile(col("a"), col("b"), 0.95)
    )
    expected = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.95)
        for shape in shapes
    ]
    assert [quantile for (quantile,) in quantiles_df.collect()] == pytest.approx(
        expected, abs=0.03
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, []) == []
