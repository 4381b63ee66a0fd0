"""URL filtering by explicit rules and empirical-Bayes host reputation.

A site's rate of good pages has a beta prior, centred on its parent's estimate excluding the site's own pages. Hosts
shrink towards their registered domain, domains towards their public suffix, and suffixes towards the whole crawl.
Prior strength is estimated per level from the variance between siblings. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from clearloom.llm.skew import skew_aware_lookup
from clearloom.sources.workspace import materialize

# Common two-label public suffixes. Any other host's suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Bounds on prior strength, in pages, and the default when there are no siblings to estimate it from.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 100.0
_DEFAULT_PRIOR = 10.0


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's posterior.

    A host is blocked if the upper bound of its good rate, at the given confidence, is below ``min_good_rate``.
    A host without labelled pages inherits its parent's estimate, and with no labels at all every host is allowed.
    URLs that are null or lack ``://`` have an empty host and path, and share one reputation. Block rules win ties
    between rules of equal length. Duplicate rows are each counted and returned.

    Args:
        pages: ``page_id``, ``url`` and the Boolean outcome ``good``, null if unlabelled. Other columns are ignored.
        suffixes: the public suffixes that have more than one label.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the posterior's ``good_rate`` and ``upper_bound``.
    """
    host = translate(
        regexp_extract("url", "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract("url", "://[^/?#]*([^?#]*)", 1)
    parsed_df = pages.select(
        "page_id", "good", host.alias("host"), path.alias("path")
    ).fillna("", ["host", "path"])
    # Strip credentials, the port and any trailing dot so that they cannot give a host a separate reputation.
    parsed_df = materialize(
        parsed_df.withColumn(
            "site", regexp_replace("host", r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
        )
    )

    scored_df = skew_aware_lookup(
        parsed_df,
        compute_host_reputations(parsed_df, confidence, suffixes),
        "site",
        "pages",
    )
    rule = _match_longest_rule(rules)
    reputation_verdict = when(col("upper_bound") < min_good_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], reputation_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "good_rate",
        "upper_bound",
    )


def compute_host_reputations(
    outcomes: DataFrame, confidence: float, suffixes: Sequence[str]
) -> DataFrame:
    """Compute ``pages`` and the posterior ``good_rate`` and ``upper_bound`` per ``site`` from the ``good`` labels."""
    page_counts = outcomes.select(
        col("site").alias("parent"),
        col("good").isNotNull().cast("long").alias("labelled"),
        coalesce(col("good").cast("long"), lit(0)).alias("good"),
    )
    host_counts = _aggregate_by_parent(
        page_counts, _ancestor_domain(suffixes, extra_labels=1)
    )
    domain_counts = _aggregate_by_parent(
        host_counts, _ancestor_domain(suffixes, extra_labels=0)
    )
    suffix_counts = _aggregate_by_parent(domain_counts, lit(""))
    level_df = _aggregate_by_parent(suffix_counts, lit("")).withColumns(
        {"prior_rate": lit(0.5), "prior_pages": lit(2.0)}
    )
    for children in (suffix_counts, domain_counts, host_counts):
        level_df = _with_priors(children, level_df)

    alpha = col("good") + col("prior_rate") * col("prior_pages")
    beta = col("labelled") + col("prior_pages") - alpha
    return level_df.select(
        "site",
        col("children").alias("pages"),
        (alpha / (alpha + beta)).alias("good_rate"),
        beta_quantile(alpha, beta, confidence).alias("upper_bound"),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate an upper quantile of a beta distribution by the Cornish-Fisher expansion up to the skewness term."""
    z = NormalDist().inv_cdf(probability)
    total = alpha + beta
    stddev = sqrt(alpha * beta / (total + 1)) / total
    skewness = try_divide(
        2 * (beta - alpha) * sqrt(total + 1), (total + 2) * sqrt(alpha * beta)
    )
    # Beyond this range the expansion is no longer monotonic.
    clamped_skewness = greatest(least(skewness, lit(2.0)), lit(-2.0))
    return least(
        alpha / total + stddev * (z + clamped_skewness * (z * z - 1) / 6), lit(1.0)
    )


def _ancestor_domain(suffixes: Sequence[str], extra_labels: int) -> Column:
    """Return a site's public suffix plus ``extra_labels`` labels. An IP address is its own domain, with no suffix."""
    suffix_length = lit(1)
    for label_count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [
            suffix for suffix in suffixes if suffix.count(".") + 1 == label_count
        ]
        suffix_length = when(
            substring_index("site", ".", -label_count).isin(candidates), label_count
        ).otherwise(suffix_length)
    ancestor = call_function(
        "substring_index", "site", lit("."), -(suffix_length + extra_labels)
    )
    is_ip_address = col("site").rlike(r"\A([0-9.]+\z|\[)")
    return when(is_ip_address, col("site") if extra_labels else lit("")).otherwise(
        ancestor
    )


def _aggregate_by_parent(children: DataFrame, next_parent: Column) -> DataFrame:
    aggregates = (
        count("*").alias("children"),
        F.sum("labelled").alias("labelled"),
        F.sum("good").alias("good"),
    )
    return materialize(
        children.groupBy(col("parent").alias("site"))
        .agg(*aggregates)
        .withColumn("parent", next_parent)
    )


def _with_priors(sites: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``prior_rate``, the parent's posterior mean excluding the site's own pages, and ``prior_pages``."""
    parent_lookup_df = parents.select(
        col("site").alias("parent"),
        col("children").alias("siblings"),
        struct("labelled", "good", "prior_rate", "prior_pages").alias("up"),
    )
    parent_stats = col("up")
    leave_one_out_alpha = (
        parent_stats["good"]
        - col("good")
        + parent_stats["prior_rate"] * parent_stats["prior_pages"]
    )
    prior_rate = leave_one_out_alpha / (
        parent_stats["labelled"] - col("labelled") + parent_stats["prior_pages"]
    )
    sites_with_parents = materialize(
        skew_aware_lookup(sites, parent_lookup_df, "parent", "siblings").withColumn(
            "prior_rate", prior_rate
        )
    )
    return sites_with_parents.withColumn(
        "prior_pages", lit(_estimate_prior_strength(sites_with_parents))
    )


def _estimate_prior_strength(sites_with_parents: DataFrame) -> float:
    """Estimate the beta prior's a + b by the method of moments.

    Pearson's chi-squared statistic of sites around their parent's rate is expected to equal its degrees of freedom,
    plus an overdispersion term proportional to the correlation of pages within a site, which is 1 / (a + b + 1).
    """
    pages = col("labelled")
    parent_pages = col("up.labelled")
    rate = col("up.good") / parent_pages
    degrees_of_freedom = 1 - pages / parent_pages
    informative_df = sites_with_parents.filter(
        (pages > 0) & col("up.good").between(1, parent_pages - 1)
    )
    chi_squared = (col("good") - pages * rate) ** 2 / (pages * rate * (1 - rate))
    excess, scale = informative_df.agg(
        F.sum(chi_squared - degrees_of_freedom), F.sum((pages - 1) * degrees_of_freedom)
    ).first()
    if not scale:
        return _DEFAULT_PRIOR
    return (
        min(max(scale / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    rule_matches = (
        when(
            host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
