"""URL filtering based on explicit rules, with host reputation as the fallback.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate is distributed around the rate of its
registered domain, the domain's around that of its suffix, and the suffix's around the global rate. The dispersion is
estimated from the labelled pages (empirical Bayes). Hosts with few labels therefore shrink towards their parent's
rate, while hosts with many labels are scored mostly on their own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.values import ascii_lower, column
from edgeloom.operators.keyed import lookup_join
from edgeloom.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "github.io",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("host", "domain", "suffix", "everything")
# Minimum and maximum prior weight, in pages, and the default when there are too few labels to estimate it.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 200.0
_DEFAULT_PRIOR = 10.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    credibility: float = 0.9,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, and host ``bad_rate`` and ``bad_rate_bound``.

    ``outcomes`` holds the labelled pages, with the URL column and a boolean ``is_bad``. The matching rule with the
    longest combined host and path takes precedence, and block rules win ties. If no rule matches, a page is blocked
    when its host's bad-page rate exceeds ``max_bad_rate`` with posterior probability ``credibility``.

    URLs that are null or have no ``://`` are grouped under the empty host. Neither pages nor outcomes are
    deduplicated. Null outcomes are ignored, and if there are no outcomes, only rules block pages. An empty ``pages``
    input produces an empty result.
    """
    url = column(url_column)
    parsed = pages.select(
        column(id_column).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    parsed = parsed.withColumn("name", _normalize_host(F.col("host")))
    labelled = outcomes.select(_normalize_host(url_host(url)).alias("host"), "is_bad")
    observations = labelled.unionByName(
        parsed.select(F.col("name").alias("host")), allowMissingColumns=True
    )
    reputation = host_reputation(
        observations, credibility=credibility, suffixes=suffixes
    )
    scored = lookup_join(parsed, reputation, {"name": "host"}).withColumn(
        "rule", _best_rule(rules)
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("rule.text").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def host_reputation(
    observations: DataFrame,
    *,
    credibility: float = 0.9,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return each ``host`` with its posterior mean ``bad_rate`` and lower credible bound ``bad_rate_bound``.

    ``observations`` has a ``host`` and a nullable ``is_bad`` per page. Counts are first aggregated bottom-up, with
    each child's contribution limited by its level's prior weight so that one large host can't dominate its siblings.
    Priors are then propagated top-down, excluding each child's own contribution to avoid double counting.
    """
    counts = F.count("is_bad").cast("double").alias("pages"), F.count_if("is_bad").cast(
        "double"
    ).alias("bad")
    nodes = _with_domain_and_suffix(observations.groupBy("host").agg(*counts), suffixes)
    with Scratch(observations.sparkSession) as scratch:
        levels = []
        for depth, parent in enumerate(_LEVELS[1:], 1):
            nodes = scratch.keep(nodes)
            weight = _estimate_prior_weight(nodes, parent)
            levels.append((nodes, parent, weight))
            parent_counts = (
                F.sum(_effective_count(name, weight)).alias(name)
                for name in ("pages", "bad")
            )
            nodes = nodes.groupBy(*_LEVELS[depth:]).agg(*parent_counts)

        # Use a uniform prior for the global rate.
        posterior = nodes.select(
            "everything",
            (F.col("bad") + 1).alias("alpha"),
            (F.col("pages") + 2).alias("total"),
        )
        for level, (nodes, parent, weight) in reversed(
            list(zip(_LEVELS, levels, strict=False))
        ):
            leave_one_out_alpha = F.col("alpha") - _effective_count("bad", weight)
            leave_one_out_total = F.col("total") - _effective_count("pages", weight)
            # Moment-match a beta prior to the variance of the parent's rate plus the variance between siblings.
            prior = weight * leave_one_out_total / (weight + leave_one_out_total + 1)
            alpha, total = (
                F.col("bad") + prior * leave_one_out_alpha / leave_one_out_total,
                F.col("pages") + prior,
            )
            posterior = lookup_join(nodes, posterior, [parent]).select(
                level, alpha.alias("alpha"), total.alias("total")
            )
        mean = F.col("alpha") / F.col("total")
        lower_bound = beta_quantile(1 - credibility, mean, F.col("total"))
        return materialize(
            posterior.select(
                "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
            )
        )


def beta_quantile(probability: float, mean: Column, concentration: Column) -> Column:
    """Approximate a beta quantile using the Cornish-Fisher expansion. ``concentration`` is alpha + beta."""
    z_score = NormalDist().inv_cdf(probability)
    stddev = F.sqrt(mean * (1 - mean) / (concentration + 1))
    skew_correction = (z_score**2 - 1) * (1 - 2 * mean) / (3 * (concentration + 2))
    return F.least(
        F.greatest(mean + z_score * stddev + skew_correction, F.lit(0.0)), F.lit(1.0)
    )


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, which should not affect a host's reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and its ``suffix``. An IP address is its own domain and has an empty suffix."""
    host = F.col("host")
    is_ip_address = host.rlike(r"\A(?:[0-9.]+\z|\[)")
    domain = F.when(is_ip_address, host)
    suffix = F.when(is_ip_address, "")
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}, reverse=True):
        candidate_suffix = F.substring_index(host, ".", -num_labels)
        is_suffix = candidate_suffix.isin(
            [name for name in suffixes if name.count(".") + 1 == num_labels]
        )
        domain = domain.when(is_suffix, F.substring_index(host, ".", -num_labels - 1))
        suffix = suffix.when(is_suffix, candidate_suffix)
    return hosts.withColumns(
        {
            "domain": domain.otherwise(F.substring_index(host, ".", -2)),
            "suffix": suffix.otherwise(F.substring_index(host, ".", -1)),
            "everything": F.lit(True),
        }
    )


def _effective_count(count_column: str, prior_weight: float) -> Column:
    """Return the down-weighted count that a child contributes to its parent."""
    return (
        F.col(count_column)
        * (prior_weight + 1)
        / (prior_weight + F.greatest("pages", F.lit(1.0)))
    )


def _estimate_prior_weight(nodes: DataFrame, parent_column: str) -> float:
    """Estimate the prior weight (alpha + beta) from the variance between siblings, using the ANOVA estimator.

    Nodes are weighted by page count, capped at the maximum prior weight so that the largest host doesn't dominate.
    """
    pages = F.col("pages")
    bad = F.col("bad")
    members = F.col("members")
    weight = F.least(pages, F.lit(_STRONGEST_PRIOR))
    group_stats = (
        nodes.where(pages > 0)
        .withColumns({"pages": weight, "bad": weight * bad / pages})
        .groupBy(parent_column)
        .agg(
            F.count("*").alias("members"),
            F.sum(pages).alias("pages"),
            F.sum(bad).alias("bad"),
            F.sum(bad * bad / pages).alias("fitted"),
            F.sum(pages * pages).alias("squares"),
        )
        .where(members > 1)
    )
    ss_between, dof_between, ss_within, dof_within, size_factor = group_stats.agg(
        F.sum(F.col("fitted") - bad * bad / pages),
        F.sum(members - 1),
        F.sum(bad - F.col("fitted")),
        F.sum(pages - members),
        F.sum(pages - F.col("squares") / pages),
    ).first()
    if not dof_between or dof_within < 1:
        return _DEFAULT_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / size_factor
    return (
        _STRONGEST_PRIOR
        if var_between * _STRONGEST_PRIOR <= var_within
        else max(var_within / var_between, _WEAKEST_PRIOR)
    )


def _best_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``text`` and ``verdict`` of the highest-priority rule matching ``host`` and ``path``, or null."""
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("text"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<text: string, verdict: string>")
    )
