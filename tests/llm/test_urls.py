import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    beta_quantile,
    host_reputation,
    classify_urls,
)
from tests.helpers import bag
from tests.llm.corpus import with_conflicting_columns

# All hosts and their outcome histories are synthetic.
PAGES = "page_id bigint, url string"
OUTCOMES = "url string, is_bad boolean"


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    rules = [
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "site.org", "/es/"),
        Rule(ALLOW, "tie.net"),
        Rule(BLOCK, "tie.net"),
    ]
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "HTTP://WWW.Site.ORG/es/A?x=/#y",
            "www.site.org",
            "/es/A",
            "site.org/es/",
            BLOCK,
        ),
        ("http://site.org/ES/", "site.org", "/ES/", "org/", ALLOW),
        ("http://mysite.org/es/", "mysite.org", "/es/", "org/", ALLOW),
        ("http://site.org?next=http://b.org/", "site.org", "", None, ALLOW),
        ("http://É.site.org:80/es/\n", "É.site.org:80", "/es/\n", None, ALLOW),
        (f"://tie.net{long_path}", "tie.net", long_path, "tie.net", BLOCK),
        ("site.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, url) for url, *_ in cases] * 2, PAGES)
    )
    outcomes_df = spark.createDataFrame([("http://site.org/", None)], OUTCOMES)
    classified_df = classify_urls(pages_df, outcomes_df, rules).select(
        "host", "path", "rule", "verdict"
    )
    assert bag(classified_df) == bag(case[1:] for case in cases * 2)
    assert classify_urls(pages_df.limit(0), outcomes_df.limit(0)).count() == 0


def test_hosts_with_little_history_fall_back_to_domain_reputation(spark):
    host_counts = {
        f"{host}.site{site}.co.uk": (30, 3) for host in "abc" for site in range(12)
    }
    host_counts |= {f"{host}.junk.co.uk": (30, 28) for host in range(30)}
    host_counts |= {
        "slip.site0.co.uk": (1, 1),
        "hacked.site1.co.uk": (3_000, 2_700),
        "honest.junk.co.uk": (300, 9),
    }
    rows = [
        (f"http://{host}/", page < bad_count)
        for host, (page_count, bad_count) in host_counts.items()
        for page in range(page_count)
    ]
    expected = {
        "slip.site0.co.uk": ALLOW,
        "hacked.site1.co.uk": BLOCK,
        "new.site1.co.uk": ALLOW,
        "me@new.junk.co.uk.:8080": BLOCK,
        "honest.junk.co.uk": ALLOW,
        "pardoned.junk.co.uk": ALLOW,
        "unknown.example": ALLOW,
        "192.0.2.1": ALLOW,
    }
    pages_df = spark.createDataFrame(
        [(0, f"http://{host}/") for host in expected], PAGES
    )
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame(rows, OUTCOMES),
        [Rule(ALLOW, "pardoned.junk.co.uk")],
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_means = enumerate(rng.beta(2, 4, 60))
    true_rates = {
        f"h{host}.d{domain}.test": rng.beta(40 * mean, 40 * (1 - mean))
        for domain, mean in domain_means
        for host in range(10)
    }
    outcomes_by_host = {
        host: (rng.random(5) < rate).tolist() for host, rate in true_rates.items()
    }
    observations = [
        (host, is_bad) for host in outcomes_by_host for is_bad in outcomes_by_host[host]
    ]
    estimates = host_reputation(
        spark.createDataFrame(observations, "host string, is_bad boolean")
    ).collect()
    raw_mse = np.mean(
        [
            (np.mean(outcomes_by_host[host]) - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.host]) ** 2 for row in estimates])
        < raw_mse / 3
    )
    assert np.mean(
        [row.bad_rate_bound <= true_rates[row.host] for row in estimates]
    ) == pytest.approx(0.9, abs=0.06)


def test_beta_quantiles_match_simulation(spark):
    shape_params_df = spark.createDataFrame(
        [(2, 2), (1, 9), (12, 3), (40, 300)], "alpha int, beta int"
    )
    concentration = F.col("alpha") + F.col("beta")
    for alpha, beta, actual in shape_params_df.select(
        "*", beta_quantile(0.1, F.col("alpha") / concentration, concentration)
    ).collect():
        assert actual == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(alpha, beta, 100_000), 0.1),
            abs=0.02,
        )
