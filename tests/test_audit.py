"""Tests for audit rules on resource settings. All resources, including their malformed settings, are synthetic."""

import pytest

from edgeloom.audit import network, reports, rules
from edgeloom.audit.effects import apply_effect
from edgeloom.plans.admission import split_requests
from tests.helpers import bag, get_executed_plan

VNET_FILTER_SETTINGS = (
    '"publicNetworkAccess":"Enabled","isVirtualNetworkFilterEnabled":true'
)
CASES = [
    ("database", "{}", "exposed"),
    ("database", None, "exposed"),
    ("database", '{"publicNetworkAccess":"Disabled"}', "compliant"),
    ("database", f'{{{VNET_FILTER_SETTINGS},"ipRules":[]}}', "compliant"),
    (
        "database",
        f'{{{VNET_FILTER_SETTINGS},"ipRules":[{{"ipAddressOrRange":"192.0.2.1"}}]}}',
        "exposed",
    ),
    (
        "database",
        '{"publicNetworkAccess":"Enabled","isVirtualNetworkFilterEnabled":false}',
        "exposed",
    ),
    ("database", '{"isVirtualNetworkFilterEnabled":true}', "compliant"),
    ("database", '{"isVirtualNetworkFilterEnabled":true,"ipRules":[{}]}', "compliant"),
    ("database", '{"publicNetworkAccess":"Disabled"', "unreadable"),
    (
        "database",
        '{"publicNetworkAccess":"Disabled","publicNetworkAccess":"Enabled"}',
        "exposed",
    ),
    ("storage", "{}", "not_applicable"),
    ("database", '{"publicNetworkAccess":"Enabled","tags":{"a":1,"a":1}}', "exposed"),
    ("database", '{"publicNetworkAccess":"Disabled"},"~end~"] junk', "unreadable"),
    ("database", '{"publicNetworkAccess":"Disabled"}] junk', "unreadable"),
]


@pytest.fixture
def resources(spark):
    rows = [(str(index), "sub", "group", *case) for index, case in enumerate(CASES)]
    return spark.createDataFrame(
        rows, ["id", "subscription", "resource_group", "type", "properties", "expected"]
    )


def test_exposure_verdicts(resources):
    assert [row.verdict for row in network.explain_exposure(resources).collect()] == [
        case[2] for case in CASES
    ]


def test_audited_resource_type_is_configurable(resources):
    audited_df = network.explain_exposure(resources, "storage").where(
        "verdict <> 'not_applicable'"
    )
    assert bag(audited_df.select("type", "verdict")) == bag([("storage", "exposed")])


@pytest.mark.parametrize(
    ("effect", "outcome"),
    [("Deny", "denied"), ("Audit", "flagged"), ("Disabled", "skipped")],
)
def test_policy_effect_determines_outcome(resources, effect, outcome):
    outcomes_df = apply_effect(
        resources.where("expected = 'exposed'"), network.exposure_rule(), effect
    )
    assert {row.outcome for row in outcomes_df.collect()} == {outcome}


def test_rejects_unknown_effect(resources):
    with pytest.raises(ValueError):
        apply_effect(resources, network.exposure_rule(), "deny")


def test_each_request_is_routed_unchanged_to_one_output(resources, tmp_path):
    outputs = split_requests(
        resources.union(resources), network.exposure_rule(), str(tmp_path)
    )
    verdicts_by_decision = {
        "accepted": ["compliant", "not_applicable"],
        "denied": ["exposed"],
        "unreadable": ["unreadable"],
    }
    for decision, output_df in outputs.items():
        assert bag(output_df.drop("outcome")) == bag(
            resources.where(resources.expected.isin(verdicts_by_decision[decision]))
        )


def test_custom_rules_share_single_json_parse(resources):
    custom_rules = [
        rules.Rule(
            "states_access",
            ["database", "storage"],
            rules.absent("publicNetworkAccess"),
        ),
        rules.Rule("always", ["storage"], rules.all_of()),
    ]
    violations_df = rules.violations(
        resources.where("id IN ('2', '6', '8', '10')"), custom_rules
    ).select("id", "rule")
    assert bag(violations_df) == bag(
        [
            ("6", "states_access"),
            ("8", "unreadable"),
            ("10", "states_access"),
            ("10", "always"),
        ]
    )
    assert get_executed_plan(violations_df).count("parseJson") == 1


def test_rollup_includes_grand_total_when_no_databases_exist(resources):
    totals_df = reports.rollup(
        resources.where("type = 'storage'"), network.exposure_rule()
    )
    assert bag(totals_df) == bag([("all", None, None, 0, 0, 0, None)])
