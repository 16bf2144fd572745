"""Tests that profiles are never broadcast: they repeat per run date and can outgrow the driver."""

import pytest

from creditmart.analysis import labels
from creditmart.operators.joins import join_on_keys
from creditmart.queries.inputs import Inputs
from creditmart.queries.labels import HEALTH_SCORES
from creditmart.session import materialize
from tests import tables
from tests.test_plans import get_physical_plan


@pytest.fixture
def inputs(spark, tmp_path):
    data_dir = tables.write_sources(
        spark,
        tmp_path,
        loan_ledger=tables.make_ledger(spark, {}),
        customer_attributes=tables.attributes(spark, {"occupation": "Baker"}),
        customer_financials=tables.financials(spark, {"credit_mix": "Good"}),
    )
    return Inputs(spark, data_dir)


def test_profile_score_auc_does_not_broadcast(inputs):
    auc_df = labels.compute_profile_score_auc(
        inputs.labels, inputs.extended_financials, HEALTH_SCORES
    )
    assert "Broadcast" not in get_physical_plan(auc_df)


def test_default_rate_by_segment_does_not_broadcast(inputs):
    attributes_df = materialize(inputs.attributes)
    rates_df = labels.default_rate_by_segment(
        inputs.labels, attributes_df, inputs.financials
    )
    assert "Broadcast" not in get_physical_plan(rates_df)
    assert {"Baker", "Good"} < set(tables.column(rates_df, "segment"))


def test_lookup_with_small_size_estimate_is_not_broadcast(inputs):
    profiles_df = inputs.financials.selectExpr(
        "customer_id", "processing_date AS snapshot_date", "credit_mix"
    )
    joined_df = join_on_keys(
        inputs.labels, ["customer_id", "snapshot_date"], lookups=[profiles_df]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert tables.column(joined_df, "credit_mix") == ["Good"]
