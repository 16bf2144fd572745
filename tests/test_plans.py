"""Tests for the physical plan properties needed to scale to large inputs."""

import re

from creditmart.analysis import profiling
from creditmart.plans import bronze, gold, silver
from creditmart.queries.inputs import RUN_DATES, Inputs
from creditmart.queries.portfolio import mob_values_by_date
from creditmart.session import materialize


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_string_date_filter_is_pushed_down(spark, tiny_dir):
    bronze_df = bronze.ledger(Inputs(spark, tiny_dir).raw_ledger, RUN_DATES[:1])
    assert "PushedFilters: [In(snapshot_date" in get_physical_plan(bronze_df)


def test_report_scan_prunes_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(mob_values_by_date(spark, tiny_dir))
    assert "ReadSchema: struct<installment_num:int,snapshot_date:string>" in plan


def test_scan_count_is_independent_of_date_count(spark, tiny_dir):
    source_df = Inputs(spark, tiny_dir).raw_clickstream
    for dates in (RUN_DATES[:1], RUN_DATES):
        assert (
            get_physical_plan(
                silver.clickstream(bronze.clickstream(source_df, dates))
            ).count("FileScan")
            == 2
        )


def test_salted_feature_join_shuffles_each_table_once(spark, odd_dir, as_if_large):
    inputs = Inputs(spark, odd_dir)
    input_dfs = map(
        materialize, (inputs.clicks, inputs.loans, inputs.attributes, inputs.financials)
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*",
        get_physical_plan(gold.core_features(*input_dfs)),
    )
    assert len(shuffles) == 4 and all("_salt" in shuffle for shuffle in shuffles)


def test_top_values_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    top_values_df = profiling.top_values({"ledger": Inputs(spark, tiny_dir).raw_ledger})
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(top_values_df))
