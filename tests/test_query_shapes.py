"""Tests for the physical plan properties that queries need to run at scale."""

import re
from dataclasses import replace

import pytest

from offblock.model.scoring import score_in_detail
from offblock.model.store import load_model
from offblock.plans.catalog import get_all_queries
from offblock.sources.tables import read_table
from offblock.streaming.scoring import score_messages
from tests.helpers import make_distance_tree

ROW_WISE_QUERIES = [
    "balanced_training_sample",
    "clean_whole_network",
    "flag_delayed_flights",
    "read_flight_json",
    "read_ontime_csv",
    "score_with_saved_tree",
]
AGGREGATE_QUERIES = [
    "cleaning_funnel_counts",
    "cleaning_losses_by_origin",
    "evaluate_saved_tree",
    "missing_value_counts",
    "model_quality_by_route",
    "network_delay_reports",
    "predictions_by_route",
    "sampled_delay_rates",
    "top_delayed_routes",
]
JOIN_QUERIES = ["repeated_flight_ids", "training_feature_vectors"]

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def get_max_method_size(codegen_output):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


@pytest.fixture
def explain(spark, data_dir, capsys):
    def explain_query(name, mode="simple", transform=lambda df: df):
        result_df = transform(get_all_queries()[name](spark, data_dir))
        if mode == "codegen":
            result_df.collect()
        result_df.explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_have_no_shuffle_join_or_udf(explain, name):
    assert not re.search("Exchange|Join|Python|UDF|lambdafunction", explain(name))


@pytest.mark.parametrize("name", AGGREGATE_QUERIES)
def test_reports_use_single_scan_and_partial_aggregation(explain, name):
    plan = explain(name)
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Join|Window|Python|UDF|lambdafunction", plan)


@pytest.mark.parametrize("name", ROW_WISE_QUERIES + AGGREGATE_QUERIES + JOIN_QUERIES)
def test_codegen_stays_under_jit_limit(explain, name):
    assert get_max_method_size(explain(name, "codegen")) < JIT_LIMIT


@pytest.mark.parametrize("tests", [1, 43, 63, 1023, 4095])
@pytest.mark.parametrize(
    ("apply", "table"),
    [(score_in_detail, "test_flights"), (score_messages, "flight_messages")],
)
def test_scoring_codegen_stays_under_jit_limit_across_tree_sizes(
    spark, data_dir, capsys, apply, table, tests
):
    model = replace(load_model(spark, data_dir), tree=make_distance_tree(tests + 1))
    apply(read_table(spark, data_dir, table), model).explain("codegen")
    codegen_output = capsys.readouterr().out
    assert get_max_method_size(codegen_output) < JIT_LIMIT
    assert "lambdafunction" not in codegen_output


def test_small_category_indexes_use_broadcast_joins(explain):
    plan = explain("training_feature_vectors")
    assert plan.count("BroadcastHashJoin") == 4
    assert not re.search(r"\bExchange|Python|UDF", plan)


def test_full_records_are_shuffled_only_for_candidate_duplicate_ids(explain):
    above_filter, _, below_filter = explain("repeated_flight_ids").partition(
        "BroadcastHashJoin"
    )
    assert "partial_count" in above_filter.rpartition("Exchange")[2]
    assert below_filter.count("Exchange hashpartitioning") == below_filter.count(
        "[partial_"
    )
    assert "dep_delay_new" not in below_filter.partition("BroadcastExchange")[2]


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain("delayed_by_route", "formatted")
    assert "GreaterThanOrEqual(depdelay,40.0)" in plan
    assert "ReadSchema: struct<origin:string,dest:string,depdelay:double>" in plan


def test_top_n_avoids_full_sort(explain):
    assert "TakeOrderedAndProject" in explain("top_delayed_routes")


@pytest.mark.parametrize(
    ("name", "parser"),
    [("read_ontime_csv", "from_csv"), ("read_flight_json", "from_json")],
)
def test_filter_on_parsed_fields_does_not_reparse(explain, name, parser):
    plan = explain(
        name, transform=lambda df: df.where("origin = 'ATL' AND dest = 'BOS'")
    )
    # JSON uses a second, strict parse for the few records where the first parse hit an error.
    assert plan.count(parser) - plan.count(f"OR {parser}") == 1
    assert plan.count(parser) == explain(name).count(parser)
