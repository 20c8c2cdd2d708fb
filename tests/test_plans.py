"""Test the physical plan properties that determine whether a query scales to large tables."""

import pytest

from changewatch import Run
from changewatch.operators.changes import flag_changes
from changewatch.operators.checks import check_pages
from changewatch.queries.catalog import all_queries
from changewatch.sources.inputs import Dataset
from tests.builders import A
from tests.comparison import get_sample_dir
from tests.plans import get_node_details, get_plan_nodes

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, as_if_large, configure):
    """Return a function that lists the physical plan nodes of a DataFrame or named query."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_query_plan(query):
        df = (
            QUERIES[query](spark, get_sample_dir("sf0.001"))
            if isinstance(query, str)
            else query
        )
        return get_plan_nodes(df)

    return get_query_plan


@pytest.mark.parametrize("name", ["response_ingest", "fetch_outcomes"])
def test_shuffle_bytes_are_small_fraction_of_page_bytes(spark, as_if_large, name):
    def get_shuffle_write_bytes():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    data = Dataset(spark, get_sample_dir("sf0.1"))
    initial_bytes = get_shuffle_write_bytes()
    (page_bytes,) = data.responses.selectExpr("sum(octet_length(body))").first()
    QUERIES[name](spark, data.folder).collect()
    query_shuffle_bytes = get_shuffle_write_bytes() - initial_bytes
    data.responses.repartition("response_id").write.format("noop").mode("append").save()
    full_shuffle_bytes = get_shuffle_write_bytes() - initial_bytes - query_shuffle_bytes
    assert query_shuffle_bytes < 0.05 * page_bytes < full_shuffle_bytes


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("fetch_outcomes", 1),
        ("page_dates", 1),
        ("dedupe_observations", 1),
        ("last_known", 1),
        ("watchlist_coverage", 1),
        ("failure_streaks", 2),
        ("replay_runs", 3),
        ("confirmed_changes", 3),
    ],
)
def test_number_of_shuffles(plan_of, name, n_shuffles):
    assert len(get_node_details(plan_of(name), "Exchange")) == n_shuffles


def test_run_shuffles_each_input_once_and_pushes_down_response_filters(spark, plan_of):
    data = Dataset(spark, get_sample_dir("sf0.001"))
    checks_df = check_pages(data.watchlist, data.responses, [Run(752, A)])
    plan_nodes = plan_of(
        flag_changes(checks_df, QUERIES["last_known"](spark, data.folder))
    )
    assert len(get_node_details(plan_nodes, "Exchange")) == 3
    (scan,) = [
        details
        for details in get_node_details(plan_nodes, "Scan")
        if "responses" in details
    ]
    assert "EqualTo(run_seq,752)" in scan
    assert "StringStartsWith(dpd_url" in scan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("retry_yield", "body"),
        ("outage_windows", "body"),
        ("watchlist_coverage", "body"),
        ("run_anomalies", "dpd_url"),
        ("change_kinds", "dpd_url"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert not [
        details
        for details in get_node_details(plan_of(name), "Scan")
        if f"{unread}:" in details
    ]


@pytest.mark.parametrize("name", ["review_sample", "approx_hot_urls"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert any(
        "Partial" in details
        for details in get_node_details(plan_of(name), "WindowGroupLimit")
    )


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("fetch_outcomes", "veter"),
        ("fetch_outcomes", "lower(body"),
        ("page_dates", "veter"),
        ("page_dates", "lower(body"),
        ("rule_set_extraction", "lower(body"),
        ("latest_page_date", "<footer"),
        ("product_register", 'data-field="brand"'),
        ("missed_alerts", r"\G"),
    ],
)
def test_expensive_expression_appears_once_in_plan(plan_of, name, pattern):
    assert sum(details.count(pattern) for _, details in plan_of(name)) == 1
