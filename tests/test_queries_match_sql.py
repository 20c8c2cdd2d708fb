"""Test queries against their reference SQL on sample and messy tables, and check empty inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from changewatch.queries.catalog import all_queries, get_query_sql
from tests.comparison import assert_matches_sql, get_sample_dir
from tests.messy_tables import write_messy_tables
from tests.plans import get_node_details, get_plan_nodes

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# These queries store page bodies and shuffle only the few that pass an ID filter.
PAGE_SHUFFLING_QUERIES = ("response_ingest", "extraction_rule_learning")


@pytest.fixture(scope="module")
def messy_folder(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    query = QUERIES[name]
    data_dir = get_sample_dir("sf0.01")
    assert (
        assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir) > 0
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_plan_nodes(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_uses_scalable_plans_and_matches_sql_on_messy_tables(
    spark, as_if_large, configure, messy_folder, written_plans, name
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    query = QUERIES[name]
    result_df = query(spark, messy_folder)
    for plan_nodes in [*written_plans, get_plan_nodes(result_df)]:
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop", " ".join(dict(plan_nodes))
        )
        if re.search(
            r"\b(body|lowered)#", "".join(get_node_details(plan_nodes, "Exchange"))
        ):
            assert name in PAGE_SHUFFLING_QUERIES and "filter_bits" in "".join(
                get_node_details(plan_nodes, "Filter")
            )
    if name in WITH_SQL:
        assert_matches_sql(result_df, get_query_sql(query), messy_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
