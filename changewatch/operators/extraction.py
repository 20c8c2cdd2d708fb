"""Extract values from captured pages. Page bodies are dropped before deduplication."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    count,
    create_map,
    explode,
    get,
    inline_outer,
    isnotnull,
    lit,
    size,
    struct,
    substr,
)

from changewatch.config import DEFAULT_RULES, DateRule, Rules
from changewatch.functions import pages
from changewatch.functions.dates import parse_date
from changewatch.functions.statuses import is_page
from changewatch.functions.text import strip
from changewatch.operators.components import connected_components
from changewatch.operators.responses import filter_ok_responses
from changewatch.operators.scaling import with_pushdown_barrier, salted_join

# Rules are embedded in the query plan as literals, so each is compiled once per task. Larger rule
# tables are applied in multiple passes over the pages.
RULES_PER_PASS = 200

PRODUCT_FIELDS = ("brand", "holder", "substance", "market_status")


def page_dates(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each page's matching rule, extracted date, notice flag and first date."""
    lowercase_body = col("lowered")
    match = pages.first_rule_match(
        lowercase_body, dict(enumerate(rules.date_rules, start=1))
    )
    date_text = get("match", 1)
    return (
        filter_ok_responses(responses)
        .withColumn("match", match)
        .select(
            "response_id",
            get("match", 0).cast("int").alias("rule_no"),
            date_text.alias("date_text"),
            parse_date(date_text).alias("pm_update_date"),
            pages.has_notice(lowercase_body, rules).alias("has_notice"),
            pages.extract_any_date_text(lowercase_body).alias("first_date_text"),
        )
        .distinct()
    )


def latest_page_dates(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract the first and latest labelled dates, if any, from each page's monograph section."""
    dates = pages.extract_labelled_dates(
        pages.extract_monograph_section(col("lowered"), rules), rules
    )
    return (
        with_pushdown_barrier(filter_ok_responses(responses), dates=dates)
        .filter(size("dates") > 0)
        .select(
            "response_id",
            get("dates", 0).alias("first_date"),
            array_max("dates").alias("latest_date"),
            size(array_distinct("dates")).alias("n_dates"),
        )
        .distinct()
    )


def _rule_batches(rules_df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield batches of rules ordered by id. The first batch is always yielded, even if empty."""
    batch = rules_df.orderBy("rule_id").take(batch_size)
    yield batch
    while len(batch) == batch_size:
        remaining = rules_df.filter(col("rule_id") > batch[-1].rule_id)
        if batch := remaining.orderBy("rule_id").take(batch_size):
            yield batch


def _rule_set_matches(rule_rows: list[Row]) -> Column:
    """Build an array of each rule set's first match on the page, using the given rules."""
    rule_sets = defaultdict(dict)
    for row in sorted(rule_rows, key=lambda row: (row.priority, row.rule_id)):
        anchors = tuple(
            a for a in (row.first_anchor, row.second_anchor) if a is not None
        )
        rule_sets[row.rule_set][row.rule_id] = DateRule(anchors, row.date_label)
    matches = [
        struct(lit(name), pages.first_rule_match(col("lowered"), rules))
        for name, rules in rule_sets.items()
    ]
    return array(*matches).cast("array<struct<rule_set: string, match: array<string>>>")


def _apply_rules(responses: DataFrame, rule_rows: list[Row]) -> DataFrame:
    map_args = [
        lit(value) for row in rule_rows for value in (row.rule_id, row.priority)
    ]
    priority_by_rule_id = create_map(*map_args).cast("map<bigint, int>")
    rule_id = get("match", 0).cast("bigint")
    ranked_match = struct(
        priority_by_rule_id[rule_id].alias("priority"),
        rule_id.alias("rule_id"),
        get("match", 1).alias("date_text"),
    )
    return (
        responses.select("response_id", inline_outer(_rule_set_matches(rule_rows)))
        .filter(isnotnull("match"))
        .select("response_id", "rule_set", ranked_match.alias("taken"))
    )


def apply_rule_sets(
    responses: DataFrame, rules_df: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Return the date that each rule set extracts from each page, omitting non-matches."""
    batch_results = [
        _apply_rules(filter_ok_responses(responses), batch)
        for batch in _rule_batches(rules_df, rules_per_pass)
    ]
    return (
        reduce(DataFrame.union, batch_results)
        .groupBy("response_id", "rule_set")
        .agg(F.min("taken").alias("taken"))
        .select("response_id", "rule_set", "taken.rule_id", "taken.date_text")
        .withColumn("pm_update_date", parse_date(col("date_text")))
    )


def product_register(
    responses: DataFrame, fields: tuple[str, ...] = PRODUCT_FIELDS
) -> DataFrame:
    """Extract each URL's product ``fields`` from its latest page with a non-blank brand."""
    raw_fields = {
        name: pages.extract_raw_field(col("body"), name) for name in ("brand", *fields)
    }
    cleaned_fields = [
        pages.clean_field_value(col("newest")[name]).alias(name) for name in fields
    ]
    return (
        with_pushdown_barrier(responses.filter(is_page()), **raw_fields)
        .filter(strip(col("brand")) != "")
        .groupBy("dpd_url")
        .agg(F.max(struct("run_seq", "response_id", *fields)).alias("newest"))
        .select("dpd_url", "newest.run_seq", *cleaned_fields)
    )


def monograph_families(responses: DataFrame) -> DataFrame:
    """Group URLs that are connected by shared documents, directly or transitively.

    Documents are also graph nodes, so a widely linked document adds one edge per page rather than
    one per pair of pages. The page prefix sorts first, which ensures that every root is a page.
    """
    page_prefix, document_prefix = "0", "1"
    links = responses.filter(is_page()).select(
        "dpd_url", explode(pages.document_links(col("body"))).alias("link")
    )
    edges = links.distinct().select(
        concat(lit(page_prefix), "dpd_url"), concat(lit(document_prefix), "link")
    )
    members = (
        connected_components(edges)
        .filter(col("node").startswith(page_prefix))
        .select(
            substr("node", lit(2)).alias("dpd_url"),
            substr("root", lit(2)).alias("family_url"),
        )
    )
    sizes = members.groupBy("family_url").agg(count("*").alias("family_size"))
    return salted_join(members, sizes, "family_url").select(
        "dpd_url", "family_url", "family_size"
    )
