"""Cluster pages by HTML template to identify the templates where extraction fails."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions import pages
from changewatch.functions.statuses import is_page
from changewatch.operators.responses import with_lowercase_body
from changewatch.operators.scaling import with_pushdown_barrier
from changewatch.sources.scratch import materialize

# Matches an opening tag's name and, if it has a class, its attributes through the class value.
_OPENING_TAG = r'<[a-z][a-z0-9]*+(?:[^<>]*? class="[^"<>]*+)?'
_UP_TO_CLASS = r'(?<=[<])([^\s<]*+)[^<]*? class="'

# Inserting a tag replaces one tag pair with two, so the layouts differ by three pairs.
_PAIRS_PER_TAG = 3
_FOUNDERS = "array<struct<layout: array<string>, fails: boolean>>"

# Layouts collected to the driver per pass. Affects the number of passes, not the clusters.
LAYOUTS_PER_PASS = 1000


def _extract_tag_sequence(lowercase_body: Column) -> Column:
    """Concatenate a page's opening tags in document order, each prefixed with ``<``."""
    tags = regexp_extract_all(coalesce(lowercase_body, lit("")), lit(_OPENING_TAG), 0)
    return array_join(tags, "")


def _tag_pairs(tag_sequence: Column) -> Column:
    """Return the sorted, distinct pairs of consecutive tags, such as ``h2>ol.editions``.

    Pairs capture local structure while ignoring the length of lists and tables.
    """
    selectors = translate(regexp_replace(tag_sequence, _UP_TO_CLASS, "$1."), " ", ".")
    tags = split(selectors, "<")
    next_tags = F.slice(tags, 2, size(tags))
    pairs = zip_with(
        tags, next_tags, lambda tag, next_tag: concat(tag, lit(">"), next_tag)
    )
    return array_sort(array_distinct(array_compact(pairs)))


def _extraction_outcome(
    lowercase_body: Column, date_text: Column, rules: Rules
) -> Column:
    """Classify extraction as ``read``, ``stray`` (out-of-section date), ``notice`` or ``none``."""
    return (
        when(
            pages.extract_monograph_section(lowercase_body, rules).contains(date_text),
            "read",
        )
        .when(date_text.isNotNull(), "stray")
        .when(pages.has_notice(lowercase_body, rules), "notice")
        .otherwise("none")
    )


def _count_layouts(responses: DataFrame, rules: Rules) -> DataFrame:
    """Count pages by layout and outcome, pairing tags after aggregation to avoid repeated work."""
    lowercase_body = col("lowered")
    page_responses = with_lowercase_body(responses.filter(is_page()))
    parsed = with_pushdown_barrier(
        page_responses,
        date_text=pages.extract_labelled_date_text(lowercase_body, rules),
    )
    return (
        parsed.select(
            "response_id",
            "run_seq",
            _extract_tag_sequence(lowercase_body).alias("skeleton"),
            _extraction_outcome(lowercase_body, col("date_text"), rules).alias(
                "reading"
            ),
        )
        .distinct()
        .groupBy("skeleton", "reading")
        .agg(
            count("*").alias("n"),
            F.min("run_seq").alias("first_run_seq"),
            F.max("run_seq").alias("last_run_seq"),
            F.min("response_id").alias("example"),
        )
        .withColumn("layout", _tag_pairs(col("skeleton")))
        .drop("skeleton")
    )


def _are_similar(
    n_intersection: Column | int, n_union: Column | int, min_similarity: float
) -> Column | bool:
    """Check if two layouts meet the Jaccard threshold, which is halved if they differ by one tag."""
    min_overlap = min_similarity * n_union
    within_one_tag = n_union - n_intersection <= _PAIRS_PER_TAG
    return (n_intersection >= min_overlap) | (
        within_one_tag & (2 * n_intersection >= min_overlap)
    )


def _select_cluster_leaders(
    top_layouts: list[Row], min_similarity: float
) -> list[dict]:
    """Select layouts that are not similar to any earlier leader with the same ``fails`` flag."""
    leaders: list[tuple[set, bool]] = []
    for row in top_layouts:
        pairs = set(row.layout)
        candidates = (leader for leader, fails in leaders if fails == row.fails)
        overlaps = ((len(pairs & leader), len(pairs | leader)) for leader in candidates)
        if not any(_are_similar(*overlap, min_similarity) for overlap in overlaps):
            leaders.append((pairs, row.fails))
    return [{"layout": sorted(pairs), "fails": fails} for pairs, fails in leaders]


def _assign_templates(layouts: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each layout a ``template``: the most frequent similar leader with the same ``fails``.

    Each pass selects leaders from the most frequent unassigned layouts, until all are assigned.
    """
    n, layout = col("n"), col("layout")
    fails = 2 * _count_pages_with_outcome("stray", "none") > F.sum(n)
    unassigned = layouts.groupBy(layout).agg(F.sum(n).alias("n"), fails.alias("fails"))

    def matches_leader(leader: Column) -> Column:
        n_intersection = size(array_intersect(layout, leader.layout))
        n_union = size(layout) + size(leader.layout) - n_intersection
        return (leader.fails == col("fails")) & _are_similar(
            n_intersection, n_union, min_similarity
        )

    assigned = unassigned.withColumn("template", layout).limit(0)
    while top_layouts := unassigned.orderBy(desc("n"), layout).take(LAYOUTS_PER_PASS):
        leaders = from_json(
            lit(json.dumps(_select_cluster_leaders(top_layouts, min_similarity))),
            _FOUNDERS,
        )
        template = get(F.filter(leaders, matches_leader), 0).layout
        pass_result = materialize(
            unassigned.withColumn("template", template), "templates"
        )
        assigned = assigned.union(pass_result.filter(isnotnull("template")))
        unassigned = pass_result.filter(isnull("template"))
    return assigned.select(layout, "template")


def _count_pages_with_outcome(*outcomes: str) -> Column:
    return F.sum(when(col("reading").isin(*outcomes), col("n")).otherwise(0))


def cluster_layouts(
    responses: DataFrame, rules: Rules = DEFAULT_RULES, min_similarity: float = 0.7
) -> DataFrame:
    """Return one row per template, with its rate of missing or out-of-section dates.

    Uses leader clustering: in descending order of frequency, each layout joins the first similar
    cluster or starts a new one. Layouts where extraction mostly fails are never merged with those
    where it succeeds, so even a small breaking redesign gets its own cluster. ``extra_tags`` and
    ``missing_tags`` show how a template differs from the most frequent layout.
    """
    layouts = materialize(_count_layouts(responses, rules), "layouts")
    layout, n = col("layout"), col("n")
    layout_counts = layouts.groupBy(layout).agg(F.sum(n).alias("n"))
    top_layout = layout_counts.select(F.min(struct(-n, layout)).layout).scalar()
    failures_first_key = struct(col("reading").isin("read", "notice"), "example")
    return (
        layouts.join(_assign_templates(layouts, min_similarity), "layout")
        .groupBy("template")
        .agg(
            F.sum(n).alias("n_pages"),
            count_distinct(layout).alias("n_layouts"),
            _count_pages_with_outcome("read").alias("n_read"),
            _count_pages_with_outcome("notice").alias("n_notice"),
            _count_pages_with_outcome("stray").alias("n_stray_date"),
            _count_pages_with_outcome("none").alias("n_no_date"),
            (_count_pages_with_outcome("stray", "none") / F.sum(n)).alias(
                "failure_share"
            ),
            F.min("first_run_seq").alias("first_run_seq"),
            F.max("last_run_seq").alias("last_run_seq"),
            F.min(failures_first_key)["example"].alias("example_response_id"),
        )
        .select(
            lower(F.hex(xxhash64("template"))).alias("cluster_id"),
            "*",
            array_join(array_except("template", top_layout), " ").alias("extra_tags"),
            array_join(array_except(top_layout, "template"), " ").alias("missing_tags"),
        )
        .drop("template")
    )
