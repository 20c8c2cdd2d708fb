"""Learn date extraction rules from reviewed pages.

A possible rule pairs the label of a ground-truth date with any preceding text as its anchor. Each
page contributes a few candidates that other products also share. Candidates are evaluated exactly
like configured rules, and the reliable ones are ordered into a decision list. The result is then
scored on the latest runs, which are held out from training.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from changewatch import schemas
from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.dates import ISO_DATE
from changewatch.functions.patterns import SPACE
from changewatch.functions.statuses import attempt_date_text, is_page
from changewatch.models.reviews import is_held_out, page_labels
from changewatch.operators.extraction import apply_rule_sets
from changewatch.operators.responses import with_lowercase_body
from changewatch.operators.scaling import (
    with_pushdown_barrier,
    salted_join,
    with_bloom_filter_flag,
)
from changewatch.sources.scratch import materialize

RULE_SET = "learned"

# A text segment and its trailing markup.
_TEXT_RUN = r"[^<]*+(?:<[^<>]*+>\s*+)*+"


def _load_reviewed_pages(
    responses: DataFrame, labels: DataFrame, held_out: Column, rules: Rules
) -> DataFrame:
    """Return one row per labelled page, with the date that the monitor extracted from it.

    A Bloom filter on the labelled ids drops almost all other pages before the shuffle.
    """
    reviewed = (
        with_bloom_filter_flag(
            responses.filter(is_page()), labels.select("response_id"), "may_have_label"
        )
        .filter("may_have_label")
        .dropDuplicates(["response_id"])
        .join(labels, "response_id")
    )
    return with_lowercase_body(reviewed).select(
        *("response_id", "run_seq", "dpd_url", "http_status", "body", "label"),
        attempt_date_text(rules).alias("read_text"),
        held_out.alias("held_out"),
    )


def _ground_truth_dates(
    reviewed: DataFrame, corrections: DataFrame | None
) -> DataFrame:
    """Return the ground-truth monograph date of each reviewed page, where known.

    A genuine verdict confirms the extracted date. Otherwise the page's latest manual correction is
    used, falling back to the latest confirmed date for the same URL if there is no correction.
    Either date must appear on the page. This allows rules to be learned for redesigned pages.
    """
    if corrections is None:
        corrections = (
            reviewed.select("response_id").limit(0).to(schemas.REVIEW_CORRECTIONS)
        )
    latest_correction = F.max(struct("corrected_at", "corrected_date")).alias("typed")
    verdicts = (
        reviewed.withColumn("dates", regexp_extract_all("body", lit(ISO_DATE), 0))
        .drop("body", "http_status")
        .join(
            corrections.groupBy("response_id").agg(latest_correction),
            "response_id",
            "left",
        )
    )
    is_genuine = col("label") == 1
    extracted = col("read_text")
    confirmed = (
        reviewed.filter(is_genuine & ~col("held_out") & extracted.isNotNull())
        .groupBy("dpd_url")
        .agg(max_by(extracted, struct("run_seq", "response_id")).alias("confirmed"))
    )
    corrected = col("typed.corrected_date").cast("string")
    fallback = nullif(
        when(isnull("typed"), col("confirmed")).otherwise(corrected), extracted
    )
    true_date = when(is_genuine, extracted).when(
        array_contains("dates", fallback), fallback
    )
    return (
        salted_join(verdicts, confirmed, "dpd_url", "left")
        .select("response_id", "dpd_url", "held_out", true_date.alias("right_text"))
        .filter(isnotnull("right_text"))
    )


def _normalize_phrase(text: Column) -> Column:
    return lower(trim(regexp_replace(text, f"{SPACE}+", " ")))


def _enumerate_rules(pages: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """List the anchor-label pairs that match a page's true date, with the anchor position ``place``.

    The label includes the markup between it and the date, since a digit there would prevent a match.
    An anchor must first occur after the last incorrect date with that label. Text with a digit or
    a trailing full stop is treated as a value or a sentence and is excluded as an anchor.
    """
    segments = arrays_zip(
        split("body", ISO_DATE).alias("lead_in"),
        regexp_extract_all("body", lit(ISO_DATE), 0).alias("date_text"),
    )
    text_runs = F.filter(
        regexp_extract_all("piece.lead_in", lit(_TEXT_RUN), 0),
        lambda text: text.rlike(r"\A[^<\p{L}]*+\p{L}"),
    )
    dates = pages.select("response_id", posexplode(segments).alias("piece_no", "piece"))
    dates = with_pushdown_barrier(
        dates.filter(isnotnull("piece.date_text")), text_runs=text_runs
    )
    anchors = (
        dates.select(
            "response_id", "piece_no", posexplode("text_runs").alias("run_no", "run")
        )
        .withColumn("first_anchor", _normalize_phrase(substring_index("run", "<", 1)))
        .groupBy("response_id", "first_anchor")
        .agg(F.min(_text_position(col("piece_no"), col("run_no"))).alias("place"))
        .filter(~col("first_anchor").rlike(r"[0-9]|\.\z"))
    )
    labels = dates.filter(size("text_runs") > 0).select(
        "response_id",
        "piece.date_text",
        _normalize_phrase(element_at("text_runs", -1)).alias("date_label"),
        _text_position(col("piece_no"), size("text_runs") - 1).alias("label_place"),
    )
    is_correct = col("date_text") == col("right_text")
    anchor_pos = col("place")
    label_window = Window.partitionBy("response_id", "date_label").orderBy(
        "label_place"
    )
    last_wrong_pos = F.max(when(is_correct, -1).otherwise(col("label_place"))).over(
        label_window
    )
    return (
        labels.join(ground_truth, "response_id")
        .withColumn("last_wrong", last_wrong_pos)
        .filter(is_correct)
        .groupBy("response_id", "dpd_url", "date_label", "last_wrong")
        .agg(F.max("label_place").alias("label_place"))
        .join(anchors, "response_id")
        .filter((col("last_wrong") < anchor_pos) & (anchor_pos < col("label_place")))
        .select("response_id", "dpd_url", "first_anchor", "date_label", anchor_pos)
    )


def _text_position(piece_no: Column, run_no: Column) -> Column:
    """Return a sort key for the position of a text run within its page."""
    return shiftleft(piece_no.cast("long"), 32) + run_no


def _select_candidate_rules(pages: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return candidate rules supported by at least two products, each as its own rule set.

    Scanning backwards from a page's date, an anchor is selected if its support exceeds that of all
    closer anchors. This covers even rare layouts, with both their own heading and more general
    ones, while skipping product-specific names and notes earlier in the page.
    """
    rule_keys = ["first_anchor", "date_label"]
    n_products = col("n_products")
    possible_rules = materialize(
        _enumerate_rules(pages, ground_truth), "possible-rules"
    )
    support = possible_rules.groupBy(rule_keys).agg(
        count_distinct("dpd_url").alias("n_products")
    )
    anchor_window = Window.partitionBy("response_id", "date_label").orderBy(
        desc("place")
    )
    max_closer_support = F.max(n_products).over(
        anchor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rule_id = row_number().over(Window.orderBy(rule_keys))
    return (
        possible_rules.join(
            materialize(support.filter(n_products > 1), "rule-support"), rule_keys
        )
        .withColumn("most_nearer", coalesce(max_closer_support, lit(0)))
        .filter(n_products > col("most_nearer"))
        .select(rule_keys)
        .distinct()
        .withColumns({"rule_id": rule_id, "rule_set": rule_id, "priority": lit(1)})
        .to(schemas.EXTRACTION_RULES)
    )


def _evaluate_rules(
    pages: DataFrame, rules_df: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return whether the extracted date is correct for each page and matching rule set."""
    is_correct = col("date_text") == col("right_text")
    return (
        apply_rule_sets(pages, rules_df)
        .join(ground_truth, "response_id")
        .select(
            "response_id",
            "held_out",
            "rule_set",
            "rule_id",
            is_correct.alias("is_right"),
        )
    )


def _first_matching_trials(trials: DataFrame, selected_rules: DataFrame) -> DataFrame:
    """Return the result of the first selected rule, in priority order, that matches each page."""
    first_match = F.min(struct("priority", "is_right")).alias("first")
    return (
        trials.join(selected_rules, "rule_id")
        .groupBy("response_id")
        .agg(first_match)
        .select("first.*")
    )


def _learn_decision_list(trials: DataFrame) -> DataFrame:
    """Greedily select the most precise rule on uncovered pages, while any exceeds 50% precision.

    A rule that outperforms it on pages where both match is treated as an exception and goes first.
    Pages with identical outcomes for all rules are aggregated, leaving about one row per layout.
    """
    outcomes = sort_array(collect_list(struct("rule_id", "is_right"))).alias("outcomes")
    groups = (
        trials.groupBy("response_id")
        .agg(outcomes)
        .groupBy("outcomes")
        .count()
        .collect()
    )
    uncovered, selected_rules = [
        (dict(group), n_pages) for group, n_pages in groups
    ], []

    def net_wins(rule: int, other_rule: int) -> int:
        overlap = (
            (group, n)
            for group, n in uncovered
            if rule in group and other_rule in group
        )
        return sum(n * (group[rule] - group[other_rule]) for group, n in overlap)

    while True:
        correct, incorrect = Counter(), Counter()
        for group, n_pages in uncovered:
            for rule, is_correct in group.items():
                (correct if is_correct else incorrect)[rule] += n_pages
        eligible = sorted(rule for rule in correct if correct[rule] > incorrect[rule])
        eligible.sort(key=lambda rule: (incorrect[rule] + 1) / (correct[rule] + 1))
        if not eligible:
            break
        best = next(
            (rule for rule in eligible if net_wins(rule, eligible[0]) > 0), eligible[0]
        )
        selected_rules.append(
            (best, len(selected_rules) + 1, correct[best], incorrect[best])
        )
        uncovered = [
            (group, n_pages) for group, n_pages in uncovered if best not in group
        ]
    return trials.sparkSession.createDataFrame(
        selected_rules, "rule_id long, priority int, n_right long, n_wrong long"
    )


def propose_rules(
    responses: DataFrame,
    reviews: DataFrame,
    configured_rules: DataFrame,
    rules: Rules = DEFAULT_RULES,
    held_out_runs: int = 2,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Learn a rule set in the format of the configured rules, with ids continuing from theirs.

    ``n_right`` and ``n_wrong`` count the training pages where a rule is the first match. ``is_new``
    is false if it is already configured. ``holdout_accuracy`` is the accuracy of the whole set on
    held-out pages; ``configured_accuracy`` is the same metric for the best configured set.
    """
    labels = materialize(page_labels(reviews), "labels")
    held_out = is_held_out(responses, held_out_runs)
    reviewed = materialize(
        _load_reviewed_pages(responses, labels, held_out, rules), "reviewed-pages"
    )
    is_test = col("held_out")
    is_train = ~col("held_out")
    ground_truth = materialize(
        _ground_truth_dates(reviewed, corrections), "right-dates"
    )
    candidates = materialize(
        _select_candidate_rules(
            reviewed.filter(is_train), ground_truth.filter(is_train)
        ),
        "candidates",
    )
    trials = materialize(_evaluate_rules(reviewed, candidates, ground_truth), "trials")
    selected_rules = materialize(
        _learn_decision_list(trials.filter(is_train)), "chosen-rules"
    )

    n_tested = ground_truth.filter(is_test).select(count("*")).scalar()
    n_correct = count_if("is_right")
    learned_correct = _first_matching_trials(
        trials.filter(is_test), selected_rules
    ).select(n_correct)
    configured_correct = (
        _evaluate_rules(reviewed.filter(is_test), configured_rules, ground_truth)
        .groupBy("rule_set")
        .agg(n_correct.alias("n_right"))
        .select(coalesce(F.max("n_right"), lit(0)))
    )
    existing_rules = configured_rules.filter(isnull("second_anchor")).select(
        *[
            _normalize_phrase(col(name)).alias(name)
            for name in ("first_anchor", "date_label")
        ],
        lit(False).alias("is_new"),
    )
    max_rule_id = configured_rules.select(coalesce(F.max("rule_id"), lit(0))).scalar()
    return (
        selected_rules.join(candidates.drop("priority"), "rule_id")
        .join(existing_rules.distinct(), ["first_anchor", "date_label"], "left")
        .withColumns(
            {"rule_id": max_rule_id + col("priority"), "rule_set": lit(RULE_SET)}
        )
        .select(
            *schemas.EXTRACTION_RULES.names,
            coalesce("is_new", lit(True)).alias("is_new"),
            "n_right",
            "n_wrong",
            try_divide(learned_correct.scalar(), n_tested).alias("holdout_accuracy"),
            try_divide(configured_correct.scalar(), n_tested).alias(
                "configured_accuracy"
            ),
        )
    )
