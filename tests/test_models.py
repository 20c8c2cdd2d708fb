"""Test model accuracy on holdout data and check that holdout data does not leak into scores."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from changewatch import schemas
from changewatch.models import layouts
from changewatch.models.check_failures import score_checks
from changewatch.models.false_dates import score_pages
from changewatch.models.layouts import cluster_layouts
from changewatch.models.logistic import fit_probability
from changewatch.models.revision_risk import score_codes
from changewatch.models.rule_learning import propose_rules
from changewatch.operators.extraction import apply_rule_sets
from changewatch.operators.history import parse_history
from changewatch.operators.timeline import filter_dated_rows
from changewatch.queries import models
from changewatch.sources.inputs import Dataset
from tests.builders import (
    NOON,
    A,
    B,
    C,
    change_log,
    make_df,
    change_log_row,
    make_page,
    response,
    responses,
    rows,
    run_day,
)
from tests.comparison import assert_matches_sql, get_sample_dir
from tests.messy_tables import write_messy_tables

# Reference SQL for the rows each model scores and their ground-truth labels.
LABEL_SQL_BY_MODEL = {
    models.false_date_classifier: models.HELD_OUT_LABELS_SQL,
    models.revision_risk_model: models.HELD_OUT_REVISIONS_SQL,
    models.check_failure_model: models.HELD_OUT_ERRORS_SQL,
}


@pytest.fixture(scope="module")
def data(spark):
    return Dataset(spark, get_sample_dir("sf0.01"))


def area_under_roc(scored_df):
    scored_pdf = scored_df.dropna().toPandas()
    is_positive = scored_pdf.iloc[:, -2] == 1
    ranks = scored_pdf.iloc[:, -1].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    ("model", "least_area"),
    [
        (models.false_date_classifier, 0.93),
        (models.revision_risk_model, 0.68),
        (models.check_failure_model, 0.68),
    ],
)
def test_holdout_auc_meets_threshold(spark, model, least_area):
    data_dir = get_sample_dir("sf0.1")
    scored_df = model(spark, data_dir)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:-1]), LABEL_SQL_BY_MODEL[model], data_dir
    )
    assert area_under_roc(scored_df) >= least_area


@pytest.mark.parametrize("model", LABEL_SQL_BY_MODEL)
def test_every_row_gets_valid_probability_on_messy_tables(spark, tmp_path, model):
    data_dir = write_messy_tables(tmp_path, seed=6)
    scored_df = model(spark, data_dir)
    assert (
        assert_matches_sql(
            scored_df.select(scored_df.columns[:-1]),
            LABEL_SQL_BY_MODEL[model],
            data_dir,
        )
        > 0
    )
    assert all(0 <= row[-1] <= 1 for row in scored_df.collect())


def test_holdout_reviews_do_not_affect_page_scores(data):
    holdout_runs = sorted({run for (run,) in rows(data.responses, "run_seq")})[-2:]
    holdout_df = data.responses.where(col("run_seq").isin(holdout_runs))
    train_reviews_df = data.page_reviews.join(holdout_df, "response_id", "left_anti")
    scores = [
        score_pages(data.responses, reviews_df)
        for reviews_df in (data.page_reviews, train_reviews_df)
    ]
    assert rows(scores[0].drop("label")) == rows(scores[1].drop("label"))


def test_rows_after_cutoff_do_not_affect_code_scores(data):
    history_df = filter_dated_rows(parse_history(data.change_log))
    is_after_cutoff = (
        col("detected_on") > history_df.select(F.max("detected_on") - 180).first()[0]
    )
    modified_df = history_df.withColumn(
        "pm_update_date", when(is_after_cutoff, lit(A)).otherwise(col("pm_update_date"))
    )
    scores = [score_codes(df).drop("was_revised") for df in (history_df, modified_df)]
    assert rows(scores[0]) == rows(scores[1])


def test_holdout_statuses_do_not_affect_check_scores(data):
    holdout_runs = sorted({run for (run,) in rows(data.observations, "run_seq")})[-5:]
    status = when(col("run_seq").isin(holdout_runs), "FAILED").otherwise(
        col("fetch_status")
    )
    modified_df = data.observations.withColumn("fetch_status", status)
    scores = [
        score_checks(df).drop("is_error") for df in (data.observations, modified_df)
    ]
    assert rows(scores[0]) == rows(scores[1])


def test_fit_probability_recovers_known_rates_and_is_constant_for_single_class(spark):
    counts = {(0, 0): 900, (0, 1): 100, (1, 0): 300, (1, 1): 700}
    records = [example for example, n in counts.items() for _ in range(n)]
    train_df = spark.createDataFrame(records, "x int, y int")
    predictions_df = train_df.select(fit_probability(train_df, ["x"], "y")).distinct()
    assert [p for (p,) in rows(predictions_df)] == pytest.approx([0.1, 0.7], abs=0.01)
    constant_df = train_df.select(
        fit_probability(train_df.where("y = 1"), ["x"], "y")
    ).distinct()
    assert rows(constant_df) == [(801 / 802,)]


def test_clustering_separates_templates_and_merges_rare_variants(spark):
    html_prefix = '<html><head><title></title><body><nav><a></a><main id="m" class="a b"><h1></h1><ul>'
    old_pages = [
        response("1", html_prefix + "<li>" * n + make_page(A)) for n in range(2, 32)
    ]
    variant_page = response("1", html_prefix + "<li><li>" + make_page(A, "<hr>"))
    new_pages = [
        response("1", f"<table><td>Monograph Date<h3>{A}<footer>updated {C}", run=2)
    ] * 20
    responses_df = responses(
        spark, *old_pages, variant_page, *new_pages, response("1", None)
    )
    clusters_df = cluster_layouts(responses_df.union(responses_df))
    metric_cols = (
        "n_pages",
        "n_layouts",
        "n_stray_date",
        "failure_share",
        "first_run_seq",
    )
    assert rows(clusters_df, *metric_cols) == [
        (1, 1, 0, 1, 1),
        (20, 1, 20, 1, 2),
        (31, 2, 0, 0, 1),
    ]
    assert "td>h3" in clusters_df.where("n_pages = 20").first().extra_tags
    assert "main.a.b>h1" in clusters_df.where("n_pages = 20").first().missing_tags


@pytest.mark.parametrize("layouts_per_pass", [1, 1000])
def test_clustering_merges_common_layouts_and_isolates_failing_layout(
    spark, monkeypatch, layouts_per_pass
):
    monkeypatch.setattr(layouts, "LAYOUTS_PER_PASS", layouts_per_pass)
    base_html = f"<html><body><nav><main><h1>{make_page(A)}<footer>"
    bodies = [base_html] * 12 + [base_html.replace("<h1>", "<aside><h1>")] * 10
    bodies += [base_html.replace("Date: ", "Date: <h3>")] * 9
    clusters_df = cluster_layouts(
        responses(spark, *[response("1", body) for body in bodies])
    )
    assert rows(clusters_df, "n_pages", "n_layouts", "failure_share") == [
        (9, 1, 1),
        (22, 2, 0),
    ]


def test_risk_model_training_includes_oldest_periods(spark):
    unrevised_rows = [
        change_log_row(str(code), A, run_day(day))
        for code in range(20)
        for day in range(0, 1300, 90)
    ]
    early_revisions = [
        change_log_row(str(code), B, run_day(200)) for code in range(1, 15)
    ]
    probabilities = [
        rows(score_codes(parse_history(change_log(spark, *log_rows))))[0][-1]
        for log_rows in (unrevised_rows, unrevised_rows + early_revisions)
    ]
    assert probabilities[0] == pytest.approx(1 / (6 * 20 + 2))
    assert probabilities[1] != probabilities[0]


def test_clustering_covers_all_sample_pages_and_detects_redesign(spark, data):
    clusters = models.page_layout_clusters(spark, data.folder).collect()
    successful_df = data.responses.where("http_status = 200 AND error_kind IS NULL")
    n_pages, first_run = successful_df.select(
        count_distinct("response_id"), F.min("run_seq")
    ).first()
    assert sum(cluster.n_pages for cluster in clusters) == n_pages
    new_clusters = [
        cluster for cluster in clusters if cluster.first_run_seq > first_run
    ]
    assert max(new_clusters, key=lambda cluster: cluster.n_pages).failure_share > 0.9


def test_learns_rule_for_redesigned_pages(spark):
    response_rows, review_rows = [], []
    for run, product in [(run, product) for run in (1, 2, 3) for product in range(5)]:
        date = run_day(-product)
        redesigned_html = (
            f"<h2>Full Monograph</h2><b>Issued</b><h3>{date}</h3><footer>updated {A}"
        )
        response_rows.append(
            response(
                str(product), make_page(date) if run == 1 else redesigned_html, run
            )
        )
        review_rows.append({"is_genuine": int(run == 1), "reviewed_at": NOON})
    responses_df = responses(spark, *response_rows)
    reviews_df = make_df(spark, schemas.PAGE_REVIEWS, review_rows)
    configured_rules_df = spark.createDataFrame(
        [(7, "standard", 1, "Product Monograph", None, "Date:")],
        schemas.EXTRACTION_RULES,
    )

    learned_rules_df = propose_rules(
        responses_df, reviews_df, configured_rules_df, held_out_runs=1
    )
    assert rows(
        learned_rules_df, "first_anchor", "date_label", "is_new", "n_right"
    ) == [
        ("full monograph", "issued</b><h3>", True, 5),
        ("product monograph", "date:", False, 5),
    ]
    accuracies = rows(
        learned_rules_df, "rule_id", "holdout_accuracy", "configured_accuracy"
    )
    assert accuracies == [(8, 1, 0), (9, 1, 0)]
    assert apply_rule_sets(responses_df, learned_rules_df).count() == len(response_rows)


def test_learns_rule_for_rare_redesign_with_long_markup_and_distant_heading(spark):
    def make_redesigned_page(product):
        notes = "".join(f"<p>Item {product}.{line}</p>" for line in range(5))
        label = f'<b>Issued</b><h3 class="{"x" * 200}">'
        return f"{label}{A}</h3><h2>Full Monograph</h2>{notes}{label}{C}</h3><footer>updated {A}"

    response_rows = [
        response(code, make_redesigned_page(code), run)
        for run in (1, 2)
        for code in "01"
    ]
    correction_rows = [{"corrected_date": C, "corrected_at": NOON}] * len(response_rows)
    review_rows = [
        {"is_genuine": int(n >= len(response_rows)), "reviewed_at": NOON}
        for n in range(2504)
    ]
    response_rows += [
        response(str(product), make_page(B)) for product in range(2, 2502)
    ]
    learned_rules_df = propose_rules(
        responses(spark, *response_rows),
        make_df(spark, schemas.PAGE_REVIEWS, review_rows),
        make_df(spark, schemas.EXTRACTION_RULES, []),
        held_out_runs=1,
        corrections=make_df(spark, schemas.REVIEW_CORRECTIONS, correction_rows),
    )
    assert rows(learned_rules_df, "first_anchor", "n_right", "holdout_accuracy") == [
        ("full monograph", 2, 1),
        ("product monograph", 2500, 1),
    ]


def test_learned_rules_outperform_configured_rules_on_holdout_pages(spark):
    data = Dataset(spark, get_sample_dir("sf0.1"))
    rule = propose_rules(
        data.responses, data.page_reviews, data.extraction_rules
    ).first()
    assert rule.holdout_accuracy > max(rule.configured_accuracy, 0.9)


def test_learned_rules_outperform_configured_rules_with_manual_corrections(spark):
    # On 10% of these pages, the correct date is the last in a list, which no rule can extract.
    rule = models.extraction_rule_learning(spark, get_sample_dir("sf0.1")).first()
    assert rule.holdout_accuracy > max(rule.configured_accuracy + 0.1, 0.85)
