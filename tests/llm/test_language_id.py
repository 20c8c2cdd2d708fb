import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from changewatch.llm import language_id, queries
from changewatch.llm.language_id import (
    IdentifierTrainingConfig,
    drop_unidentified,
    identify_language,
    train_identifier,
)
from tests.builders import rows
from tests.comparison import get_sample_dir
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    extra_columns_unchanged,
    make_edge_case_records,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_FIT_CONFIG = IdentifierTrainingConfig(max_steps=1500)


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (n, generate_text(n, 50, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "xx"),
        (1, "123", "xx"),
        (2, generate_text(2), None),
        *records[:1] * 60,
    ]
    return make_documents_df(spark, records + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_identifier(labelled, FAST_FIT_CONFIG)


def test_identifies_language_of_held_out_sample_texts(spark):
    data_dir = get_sample_dir("sf0.01")
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions = (
        queries.predicted_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert len(predictions) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out_rows = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == row.lang and row.accepted for row in held_out_rows])
        > 0.98
    )


def test_single_word_confidence_is_calibrated(spark):
    docs_df = queries.read_table(spark, get_sample_dir("sf0.01"), "documents")
    model = train_identifier(
        docs_df.where("doc_id % 2 = 0"), IdentifierTrainingConfig(max_steps=4000)
    )
    held_out_df = docs_df.where("doc_id % 2 = 1")
    words_df = held_out_df.selectExpr("lang", "explode(slice(split(text, ' '), 20, 9))")
    predictions_df = words_df.select(
        "lang", identify_language(col("col"), model).alias("best")
    )
    pdf = predictions_df.selectExpr("lang = best.lang AS right", "best.*").toPandas()
    for _, group in pdf.groupby("accepted"):
        assert group.right.mean() == pytest.approx(group.confidence.mean(), abs=0.12)
    assert pdf.right[pdf.accepted].mean() > 0.9 > 0.7 > pdf.right[~pdf.accepted].mean()


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, 'en')} {generate_text(2, 30_000, 'es')}"
    docs_df = make_documents_df(spark, [(1, text)])
    assert rows(docs_df.select(identify_language(col("text"), model).lang)) == [("es",)]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    assert model.languages == ("de", "en", "es", "ru")
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, "12 + 3"), (4, "これは 日本語 です")]
    )
    predictions = rows(docs_df.select("doc_id", identify_language(col("text"), model)))
    assert [tuple(prediction) for _, prediction in predictions[:3]] == [
        ("und", 0, False)
    ] * 3
    assert predictions[3][1].lang in model.languages and not predictions[3][1].accepted


def test_filters_edge_case_rows_independently(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_records()[:-2])
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns and extra_columns_unchanged(
        identified_df
    )
    assert [doc_id for (doc_id,) in rows(identified_df, "doc_id")] == [
        None,
        1,
        5,
        6,
        6,
        7,
        7,
    ]


def test_model_depends_only_on_distinct_texts_and_labels(labelled, model):
    shuffled_df = labelled.select("text", "lang").distinct().repartition(5)
    assert np.array_equal(
        train_identifier(shuffled_df, FAST_FIT_CONFIG).embeddings, model.embeddings
    )


@pytest.mark.parametrize(
    "fitting",
    [IdentifierTrainingConfig(max_rows=20), IdentifierTrainingConfig(max_bytes=8000)],
)
def test_training_sample_respects_row_and_byte_limits(labelled, fitting):
    sample = language_id.collect_training_sample(labelled, fitting)
    assert 10 < len(sample) <= fitting.max_rows
    assert (
        sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= fitting.max_bytes
    )
    assert len(sample["lang"].unique()) > 2


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_identifier(make_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(spark, [(1, generate_text(1)), (2, "3")])
    assert (
        rows(docs_df.select(identify_language(col("text"), model).lang))
        == [("und",)] * 2
    )
    assert rows(drop_unidentified(docs_df, model), "doc_id") == [(1,)]


def test_empty_input_returns_no_rows(spark, model):
    assert drop_unidentified(make_documents_df(spark, []), model).collect() == []
