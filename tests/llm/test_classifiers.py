import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from staywatch.llm import language_id, quality, queries, toxicity
from staywatch.llm.arrays import sigmoid
from staywatch.llm.corpus import Corpus
from staywatch.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from staywatch.llm.sampling import Sample, SampleLimit, draw_stratified_sample
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    make_labelled_dfs,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)


def make_sample(examples: list[tuple]) -> Sample:
    classes, labels, counts = np.unique(
        [label for _, label in examples], return_inverse=True, return_counts=True
    )
    return Sample(
        pa.array([text for text, _ in examples]),
        labels,
        classes.tolist(),
        counts / counts.sum(),
    )


def test_identifies_language_of_held_out_documents(spark, corpus_folder):
    docs = Corpus(spark, corpus_folder).read("documents")
    results = (
        queries.document_languages(spark, corpus_folder)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in results])
    assert (
        len(results) > 200
        and accuracy > 0.98
        and abs(np.mean([row.score for row in results]) - accuracy) < 0.02
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, label):
    corpus = Corpus(spark, data_root / "sf0.1")
    predictions = (
        query(spark, corpus.folder)
        .join(corpus.read("labels"), "doc_id")
        .filter("held_out")
    )
    recalls = dict(
        predictions.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert recalls[0] > 0.97 and recalls[1] > 0.93


def test_training_data_excludes_held_out_labels(spark, corpus_folder, corpus_rows):
    _, labels = Corpus(spark, corpus_folder).training_data("labels", "toxic")
    rows = corpus_rows("labels", "doc_id", "toxic")
    assert_same_rows(
        labels, [row for row in rows if zlib.crc32(str(row[0]).encode()) % 4 != 2]
    )


@pytest.mark.parametrize(
    ("bound", "rows"), [(SampleLimit(60, 10**6), 60), (SampleLimit(1000, 605), 60)]
)
def test_stratified_sample_respects_limits_favours_rare_classes_and_ignores_partitioning(
    spark, bound, rows
):
    docs, labels = make_labelled_dfs(
        spark, [(f"{i:010}", int(i < 10)) for i in range(500)] + [("x", None)]
    )
    sample = draw_stratified_sample(docs.union(docs), labels.union(labels), bound)
    assert (
        len(set(sample.texts)) == len(sample.texts) == rows
        and sample.is_class(1).sum() == 10
    )
    assert sample.weights[sample.is_class(1)].sum() == pytest.approx(10 / 500)
    assert (
        draw_stratified_sample(docs.repartition(5), labels.repartition(3), bound).texts
        == sample.texts
    )


def test_rejects_low_confidence_language_predictions():
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    examples = [
        (make_random_text(seed, 40, chars), lang)
        for seed in range(400)
        for lang, chars in alphabets.items()
    ]
    model = language_id.train(make_sample(examples))
    predictions, scores, rejected = model.predict(
        pa.array(
            [make_random_text(99, 12, "fghij").upper(), "語語 語語語", "42 ½", None]
        )
    )
    assert predictions.to_pylist()[0] == "bb" and predictions.to_pylist()[2:] == [
        "und",
        "und",
    ]
    assert (
        rejected.tolist() == [False, True, True, True]
        and scores[0] > 0.99
        and scores[2] == 0
    )


def test_learns_term_interactions_that_a_linear_model_misses():
    # Synthetic words: each insult is toxic only when paired with one of the two target groups.
    pairs = [
        ("blorg zibs", 1),
        ("snerf quams", 1),
        ("blorg quams", 0),
        ("snerf zibs", 0),
        ("", 0),
        ("", 0),
    ]

    def make_examples(seeds: range) -> list[tuple]:
        return [
            (f"{make_random_text(seed, 10)} {pairs[seed % 6][0]}", pairs[seed % 6][1])
            for seed in seeds
        ]

    def evaluate_accuracy(**options) -> float:
        (scores,) = toxicity.train(
            make_sample(make_examples(range(900))), **options
        ).scores(held_out_sample.texts)
        return np.mean((scores >= toxicity.THRESHOLD) == held_out_sample.labels)

    held_out_sample = make_sample(make_examples(range(900, 1200)))
    assert evaluate_accuracy() > 0.99 and evaluate_accuracy(factors=0) < 0.85


def test_lasso_converges_and_zeroes_noise_features():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.5])
    is_positive = rng.random(2000) < sigmoid(design_matrix[:, :3] @ [-1, 3, -2])
    weights = fit_lasso_logistic(
        design_matrix, is_positive, np.full(2000, 1 / 2000), penalty=0.02
    )
    gradient = design_matrix.T @ (sigmoid(design_matrix @ weights) - is_positive) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_rule_ensemble_learns_conjunction_with_few_rules_and_compiles_to_column(spark):
    features = dict(zip("abc", np.random.default_rng(1).random((3, 3000))))
    is_positive = (features["a"] > 0.6) & (features["b"] <= 0.3)
    model = RuleEnsemble.fit(features, is_positive, np.full(3000, 1 / 3000))
    assert len(model.weights) <= 12 and "a > 0." in str(model)
    points = create_local_df(
        spark,
        [(0.7, 0.2, 0.5), (0.5, 0.2, 0.5), (0.7, 0.4, 0.5)],
        "a double, b double, c double",
    )
    scores = [
        row[0]
        for row in points.select(
            model.probability({name: col(name) for name in "abc"})
        ).collect()
    ]
    assert scores == pytest.approx([1, 0, 0], abs=0.05)


CLASSIFIERS = {
    "language": (
        language_id.fit_language_model,
        language_id.identify_language,
        "string",
    ),
    "quality": (quality.fit_quality_model, quality.score_quality, "int"),
    "toxicity": (toxicity.fit_toxicity_model, toxicity.score_toxicity, "int"),
}


@pytest.mark.parametrize("classes", [[], [1], [0, 1, None]])
@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fits_and_scores_edge_case_rows_with_any_class_set(spark, name, classes):
    fit, score, label_type = CLASSIFIERS[name]
    docs, labels = make_labelled_dfs(
        spark,
        [
            (text, label)
            for (_, text), label in zip(make_edge_case_rows(), classes * 20)
        ],
    )
    labels = labels.withColumn("label", col("label").cast(label_type))
    model = fit(with_clashing_columns(docs), with_clashing_columns(labels))
    scored = score(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert [(row.doc_id, row.text, row.letter_share) for row in scored] == [
        (*row, "kept") for row in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in scored)
    assert scored[0].score == pytest.approx(scored[1].score) and scored[
        9
    ].score == pytest.approx(scored[10].score)
    assert score(documents(spark, []), model).collect() == []
