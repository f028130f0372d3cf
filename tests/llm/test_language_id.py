"""Language identification tests using two synthetic languages with overlapping alphabets."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from leadrank.llm.chain_crf import forward_backward, potentials
from leadrank.llm.language_id import LanguageModel
from leadrank.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, random_words
from tests.support import read_arrow_table

LETTERS = {"aa": "aeiklmnop", "bb": "aeirstuvж"}


def generate_text(lang, num_words, seed):
    return " ".join(random_words(num_words, seed, LETTERS[lang]))


def evaluate_column(spark, column, texts):
    rows = (
        create_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", column)
        .collect()
    )
    return [result for _, result in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text("bb" if n % 2 else "aa", 100, n) + " taxi")
        for n in range(1000, 1100)
    ]
    lang = expr("CASE WHEN doc_id >= 1000 THEN if(doc_id % 2 = 1, 'bb', 'aa') END")
    return LanguageModel.fit(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]).withColumn("lang", lang)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions = np.arange(start, stop)
        paths = np.array([*product(range(3), repeat=len(positions))], int)
        path_scores = scores[positions, paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_counts = forward_backward(
        potentials(scores), offsets, transitions
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)


def test_labels_mixed_language_words_and_resolves_shared_word_from_context(
    spark, model
):
    segments = [
        f"{generate_text(lang, 10, 1)} taxi {generate_text(lang, 10, 2)}"
        for lang in LETTERS
    ]
    [words, null_result] = evaluate_column(
        spark, model.label_words(), [", ".join(segments), None]
    )
    assert np.mean([word.lang for word in words] == np.repeat(list(LETTERS), 21)) > 0.95
    assert [word.lang for word in words if word.word == "taxi"] == ["aa", "bb"]
    assert null_result == []


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    long_text = (
        f"{generate_text('aa', 10_000, 3)} {generate_text('bb', 30_000, 4).upper()}"
    )
    mixed, *letterless = evaluate_column(
        spark, model.identify(), [long_text, None, "", "12 ?!\n", "́"]
    )
    assert mixed.lang == "bb" and mixed.score == pytest.approx(0.75, abs=0.01)
    assert set(map(tuple, letterless)) == {("und", 0)}
    edge_case_results = evaluate_column(
        spark, model.identify(), [text for _, text in EDGE_CASE_ROWS[4:] if text]
    )
    assert all(
        result.lang in LETTERS and 0.5 <= result.score <= 1
        for result in edge_case_results
    )


def test_model_fitted_on_empty_input_returns_undetermined(spark):
    empty_df = create_documents_df(spark, []).withColumn("lang", lit("aa"))
    untrained_model = LanguageModel.fit(empty_df)
    assert tuple(
        evaluate_column(spark, untrained_model.identify(), ["some words"])[0]
    ) == ("und", 0)
    assert empty_df.select(untrained_model.identify()).collect() == []


def test_predicts_language_of_held_out_documents(spark, medium_data):
    docs = read_arrow_table(medium_data, "documents").to_pandas()
    predictions = (
        document_languages(spark, medium_data).toPandas().merge(docs, on="doc_id")
    )
    assert len(predictions) == len(docs) and 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
