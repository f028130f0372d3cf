import numpy as np
import pytest

from leadrank.llm import toxicity
from leadrank.llm.queries import toxicity_scores
from leadrank.llm.toxicity import CueMatrix, ToxicityModel, minimise_risk
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, random_words
from tests.support import auc, read_arrow_table, write_tables

# Made-up placeholders for real insults.
INSULTS = ["grubnik", "snerfle", "Blorgo!"]


def make_document_text(doc_id):
    words = np.random.default_rng(doc_id).choice(random_words(300, 0), 30).tolist()
    return " ".join(words + [INSULTS[doc_id % 3]] * (doc_id % 5 == 0))


def test_flags_unlabelled_toxic_documents_but_not_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_SHARD", 500)
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(1000, 2500)]
    docs_df = create_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (5000, "calm " * 600_000 + INSULTS[0])]
    )
    positives_df = create_documents_df(
        spark, [*rows[:400:5], rows[0], (None, "x"), (77, "absent")]
    )
    scores = docs_df.select(
        "doc_id", ToxicityModel.fit(docs_df, positives_df, 0.2).score()
    ).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.7} == {
        *range(1000, 2500, 5),
        5000,
    }


def test_learns_rare_insult_among_many_more_frequent_features(spark):
    words = random_words(90_000, 1)
    num_features = len(set(words)) + len(
        {word[: toxicity.STEM_LENGTH] for word in words}
    )
    toxic_rows = list(enumerate([" ".join(words)] * 4 + [INSULTS[0]] * 3))
    docs_df = create_documents_df(
        spark, toxic_rows + [(doc_id, "calm") for doc_id in range(7, 350)]
    )
    model = ToxicityModel.fit(docs_df, create_documents_df(spark, toxic_rows), 0.02)
    assert {row.doc_id for row in docs_df.where(model.score() >= 0.7).collect()} == set(
        range(7)
    )
    assert len(model.cues) == num_features + 2 > 1 << 17


@pytest.mark.parametrize("prior", [0, 0.25])
def test_model_fitted_on_empty_input_predicts_prior(spark, prior):
    empty_df = create_documents_df(spark, [])
    scores_df = create_documents_df(spark, EDGE_CASE_ROWS).select(
        ToxicityModel.fit(empty_df, empty_df, prior).score()
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        [prior] * len(EDGE_CASE_ROWS), abs=1e-9
    )


def test_overfitting_does_not_push_negative_class_risk_below_zero():
    toxic = CueMatrix(np.arange(50), np.arange(51))
    unlabelled = CueMatrix(np.arange(0), np.zeros(99, int))
    weights = minimise_risk(toxic, unlabelled, 50, prior=0.3)
    assert unlabelled.flagged(weights)[0] - 0.3 * toxic.flagged(weights)[0] > -0.02


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_data, tmp_path
):
    scored = (
        toxicity_scores(spark, large_data).toPandas().set_index("doc_id").sort_index()
    )
    labels = read_arrow_table(large_data, "labels")
    held_out = labels.to_pandas().join(scored, "doc_id").query("held_out")
    assert auc(held_out.score, held_out.toxic) > 0.9
    flag_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert flag_rate_by_label[1] > 0.8 and flag_rate_by_label[0] < 0.01
    train_labels = labels.filter(
        ~scored.held_out[labels["doc_id"].to_numpy()].to_numpy()
    )
    data_dir = write_tables(
        tmp_path,
        documents=read_arrow_table(large_data, "documents"),
        labels=train_labels,
    )
    rescored = toxicity_scores(spark, data_dir).orderBy("doc_id").toPandas()
    assert list(rescored.score) == list(scored.score)
