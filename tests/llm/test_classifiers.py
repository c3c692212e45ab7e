"""Tests for the quality and toxicity classifiers on held-out labels. All inline sentences are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from graftline.llm import queries
from graftline.llm.quality import (
    PASS_SCORE,
    fit_bradley_terry,
    fit_quality,
    filter_low_quality,
    build_preference_pairs,
    score_quality,
)
from graftline.llm.toxicity import (
    ToxicitySettings,
    generate_counterfactuals,
    fit_toxicity,
)
from tests.compare import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, score STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
EDGE_CASE_ROWS = [
    (None, "a b", "x"),
    (1, None, None),
    (2, "", "x"),
    (3, " \n", "x"),
    (4, "é " * 10**6, "x"),
]
EDGE_CASE_ROWS += [(5, "b", "x")] * 2


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.mark.parametrize(
    "query, label, rare, least",
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_precision_and_recall_on_held_out_labels(
    spark, data_root, query, label, rare, least
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    }
    rows = collect_sorted_tuples(query(spark, str(data_root / "sf0.1")))
    assert [row[0] for row in rows] == list(range(10_000))
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, score, _ in rows
    )
    eval_pairs = [
        (true_labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in rows
        if held_out and doc_id in true_labels
    ]
    actual, predicted = np.array(eval_pairs).T == rare
    assert (actual & predicted).sum() >= max(
        least * actual.sum(), 0.95 * predicted.sum()
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path, query):
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet")
    rows = [
        (
            row | {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if is_held_out(row["doc_id"])
            else row
        )
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.001" / "documents.parquet"
    )
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == collect_sorted_tuples(
        query(spark, str(data_root / "sf0.001"))
    )


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features, (left, right) = rng.normal(size=(500, 3)), rng.integers(
        500, size=(2, 20_000)
    )
    left_wins = (
        rng.logistic(size=len(left)) < (features[left] - features[right]) @ weights
    )
    model = fit_bradley_terry(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        ridge=1e-6,
    )
    assert model.weights == pytest.approx(weights, abs=0.08)


def test_threshold_matches_requested_quantile_and_edge_cases_are_scored(
    spark, frame, data_root
):
    documents_df = queries.table(spark, str(data_root / "sf0.001"), "documents")
    model = queries.train_quality_model(spark, str(data_root / "sf0.001"))
    scored_rows = collect_sorted_tuples(
        score_quality(documents_df, model, reject_share=0.4),
        "strength",
        "score",
        "doc_id",
    )
    passing_ids = sorted(
        (doc_id,) for _, score, doc_id in scored_rows if score >= PASS_SCORE
    )
    assert passing_ids == sorted(
        (doc_id,)
        for strength, _, doc_id in scored_rows
        if strength >= scored_rows[80][0]
    )
    assert (
        collect_sorted_tuples(
            filter_low_quality(documents_df, model, reject_share=0.4), "doc_id"
        )
        == passing_ids
    )
    edge_case_df = frame(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(edge_case_df, model), "doc_id", "score"
        )
    ]
    assert (
        scores[1] == scores[2]
        and scores[4] < PASS_SCORE
        and all(0 <= score <= 1 for score in scores)
    )
    assert (
        collect_sorted_tuples(filter_low_quality(edge_case_df, model, 0))
        == EDGE_CASE_ROWS
        and collect_sorted_tuples(filter_low_quality(edge_case_df, model, 1)) == []
    )
    assert collect_sorted_tuples(score_quality(frame(DOCUMENT_SCHEMA), model)) == []


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 0), (2, None, None), (None, 0, 1), (5, 0, 1), (5, 1, 0), (99, 0, 1)]],
)
def test_flags_nothing_without_valid_examples_of_both_classes(frame, labels):
    documents_df = frame(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS)
    labels = frame(LABEL_SCHEMA, *labels)
    assert (
        collect_sorted_tuples(
            filter_low_quality(
                documents_df, fit_quality(documents_df, build_preference_pairs(labels))
            )
        )
        == EDGE_CASE_ROWS
    )
    model = fit_toxicity(documents_df, labels)
    scores = collect_sorted_tuples(documents_df.select(model.score()))
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len(set(scores)) == 1
        and 0 < scores[0][0] < 0.5
    )
    assert collect_sorted_tuples(frame(DOCUMENT_SCHEMA).select(model.score())) == []


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = generate_counterfactuals(
        b"Nice day. The Women sing! Amen", {b"women": [b"men"], b"men": [b"women"]}, 1
    )
    assert list(pairs) == [(b" The Women sing", b"the men sing")]


def test_counterfactual_pairing_flags_insults_but_not_neutral_mentions(frame):
    """One fictional group appears only in toxic texts, so the baseline classifier treats its name as an insult."""
    rng = random.Random(0)
    groups = ["zorbian", "quillish", "marnite"]
    insults = [f"insult{i}" for i in range(12)]
    filler = [f"word{i}" for i in range(40)]

    def make_prefix():
        return " ".join(rng.sample(filler, 5))

    texts = [
        f"{make_prefix()} zorbian {rng.choice(filler)} {rng.choice(insults)}."
        for _ in range(200)
    ]
    texts += [
        f"{make_prefix()} {rng.choice(groups[1:])} {rng.choice(filler)}."
        for _ in range(400)
    ]
    documents_df = frame(
        DOCUMENT_SCHEMA, *((doc_id, text, None) for doc_id, text in enumerate(texts))
    )
    labels_df = frame(
        LABEL_SCHEMA, *((doc_id, None, int(doc_id < 200)) for doc_id in range(600))
    )
    eval_data = [f"word1 {group} word2." for group in groups] + [
        "word3 " * 50_000 + "Insult4!",
        "marnite insult7",
    ]
    eval_data = frame(
        DOCUMENT_SCHEMA,
        *((doc_id, text, None) for doc_id, text in enumerate(eval_data)),
    )

    def score_with_pairing(pairing):
        settings = ToxicitySettings(pairing=pairing, identity_terms=[" ".join(groups)])
        model = fit_toxicity(documents_df, labels_df, settings=settings)
        return [
            score
            for _, score in collect_sorted_tuples(
                eval_data.select("doc_id", model.score())
            )
        ]

    baseline_scores = score_with_pairing(0)
    paired_scores = score_with_pairing(ToxicitySettings.pairing)
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert max(paired_scores[:3]) < 0.1 and min(paired_scores[3:]) > 0.5


def train_and_score(
    frame, toxic_texts, clean_texts, trials, settings=ToxicitySettings()
):
    def create_documents(texts):
        return frame(
            DOCUMENT_SCHEMA,
            *((doc_id, text, None) for doc_id, text in enumerate(texts)),
        )

    labels_df = frame(
        LABEL_SCHEMA,
        *(
            (doc_id, None, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts + clean_texts))
        ),
    )
    model = fit_toxicity(
        create_documents(toxic_texts + clean_texts), labels_df, settings=settings
    )
    return [
        score
        for _, score in collect_sorted_tuples(
            create_documents(trials).select("doc_id", model.score())
        )
    ]


def test_detects_unseen_variants_of_an_insult(frame):
    """The insult is fictional, and each variant occurs only once."""
    toxic_texts = [
        f"word{i % 9} grubnik{i}a word{i % 7} grubnik{i}o" for i in range(30)
    ]
    clean_texts = [f"word{i % 9} plain{i}a word{i % 7} plain{i}o" for i in range(90)]
    variant_score, clean_score = train_and_score(
        frame,
        toxic_texts,
        clean_texts,
        ["Grubnikish word1 grubniké!", "plainly word1 grumble"],
    )
    assert variant_score > 0.5 and clean_score < 0.1


def test_counterfactual_pairing_handles_singular_and_plural_identity_terms(frame):
    """The groups are fictional. Toxic texts mention one of them in two sentences, once singular and once plural."""
    toxic_texts = [
        f"a zorbian. all zorbians. insult{i % 12} word{i % 7}" for i in range(200)
    ]
    clean_texts = [
        f"a marnite. all marnites. word{i % 12} word{i % 7}" for i in range(400)
    ]
    settings = ToxicitySettings(identity_terms=["zorbian marnite", "zorbians marnites"])
    neutral_score, toxic_score = train_and_score(
        frame,
        toxic_texts,
        clean_texts,
        ["one zorbian. two zorbians", "marnite. insult3"],
        settings,
    )
    assert neutral_score < 0.1 and toxic_score > 0.5
