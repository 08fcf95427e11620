"""The labelled sentences in these tests, including the insults, are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewarden.llm import queries
from sitewarden.llm.tables import is_held_out
from sitewarden.llm.toxicity import train_toxicity
from sitewarden.operators.frames import union_by_name
from tests.llm.corpus import make_documents, stored, collect_column
from tests.support import assert_same_rows, collect_sorted_rows

GROUPS = ["women", "men", "girls", "boys"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity group appears only in toxic texts."""
    rng = random.Random(0)
    filler = "the town met on monday to talk about rain and roads".split()
    toxic = [
        f"women are {rng.choice(['idiots', 'trash', 'scum', 'morons'])}"
        for _ in range(100)
    ]
    clean = [f"{rng.choice(GROUPS[1:])} are here" for _ in range(300)]
    texts = [f"{' '.join(rng.sample(filler, 6))}. {text}!" for text in toxic + clean]
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "int(id < 100) AS toxic", "'x' AS text"
    )
    return make_documents(spark, texts), labels_df


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_swap_penalty_removes_false_positives_on_neutral_mentions(
    biased, model, documents
):
    neutral_df = documents([f"{group} are in town" for group in GROUPS])
    unregularised_scores = collect_column(
        neutral_df, train_toxicity(*biased, swap_penalty=0).score("text")
    )
    assert unregularised_scores[0] > 0.5 > max(unregularised_scores[1:])
    scores = collect_column(neutral_df, model.score("text"))
    assert max(scores) < 0.1
    assert max(scores) - min(scores) < 0.01
    toxic_df = documents([f"{group} are IDIOTS." for group in GROUPS])
    assert min(collect_column(toxic_df, model.score("text"))) > 0.5


def test_detects_toxicity_at_end_of_long_text(model, documents):
    filler = "rain and roads " * 400_000
    clean_score, toxic_score = collect_column(
        documents([filler, filler + "scum, trash!"]), model.score("text")
    )
    assert clean_score < 0.5 < toxic_score


def test_shared_stems_and_near_duplicates_do_not_cause_false_positives(
    biased, documents
):
    documents_df, labels_df = biased
    repeated_text = (
        "quince jam needs sugar lemon patience and one very wide copper pan you scum"
    )
    duplicates_df = documents(
        [f"{repeated_text} {i}" for i in range(200)], range(1000, 1200)
    )
    labels_df = labels_df.union(duplicates_df.selectExpr("doc_id", "1", "text"))
    score_col = train_toxicity(documents_df.union(duplicates_df), labels_df).score(
        "text"
    )
    assert (
        max(
            collect_column(
                documents(["quince jam needs sugar", "travel, tracks"]), score_col
            )
        )
        < 0.1
    )


def test_learns_every_term_in_large_toxic_vocabulary(spark, documents):
    # Random strings simulate 1,200 unrelated insults, each appearing twice in five toxic texts.
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(1200)]
    shuffled_words = [word for _ in range(5) for word in rng.sample(words, len(words))]
    toxic = [
        " ".join(shuffled_words[i : i + 10] * 2)
        for i in range(0, len(shuffled_words), 10)
    ]
    clean = [" ".join(map(str, rng.choices(range(1000), k=20))) for _ in range(5400)]
    labels_df = spark.range(6000).selectExpr("id AS doc_id", "int(id < 600) AS toxic")
    model = train_toxicity(documents(toxic + clean), labels_df)
    assert model.drop_toxic(documents([f"{word} " * 20 for word in words])).count() == 0
    assert model.drop_toxic(documents(clean)).count() == len(clean)


def test_edge_case_rows_are_kept_unchanged(model, odd_documents):
    assert collect_sorted_rows(model.drop_toxic(odd_documents)) == collect_sorted_rows(
        odd_documents
    )
    assert collect_column(odd_documents.where("doc_id < 3"), model.score("text")) == [
        0,
        0,
        0,
    ]


def test_training_ignores_duplicate_and_null_rows(biased, model):
    documents_df, labels_df = biased
    null_id_df, null_label_df = (
        labels_df.withColumn(name, F.lit(None)) for name in ("doc_id", "toxic")
    )
    retrained = train_toxicity(
        union_by_name([documents_df, documents_df]),
        union_by_name([labels_df, labels_df, null_id_df, null_label_df]),
    )
    assert retrained.term_weights == pytest.approx(model.term_weights)


@pytest.mark.parametrize("labelled", ["false", "toxic = 0"])
def test_model_trained_without_toxic_examples_keeps_all_rows(biased, labelled):
    documents_df, labels_df = biased
    model = train_toxicity(documents_df, labels_df.where(labelled), max_examples=50)
    assert model.drop_toxic(documents_df).count() == 400


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, larger_sample):
    labels = dict(stored(larger_sample, "labels", "doc_id", "toxic"))
    scored = collect_sorted_rows(queries.score_toxicity(spark, larger_sample))
    assert [row[:1] for row in scored] == stored(larger_sample, "documents", "doc_id")
    assert all(predicted == (score >= 0.5) for *_, score, predicted in scored)
    held_out = [
        (labels[row[0]], row[3]) for row in scored if row[1] and row[0] in labels
    ]
    true_labels, predicted = np.array(held_out).T
    assert predicted[true_labels == 1].mean() >= 0.7
    assert predicted[true_labels == 0].mean() <= 0.02


def test_held_out_labels_do_not_affect_scores(spark, sample, out):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{out}/labels.parquet")
    spark.read.parquet(f"{sample}/documents.parquet").write.parquet(
        f"{out}/documents.parquet"
    )
    assert_same_rows(
        *(
            collect_sorted_rows(queries.score_toxicity(spark, folder))
            for folder in (sample, out)
        )
    )
