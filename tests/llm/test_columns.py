"""Stages keep all columns of a table, whatever their names."""

from kassa.llm import maxent

# Made up for the test: names that the stages might use themselves.
NAMES = "id long, gone string, class_id string, version string, first_id long, at int, component string, leaf string, sim long, n_words long"


def test_scores_without_training_texts_are_finite(spark):
    held_out = next(i for i in range(100) if maxent.score_texts(spark.createDataFrame([(i, "a b")], "doc_id long, text string")).first()["held_out"])
    row = maxent.score_texts(spark.createDataFrame([(held_out, "a b a")], "doc_id long, text string")).first()
    assert row["train_tokens"] == 0 and -100 < row["score"] <= 0 and row["n_known"] == 0
