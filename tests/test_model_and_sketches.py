"""Held-out quality of the loss model, and the error bounds of the sketches."""

from starmart import jobs


def test_loss_model_beats_the_majority_guess(spark, sf001):
    row = jobs.loss_line_model(spark, sf001).collect()[0]
    assert row["train_rows"] > 3 * row["test_rows"] > 0
    assert row["test_auc"] > 0.8
    assert row["test_accuracy"] > row["majority_accuracy"]
