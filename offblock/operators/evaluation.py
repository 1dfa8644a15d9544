"""Model evaluation metrics. Each function computes all of its metrics in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, try_divide

from offblock.functions.columns import alias_columns
from offblock.functions.flights import DELAYED, ON_TIME

# The cells of the confusion matrix as (prediction, label). On time is the positive class.
CONFUSION_MATRIX_CELLS = {
    "truep": (ON_TIME, ON_TIME),
    "truen": (DELAYED, DELAYED),
    "falsep": (ON_TIME, DELAYED),
    "falsen": (DELAYED, ON_TIME),
}


def compute_confusion_metrics(
    scored_df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row of class counts, accuracy and confusion ratios for batch or streaming input.

    Rows whose `label` or prediction is not 0.0 or 1.0 count only as `skipped`. The four
    `CONFUSION_MATRIX_CELLS` are fractions of `counttotal` and sum to 1. All ratios are null if
    `counttotal` is 0.
    """
    prediction = col(prediction_col)
    label = col("label")
    cell_counts = {
        name: count_if((prediction == predicted) & (label == actual))
        for name, (predicted, actual) in CONFUSION_MATRIX_CELLS.items()
    }
    return (
        scored_df.agg(*alias_columns(seen=count("*"), **cell_counts))
        .selectExpr("*", "truep + truen + falsep + falsen AS counttotal")
        .selectExpr(
            "seen - counttotal AS skipped",
            "counttotal",
            "truep + falsen AS label0count",
            "truen + falsep AS label1count",
            "truep + falsep AS pred0count",
            "truen + falsen AS pred1count",
            "truep + truen AS correct",
            "falsep + falsen AS wrong",
            "try_divide(truep + truen, counttotal) AS ratio_correct",
            "try_divide(falsep + falsen, counttotal) AS ratio_wrong",
            "try_divide(truep, counttotal) AS truep",
            "try_divide(truen, counttotal) AS truen",
            "try_divide(falsep, counttotal) AS falsep",
            "try_divide(falsen, counttotal) AS falsen",
        )
    )


def evaluate_predictions(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute classification metrics for labelled flights per group, or overall if no keys are given.

    The model is trained on balanced classes, so its `accuracy` may be lower than
    `majority_share`, the majority-class baseline. `delayed_recall` and
    `balanced_accuracy` show the benefit of that trade-off.
    """
    prediction = col("prediction")
    label = col("label")
    total = count("*")
    delayed = count_if(label == DELAYED)
    correct = count_if(prediction == label)
    correct_delayed = count_if((prediction == DELAYED) & (label == DELAYED))
    delayed_recall = try_divide(correct_delayed, delayed)
    on_time_recall = try_divide(correct - correct_delayed, total - delayed)
    metrics = alias_columns(
        flights=total,
        delayed_flights=delayed,
        predicted_delayed=count_if(prediction == DELAYED),
        caught=correct_delayed,
        accuracy=try_divide(correct, total),
        delayed_recall=delayed_recall,
        balanced_accuracy=(delayed_recall + on_time_recall) / 2,
        majority_share=try_divide(greatest(delayed, total - delayed), total),
    )
    return scored_df.where(label.isNotNull()).groupBy(*keys).agg(*metrics)
