"""Jobs that train, evaluate and apply the model that predicts which users return within a week."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.times import ONE_DAY
from varve.jobs.activity import USERS
from varve.operators.datelists import SNAPSHOT_DATE_COL, datelist_backfill
from varve.operators.days import filter_date_range
from varve.operators.return_model import (
    HORIZON_DAYS,
    TRAINING_WEEKS,
    fit_return_model,
    predict_returns,
    evaluate_predictions,
)
from varve.scratch import materialize
from varve.session import run_concurrently
from varve.sources.tables import SnapshotTable


def train_return_model(
    hits: DataFrame,
    model_path: str,
    quality_table: str,
    day: date,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Train on hits through ``day``, save the model to a new path, and return its predictions.

    The week after ``day`` is the holdout set. Its evaluation metrics are written to the day's partition
    of ``quality_table``. Labelled examples come from the last ``training_weeks`` weeks.
    """
    spark = hits.sparkSession
    snapshot = materialize(datelist_backfill(hits, USERS, day))
    model = fit_return_model(snapshot, training_weeks)
    predictions = predict_returns(model, snapshot)

    def write_evaluation_metrics() -> None:
        holdout_hits = filter_date_range(
            hits, day + ONE_DAY, day + timedelta(days=HORIZON_DAYS)
        )
        returning_users = holdout_hits.select(
            "user_id", F.lit(True).alias("returned")
        ).distinct()
        labelled_predictions = predictions.join(
            returning_users, "user_id", "left"
        ).fillna({"returned": False})
        SnapshotTable(spark, quality_table).write(
            evaluate_predictions(labelled_predictions), day
        )

    run_concurrently(spark, partial(model.save, model_path), write_evaluation_metrics)
    return predictions


def score_returns(
    datelists: DataFrame, model_path: str, target: str, day: date
) -> None:
    """Score one day's date list snapshot with a saved model and write the predictions to ``target``."""
    predictions = predict_returns(
        PipelineModel.load(model_path),
        datelists.filter(F.col(SNAPSHOT_DATE_COL) == day),
    )
    SnapshotTable(datelists.sparkSession, target).write(predictions, day)
