"""Predict from a user's date list whether they will be active in the next week.

Training data comes from the snapshot itself: features are computed as of earlier weekly cutoffs and
labels from the activity after each cutoff. No data after the snapshot date can leak into a prediction.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.datelists import ACTIVE_DATES_COL, SNAPSHOT_DATE_COL
from varve.operators.sequences import with_running_totals
from varve.scratch import materialize

HORIZON_DAYS = 7
TRAINING_WEEKS = 6

# Per-user model inputs. All are counts of days or weeks, so the number of distinct combinations is
# bounded by the date range regardless of the number of users.
ACTIVITY_COLS = ("days_idle", "days_last_week", "days_weeks_before", "tenure_weeks")

FEATURE_EXPRESSIONS = {
    "log_idle": "log1p(days_idle)",
    "idle_weeks": "days_idle / 7",
    "log_last_week": "log1p(days_last_week)",
    "log_weeks_before": "log1p(days_weeks_before)",
    "log_tenure": "log1p(tenure_weeks)",
    "broken_habit": "log1p(days_idle) * log1p(days_last_week + days_weeks_before)",
}


def fit_return_model(
    snapshot: DataFrame, training_weeks: int = TRAINING_WEEKS
) -> PipelineModel:
    """Fit a logistic regression on the most recent weeks of a snapshot of user date lists.

    Examples are aggregated into weights per activity combination and label in one distributed pass, so the
    training set does not grow with the user count. The solver reads it in a fixed order for reproducibility.
    """
    weeks_back = F.explode(F.sequence(F.lit(1), F.lit(training_weeks)))
    backdated = snapshot.withColumn("_weeks", weeks_back).select(
        ACTIVE_DATES_COL,
        F.date_sub(SNAPSHOT_DATE_COL, F.col("_weeks") * HORIZON_DAYS).alias(
            SNAPSHOT_DATE_COL
        ),
    )
    examples = _with_activity_stats(
        backdated.filter(F.col(ACTIVE_DATES_COL)[0] <= F.col(SNAPSHOT_DATE_COL))
    )
    label = (_count_active_days(-HORIZON_DAYS, -1) > 0).cast("double").alias("label")
    # One pseudo-count per class keeps the fit well defined when a new product has data for only one class or none.
    prior = snapshot.sparkSession.range(0, 2, numPartitions=1).select(
        *[F.lit(0).alias(name) for name in ACTIVITY_COLS],
        F.col("id").cast("double").alias("label")
    )
    train_df = (
        examples.select(*ACTIVITY_COLS, label)
        .unionByName(prior)
        .groupBy(*ACTIVITY_COLS, "label")
        .count()
    )
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions(*ACTIVITY_COLS, "label")
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(_with_features(train_df))


def predict_returns(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """Score each user, replacing their date list with ``days_idle`` and ``return_probability``."""
    scored = model.transform(_with_features(_with_activity_stats(snapshot)))
    probability = vector_to_array(F.col("probability"))[1].alias("return_probability")
    return scored.select(
        *snapshot.drop(ACTIVE_DATES_COL).columns, "days_idle", probability
    )


def evaluate_predictions(outcomes: DataFrame) -> DataFrame:
    """Evaluate ``return_probability`` against the boolean label ``returned``, producing one row of metrics.

    ``area_under_roc`` counts ties as half. ``constant_error`` is the mean squared error of the best
    constant prediction, the baseline that ``mean_squared_error`` must beat for the model to be useful.
    """
    score = F.col("return_probability")
    positive = F.col("_positive")
    negative = F.col("_negative")
    score_counts = outcomes.groupBy(score).agg(
        F.count_if("returned").alias("_positive"),
        F.count_if(~F.col("returned")).alias("_negative"),
    )
    ranked = with_running_totals(
        score_counts, [], ["return_probability"], sums={"_negative_so_far": negative}
    )
    num_users = F.sum(positive + negative)
    u_statistic = F.sum(positive * (F.col("_negative_so_far") - negative / 2))
    return ranked.agg(
        F.zeroifnull(num_users).alias("num_users"),
        F.try_divide(
            u_statistic, F.sum(positive).cast("double") * F.sum(negative)
        ).alias("area_under_roc"),
        (F.sum(positive * (1 - score) ** 2 + negative * score**2) / num_users).alias(
            "mean_squared_error"
        ),
        (F.sum(positive) / num_users * F.sum(negative) / num_users).alias(
            "constant_error"
        ),
    )


def _count_active_days(min_lag: int, max_lag: int) -> Column:
    """Count the active dates from ``min_lag`` to ``max_lag`` days before the snapshot date, inclusive."""
    return F.size(
        F.filter(
            ACTIVE_DATES_COL,
            lambda day: F.datediff(SNAPSHOT_DATE_COL, day).between(min_lag, max_lag),
        )
    )


def _with_activity_stats(snapshot: DataFrame) -> DataFrame:
    last_active_date = F.array_max(
        F.filter(ACTIVE_DATES_COL, lambda day: day <= F.col(SNAPSHOT_DATE_COL))
    )
    tenure_weeks = (F.datediff(SNAPSHOT_DATE_COL, F.col(ACTIVE_DATES_COL)[0]) / 7).cast(
        "int"
    )
    return snapshot.withColumns(
        {
            "days_idle": F.datediff(SNAPSHOT_DATE_COL, last_active_date),
            "days_last_week": _count_active_days(0, 6),
            "days_weeks_before": _count_active_days(7, 27),
            "tenure_weeks": tenure_weeks,
        }
    )


def _with_features(activity_stats: DataFrame) -> DataFrame:
    return activity_stats.withColumns(
        {name: F.expr(formula) for name, formula in FEATURE_EXPRESSIONS.items()}
    )
