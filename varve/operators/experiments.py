"""A/B testing: deterministic cell assignment, per-cell parameters and comparisons against the control."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null

BUCKETS = 10_000


@dataclass(frozen=True)
class Cell:
    """An experiment arm, with its allocation weight and parameter overrides."""

    name: str
    weight: int = 1
    parameters: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Experiment:
    """An experiment's cells and default parameter values. The first cell is the control."""

    name: str
    cells: tuple[Cell, ...] = (Cell("control"), Cell("test"))
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.cells) < 2 or len({cell.name for cell in self.cells}) != len(
            self.cells
        ):
            raise ValueError(
                "an experiment needs at least two cells, with different names"
            )
        if any(cell.weight <= 0 for cell in self.cells):
            raise ValueError("every cell needs a positive weight")
        if any(cell.parameters.keys() - self.defaults.keys() for cell in self.cells):
            raise ValueError("every parameter that a cell sets needs a default")


def assign_cells(
    units: DataFrame, experiment: Experiment, unit_col: str = "user_id"
) -> DataFrame:
    """Assign each unit a deterministic ``bucket`` and ``cell`` by hashing its ID with the experiment name."""
    digest = F.md5(
        F.concat(F.lit(f"{experiment.name}:"), F.col(unit_col).cast("string"))
    )
    bucket = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast(
        "int"
    )
    cumulative_weights = list(accumulate(cell.weight for cell in experiment.cells))
    cell_cases = [
        F.when(
            F.col("bucket") < BUCKETS * cumulative_weight // cumulative_weights[-1],
            cell.name,
        )
        for cell, cumulative_weight in zip(experiment.cells, cumulative_weights)
    ]
    return units.withColumn("bucket", bucket).withColumn(
        "cell", F.coalesce(*cell_cases)
    )


def with_parameters(assignments: DataFrame, experiment: Experiment) -> DataFrame:
    """Add one column per parameter, using the assigned cell's value and falling back to the default."""

    def resolve_parameter(name: str, default: str) -> Column:
        overrides = [
            F.when(F.col("cell") == cell.name, cell.parameters.get(name))
            for cell in experiment.cells
        ]
        return F.coalesce(*overrides, F.lit(default))

    return assignments.withColumns(
        {
            name: resolve_parameter(name, default)
            for name, default in experiment.defaults.items()
        }
    )


def compute_exposure_outcomes(
    events: DataFrame,
    exposure: Column,
    goal: Column,
    unit_col: str = "user_id",
    time_col: str = "event_time",
) -> DataFrame:
    """Return one row per exposed unit, marked ``converted`` if it has a goal event at or after its first exposure."""
    exposed_at = F.min(F.when(exposure, F.col(time_col)))
    last_goal_at = F.max(F.when(goal, F.col(time_col)))
    converted = F.coalesce(last_goal_at >= exposed_at, F.lit(False))
    filtered_df = events.filter(exposure | goal).filter(
        all_not_null(unit_col, time_col)
    )
    outcomes_df = filtered_df.groupBy(unit_col).agg(
        exposed_at.alias("exposed_at"), converted.alias("converted")
    )
    return outcomes_df.filter(all_not_null("exposed_at"))


def compare_rates(
    assignments: DataFrame, experiment: Experiment, outcome_col: str = "converted"
) -> DataFrame:
    """Compute each non-empty cell's conversion rate, with its lift and pooled z-score against the control."""
    cell_counts = [
        F.struct(
            F.lit(cell.name).alias("cell"),
            F.count_if(F.col("cell") == cell.name).alias("num_users"),
            F.count_if((F.col("cell") == cell.name) & F.col(outcome_col)).alias(
                "num_converted"
            ),
        )
        for cell in experiment.cells
    ]
    counts_df = assignments.agg(F.array(*cell_counts).alias("cells")).select(
        F.col("cells")[0].alias("control"), F.explode("cells").alias("own")
    )
    variant, control = F.col("own"), F.col("control")
    rate, control_rate = (
        F.try_divide(arm["num_converted"], arm["num_users"])
        for arm in (variant, control)
    )
    pooled_rate = (variant["num_converted"] + control["num_converted"]) / (
        variant["num_users"] + control["num_users"]
    )
    variance = sum(
        F.try_divide(pooled_rate * (1 - pooled_rate), arm["num_users"])
        for arm in (variant, control)
    )
    is_treatment = variant["cell"] != control["cell"]
    return counts_df.filter(variant["num_users"] > 0).select(
        "own.*",
        rate.alias("conversion_rate"),
        F.when(is_treatment, F.try_divide(rate, control_rate) - 1).alias("lift"),
        F.when(is_treatment, F.try_divide(rate - control_rate, F.sqrt(variance))).alias(
            "z_score"
        ),
    )


def compare_means(
    assignments: DataFrame, experiment: Experiment, metrics: Sequence[str]
) -> DataFrame:
    """Compute the mean difference from the control and Welch's t-statistic per metric and treatment ``cell``.

    ``assignments`` must have one row per unit. The statistic is null if either cell has fewer than two
    units, or if both have zero variance.
    """

    def summarize_metric(metric: str, cell: Cell) -> Column:
        value = F.when(F.col("cell") == cell.name, F.col(metric).cast("double"))
        # Merging partial variances can leave a small floating-point error even if all values are equal.
        has_variance = (F.min(value) < F.max(value)).cast("int")
        return F.struct(
            F.count(value).alias("units"),
            F.avg(value).alias("mean"),
            (F.var_samp(value) * has_variance).alias("variance"),
        )

    control_cell, *treatment_cells = experiment.cells
    comparisons = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(cell.name).alias("cell"),
            summarize_metric(metric, control_cell).alias("control"),
            summarize_metric(metric, cell).alias("test"),
        )
        for metric in metrics
        for cell in treatment_cells
    ]
    summary_df = assignments.agg(F.array(*comparisons).alias("comparisons")).select(
        F.inline("comparisons")
    )
    control, test = F.col("control"), F.col("test")
    difference = test["mean"] - control["mean"]
    standard_error = F.sqrt(
        sum(F.try_divide(arm["variance"], arm["units"]) for arm in (control, test))
    )
    return summary_df.select(
        "metric",
        "cell",
        control["units"].alias("control_users"),
        test["units"].alias("test_users"),
        control["mean"].alias("control_mean"),
        test["mean"].alias("test_mean"),
        difference.alias("difference"),
        F.try_divide(difference, standard_error).alias("welch_t"),
    )
