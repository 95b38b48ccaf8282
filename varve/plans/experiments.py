"""Assignment and outcome analysis for the button color A/B test, plus related profit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from varve.functions.nulls import all_not_null
from varve.jobs.activity import USERS
from varve.operators.datelists import datelist_backfill
from varve.operators.experiments import (
    Cell,
    Experiment,
    assign_cells,
    compare_means,
    compare_rates,
    compute_exposure_outcomes,
    with_parameters,
)
from varve.operators.growth import compute_daily_growth
from varve.operators.profit import (
    build_ledger,
    compute_period_profit,
    compute_user_profit,
)
from varve.plans.activity import LAST_DAY, USER_DAYS_CTE
from varve.plans.site import SIGN_UP_PAGE
from varve.sources.raw import read_raw

BUTTON_TEST = Experiment("button_color_v3")
BUTTON_VARIANTS = Experiment(
    BUTTON_TEST.name,
    cells=(
        Cell("a"),
        Cell("b", parameters={"button_color": "Green"}),
        Cell("c", parameters={"button_color": "Red", "paragraph_text": "Start today"}),
        Cell("d", parameters={"button_color": "Orange"}),
    ),
    defaults={"button_color": "blue", "paragraph_text": "Welcome"},
)
TASKS_PAGE = "/tasks"
TASK_IDS = [1, 2]
COLORS_WITH_EVEN_TASKS = ["Red", "Orange"]
CONTINUED_USE_DAYS = 7

# SQL fragments shared by the DuckDB reference queries below.
BUCKET_EXPR = "(('0x' || md5('button_color_v3:' || user_id)[:8])::BIGINT % 10000)::INT"
CELL_EXPR = f"if({BUCKET_EXPR} < 5000, 'control', 'test')"
WELCH_TEST_TEMPLATE = """
    split AS (
        SELECT metric, if(cell = 'control', x, NULL) AS c, if(cell = 'test', x, NULL) AS t
        FROM users UNPIVOT (x FOR metric IN ({metrics})))
    SELECT metric, count(c) AS control_users, count(t) AS test_users, avg(c) AS control_mean,
        avg(t) AS test_mean, test_mean - control_mean AS difference,
        difference / nullif(sqrt(var_samp(c) / count(c) + var_samp(t) / count(t)), 0) AS welch_t
    FROM unnest([{metrics}]) metrics(metric) LEFT JOIN split USING (metric) GROUP BY metric
"""
LEDGER_CTE = """
    rates AS (FROM event_costs QUALIFY rate_id = max(rate_id) OVER (PARTITION BY event_type, valid_from)),
    booked AS (SELECT DISTINCT event_id, ts, user_id, event_type, value FROM events),
    ledger AS (
        SELECT b.*, rate_id, if(b.event_type = 'purchase', coalesce(value, 0), 0)::DECIMAL(24, 6) AS earned,
            (earned * coalesce(revenue_share, 0)::DECIMAL(13, 6)
                + coalesce(unit_cost, 0)::DECIMAL(13, 6))::DECIMAL(24, 6) AS spent
        FROM booked b ASOF LEFT JOIN rates r ON b.event_type = r.event_type AND ts::DATE >= valid_from)
"""
LEDGER_TOTALS_EXPR = """
    count(*) FILTER (event_type = 'purchase') AS num_purchases, count(*) - count(rate_id) AS unpriced_events,
    sum(earned)::DOUBLE AS revenue, sum(spent)::DOUBLE AS cost, sum(earned - spent)::DOUBLE AS profit
"""


def _users(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id")).select("user_id").distinct()


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visitor a deterministic bucket and cell in the 50/50 experiment."""
    users = _users(read_raw(spark, data_dir, "web_events"))
    return assign_cells(
        users.withColumn("experiment", F.lit(BUTTON_TEST.name)), BUTTON_TEST
    )


EXPERIMENT_ASSIGNMENT_SQL = f"""
    SELECT DISTINCT user_id, 'button_color_v3' AS experiment, {BUCKET_EXPR} AS bucket, {CELL_EXPR} AS cell
    FROM web_events WHERE user_id IS NOT NULL
"""


def experiment_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and tasks shown to each visitor of the tasks page in the four-cell experiment."""
    events = read_raw(spark, data_dir, "web_events").filter(F.col("url") == TASKS_PAGE)
    exposed_users = assign_cells(_users(events), BUTTON_VARIANTS).drop("bucket")
    shows_even_tasks = F.col("button_color").isin(COLORS_WITH_EVEN_TASKS)
    task_ids = F.filter(
        F.lit(TASK_IDS), lambda task_id: (task_id % 2 == 0) == shows_even_tasks
    )
    return with_parameters(exposed_users, BUTTON_VARIANTS).withColumn(
        "task_id", F.explode(task_ids)
    )


EXPERIMENT_CONTENT_SQL = f"""
    WITH cells(quarter, cell, button_color, paragraph_text, task_id) AS (VALUES
        (0, 'a', 'blue', 'Welcome', 1), (1, 'b', 'Green', 'Welcome', 1),
        (2, 'c', 'Red', 'Start today', 2), (3, 'd', 'Orange', 'Welcome', 2))
    SELECT DISTINCT user_id, cells.* EXCLUDE (quarter)
    FROM web_events JOIN cells ON quarter = {BUCKET_EXPR} // 2500 WHERE url = '/tasks'
"""


def experiment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's sign-up rate among users exposed to the tasks page, with lift and z-score."""
    events = read_raw(spark, data_dir, "web_events")
    url = F.col("url")
    outcomes = compute_exposure_outcomes(
        events, exposure=url == TASKS_PAGE, goal=url == SIGN_UP_PAGE
    )
    return compare_rates(assign_cells(outcomes, BUTTON_TEST), BUTTON_TEST)


EXPERIMENT_CONVERSION_SQL = f"""
    WITH users AS (
        SELECT seen.user_id, count(goal.user_id) > 0 AS converted
        FROM web_events seen LEFT JOIN web_events goal
            ON goal.user_id = seen.user_id AND goal.url = '/signup' AND goal.event_time >= seen.event_time
        WHERE seen.url = '/tasks' AND seen.user_id IS NOT NULL AND seen.event_time IS NOT NULL GROUP BY 1),
    cells AS (
        SELECT {CELL_EXPR} AS cell, count(*) AS n, count(*) FILTER (converted) AS k, k / n AS rate,
            sum(k) OVER () / sum(n) OVER () AS pooled
        FROM users GROUP BY 1)
    SELECT t.cell, t.n AS num_users, t.k AS num_converted, t.rate AS conversion_rate,
        t.rate / nullif(c.rate, 0) - 1 AS lift,
        (t.rate - c.rate) / nullif(sqrt(t.pooled * (1 - t.pooled) * (1 / t.n + 1 / c.n)), 0) AS z_score
    FROM cells t LEFT JOIN cells c ON t.cell = 'test' AND c.cell = 'control'
"""


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user sign-ups, revenue and continued use between cells using Welch's t-test."""
    events = read_raw(spark, data_dir, "events")
    is_purchase = F.col("event_type") == "purchase"
    users = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("event_type") == "signup").alias("signups"),
            F.zeroifnull(F.sum(F.when(is_purchase, F.col("value")))).alias("revenue"),
            F.max(F.when(is_purchase, F.col("ts"))).alias("last_purchase"),
        )
    )
    has_recent_purchase = (
        F.datediff(events.agg(F.max("ts")).scalar(), "last_purchase")
        < CONTINUED_USE_DAYS
    )
    users = users.withColumn(
        "continued_use", F.when(has_recent_purchase, 1).otherwise(0)
    )
    metrics = ["signups", "revenue", "continued_use"]
    return compare_means(assign_cells(users, BUTTON_TEST), BUTTON_TEST, metrics).drop(
        "cell"
    )


EXPERIMENT_METRICS_SQL = f"""
    WITH users AS (
        SELECT {CELL_EXPR} AS cell, count(*) FILTER (event_type = 'signup')::DOUBLE AS signups,
            coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS revenue,
            max(if(event_type = 'purchase' AND ts::DATE > (SELECT max(ts)::DATE - 7 FROM events), 1e0, 0e0))
                AS continued_use
        FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
    {WELCH_TEST_TEMPLATE.format(metrics="'signups', 'revenue', 'continued_use'")}
"""


def experiment_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth accounting metrics for each experiment cell."""
    datelists = datelist_backfill(
        read_raw(spark, data_dir, "web_events"), USERS, LAST_DAY
    )
    return compute_daily_growth(assign_cells(datelists, BUTTON_TEST), segments=["cell"])


EXPERIMENT_DAILY_GROWTH_SQL = f"""
    WITH {USER_DAYS_CTE}
    SELECT {CELL_EXPR} AS cell, snapshot_date, count(*) FILTER (daily = 'New') AS new_users,
        count(*) FILTER (daily = 'Retained') AS retained_users,
        count(*) FILTER (daily = 'Resurrected') AS resurrected_users,
        count(*) FILTER (daily = 'Churned') AS churned_users,
        new_users + resurrected_users - churned_users AS net_growth
    FROM user_days GROUP BY 1, 2
"""


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ledger(
        read_raw(spark, data_dir, "events"), read_raw(spark, data_dir, "event_costs")
    )


def _cast_amounts_to_double(df: DataFrame) -> DataFrame:
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def experiment_unit_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cell with their revenue, cost and profit as outcome metrics."""
    user_profit = compute_user_profit(_load_ledger(spark, data_dir))
    assigned_users = assign_cells(_cast_amounts_to_double(user_profit), BUTTON_TEST)
    return assigned_users.select(
        "user_id",
        "cell",
        "num_purchases",
        "unpriced_events",
        "revenue",
        "cost",
        "profit",
    )


EXPERIMENT_UNIT_PROFIT_SQL = f"""
    WITH {LEDGER_CTE}
    SELECT user_id, {CELL_EXPR} AS cell, {LEDGER_TOTALS_EXPR} FROM ledger WHERE user_id IS NOT NULL GROUP BY user_id
"""


def experiment_profit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user revenue, cost and profit between the test and control cells using Welch's t-test."""
    user_profit = experiment_unit_profit(spark, data_dir)
    return compare_means(user_profit, BUTTON_TEST, ["revenue", "cost", "profit"]).drop(
        "cell"
    )


EXPERIMENT_PROFIT_COMPARISON_SQL = f"""
    WITH users AS ({EXPERIMENT_UNIT_PROFIT_SQL}), {WELCH_TEST_TEMPLATE.format(metrics="'revenue', 'cost', 'profit'")}
"""


def profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, cost, profit and margin by day, week and month, with period-over-period profit change."""
    return _cast_amounts_to_double(compute_period_profit(_load_ledger(spark, data_dir)))


PROFIT_REPORT_SQL = f"""
    WITH {LEDGER_CTE},
    periods AS (
        SELECT grain, date_trunc(grain, ts)::DATE AS period_start, {LEDGER_TOTALS_EXPR}
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ledger) GROUP BY 1, 2)
    SELECT p.*, p.profit / nullif(p.revenue, 0) AS margin, p.profit - earlier.profit AS profit_change
    FROM periods p ASOF LEFT JOIN periods earlier
        ON p.grain = earlier.grain AND p.period_start > earlier.period_start
"""
