"""Periods, payroll and pay bands from silver pay changes. Currencies are never converted."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from smeltery.functions.measures import percent
from smeltery.functions.sql import literal, named_columns
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import lookup, skewed_lookup
from smeltery.operators.ranking import exact_quantiles, max_row_per_key
from smeltery.sources.workspace import materialize

_PEER_GROUP = ("position", "currency")


def _filter_valid_history(history: DataFrame) -> DataFrame:
    return history.filter(
        "salary > 0 AND effective_date >= DATE '0001-01-01'"
    ).selectExpr(
        "employee_id",
        "effective_date AS valid_from",
        "department_id",
        "salary",
        "currency",
    )


def deduplicate_pay_changes(history: DataFrame) -> DataFrame:
    """One positive salary per employee and known day ``valid_from``; of several, the greatest."""
    keys = ["employee_id", "valid_from"]
    order = ["salary", "department_id", "currency"]
    return max_row_per_key(_filter_valid_history(history), keys, order)


def build_pay_periods(history: DataFrame) -> DataFrame:
    """Each pay change with the day ``valid_to`` on which the next replaces it, and its raise.

    The window sees one row per employee and day, however often a change was repeated.
    """
    timeline = "OVER (PARTITION BY employee_id ORDER BY valid_from)"
    periods = deduplicate_pay_changes(history).selectExpr(
        "employee_id",
        "valid_from",
        f"lead(valid_from) {timeline} AS valid_to",
        "department_id",
        "salary",
        "currency",
        f"lag(salary) {timeline} AS previous_salary",
        f"lag(currency) {timeline} AS previous_currency",
    )
    change = percent("salary - previous_salary", "previous_salary")
    raised = with_expressions(
        periods, raise_pct=f"IF(currency = previous_currency, {change}, NULL)"
    )
    return raised.drop("previous_currency")


def reconcile_salaries(
    employees: DataFrame, history: DataFrame, day: date
) -> DataFrame:
    """Compare each employee's salary with the one that the history has in force on a day."""
    until_day = _filter_valid_history(history).filter(f"valid_from <= {literal(day)}")
    candidates = until_day.selectExpr(
        "employee_id AS id", "salary AS history_salary", "valid_from"
    )
    in_force = max_row_per_key(candidates, ["id"], ["valid_from", "history_salary"])
    return with_expressions(
        skewed_lookup(employees.select("id", "salary"), in_force, "id"),
        outcome="""CASE
            WHEN history_salary IS NULL THEN 'no_history'
            WHEN salary IS NULL THEN 'recovered'
            WHEN salary = history_salary THEN 'match'
            ELSE 'mismatch' END""",
        best_salary="coalesce(salary, history_salary)",
    )


def compute_monthly_payroll(
    periods: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Headcount and payroll on the first day of each month, per department and currency.

    Periods are not expanded into their months. Each adds its salary where it starts and takes it
    away where it ends, and only the running totals of those steps are spread over the months.
    """
    origin = first_month.year * 12 + first_month.month
    months = last_month.year * 12 + last_month.month - origin + 1

    def first_month_from(day: str) -> str:
        index = f"year({day}) * 12 + month({day}) + int(day({day}) > 1) - {origin}"
        return f"least(greatest(coalesce({index}, {months}), 0), {months})"

    steps = periods.selectExpr(
        "department_id",
        "currency",
        "salary",
        f"""stack(2, {first_month_from("valid_from")}, 1, {first_month_from("valid_to")}, -1)
            AS (month, sign)""",
    )
    net = steps.groupBy("department_id", "currency", "month").agg(
        *named_columns(joined="sum(sign)", added="sum(sign * salary)")
    )
    timeline = "OVER (PARTITION BY department_id, currency ORDER BY month)"
    levels = net.selectExpr(
        "*",
        f"lead(month) {timeline} AS next_month",
        f"sum(joined) {timeline} AS employees",
        f"sum(added) {timeline} AS payroll",
    )
    spread = levels.filter("employees > 0").selectExpr(
        "*", "explode(sequence(month, next_month - 1)) AS elapsed"
    )
    return spread.selectExpr(
        f"add_months({literal(first_month.replace(day=1))}, elapsed) AS month_start",
        "department_id",
        "currency",
        "employees",
        "payroll",
    )


def find_salary_outliers(history: DataFrame, factor: float) -> DataFrame:
    """The salaries over ``factor`` interquartile ranges outside their peers' exact quartiles."""
    paid = history.filter("salary > 0").selectExpr(
        "id", "employee_id", *_PEER_GROUP, "salary"
    )
    places = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    # Written down, the quartiles have a known size, and few of them spare the salaries a shuffle.
    quartiles = materialize(
        exact_quantiles(paid, _PEER_GROUP, "salary", places), "quartiles"
    )
    reach = f"{literal(float(factor))} * (q3 - q1)"
    side = f"CASE WHEN q1 - salary > {reach} THEN 'low' WHEN salary - q3 > {reach} THEN 'high' END"
    judged = with_expressions(lookup(paid, quartiles, _PEER_GROUP, "inner"), side=side)
    return judged.filter("side IS NOT NULL")


def compute_pay_bands(history: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Percentiles of the salaries of each position and currency, from sketches of bounded size."""
    percentiles = (10, 50, 90, 99)
    shares = ", ".join(str(percentile / 100) for percentile in percentiles)
    sketch = f"percentile_approx(salary, array({shares}), {round(1 / rank_error)})"
    estimates = {
        f"p{percentile}": f"{sketch}[{i}]" for i, percentile in enumerate(percentiles)
    }
    measures = named_columns(
        row_count="count(*)",
        min_salary="min(salary)",
        **estimates,
        max_salary="max(salary)",
    )
    return history.filter("salary > 0").groupBy(*_PEER_GROUP).agg(*measures)
