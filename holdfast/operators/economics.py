"""Cost-benefit analysis of churn scores: thresholds, campaigns, segment returns and budgets.

The formulas read their assumptions from columns, so the same code handles a single :class:`Costs` instance and
a table of cost plans.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import constant, explode_literals
from holdfast.functions.numbers import bucket_index, fraction_sort_key
from holdfast.functions.scores import DEFAULT_THRESHOLD
from holdfast.operators.metrics import CONFUSION_COLUMNS, confusion, rate
from holdfast.runtime import collect_bounded
from holdfast.schema import SPLIT

THRESHOLDS = tuple(step / 20 for step in range(2, 19))
OBJECTIVES = ("net_savings", "total_cost", "f1")

_CAMPAIGNS_PER_YEAR = 12
_MAX_COST_PLANS = 10_000


@dataclass(frozen=True)
class Costs:
    """Campaign assumptions. By default, a false negative costs ``churn_cost`` and a false positive ``offer_cost``.

    Monetary results are exact integers, or doubles if any amount is fractional.
    """

    churn_cost: float = 500
    offer_cost: float = 100
    success_pct: int = 50
    budget: float | None = None
    miss_cost: float | None = None
    false_alarm_cost: float | None = None

    def __post_init__(self):
        for name, amount in (self._amounts() | {"budget": self.budget or 0}).items():
            if not 0 <= amount < math.inf:
                raise ValueError(
                    f"{name} must be a finite amount that is not negative, not {amount!r}"
                )
        if self.success_pct not in range(101):
            raise ValueError(
                f"success_pct must be a whole number from 0 to 100, not {self.success_pct!r}"
            )

    def _amounts(self) -> dict[str, float | None]:
        return {
            "churn_cost": self.churn_cost,
            "offer_cost": self.offer_cost,
            "budget": self.budget,
            "miss_cost": self.churn_cost if self.miss_cost is None else self.miss_cost,
            "false_alarm_cost": (
                self.offer_cost
                if self.false_alarm_cost is None
                else self.false_alarm_cost
            ),
        }

    def attach(self, df: DataFrame) -> DataFrame:
        dtype = (
            "double"
            if any(amount and amount % 1 for amount in self._amounts().values())
            else "bigint"
        )
        cost_cols = {
            name: F.lit(amount).cast(dtype) for name, amount in self._amounts().items()
        }
        return df.withColumns(cost_cols | {"success_pct": F.lit(int(self.success_pct))})


def cross_join_cost_plans(df: DataFrame, cost_plans_df: DataFrame) -> DataFrame:
    """Cross join summary rows with the cost plans, adding each plan's assumptions as columns."""
    names = ("plan_id", "churn_cost", "offer_cost", "success_pct", "budget")
    plans = collect_bounded(cost_plans_df.select(*names), _MAX_COST_PLANS, "cost plans")
    return df.select(
        "*",
        explode_literals(
            (plan.asDict() for plan in plans),
            ", ".join(f"{name} bigint" for name in names),
        ),
    )


def _retained_customers_sql(contacted_churners: str) -> str:
    return f"(({contacted_churners}) * success_pct div 100)"


def _campaign_net_sql(
    contacts: str, contacted_churners: str, churners: str = "tp + fn"
) -> str:
    """Build the SQL expression for retained revenue minus offer costs and lost revenue."""
    retained = _retained_customers_sql(contacted_churners)
    return f"(churn_cost * {retained} - offer_cost * ({contacts}) - churn_cost * ({churners} - {retained}))"


def is_best(by: Sequence[str], metric: str) -> Column:
    """Flag the row with the highest ``metric`` in each group, breaking ties by lowest threshold."""
    return (
        F.row_number().over(
            Window.partitionBy(*by).orderBy(F.desc(metric), "threshold")
        )
        == 1
    )


def threshold_counts(
    scored_df: DataFrame, by: Sequence[str], thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute confusion counts at every threshold in one scan, bucketing rows by how many thresholds they meet."""
    grid = sorted(set(thresholds))
    return (
        scored_df.groupBy(
            *by, bucket_index("score", grid, inclusive=True).alias("reached")
        )
        .agg(F.expr("sum(churned) AS churners"), F.expr("sum(1 - churned) AS stayers"))
        .select(
            "*",
            F.posexplode(constant(grid, "array<double>")).alias("step", "threshold"),
        )
        .groupBy(*by, "threshold")
        .agg(
            F.expr("sum(if(reached > step, churners, 0)) AS tp"),
            F.expr("sum(if(reached > step, stayers, 0)) AS fp"),
            F.expr("sum(if(reached > step, 0, churners)) AS fn"),
            F.expr("sum(if(reached > step, 0, stayers)) AS tn"),
        )
    )


def threshold_costs(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    costs: Costs = Costs(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute misclassification costs and savings at each threshold, assuming every offer succeeds."""
    return costs.attach(threshold_counts(scored_df, by, thresholds)).selectExpr(
        *by,
        "threshold",
        *CONFUSION_COLUMNS,
        *(f"{rate(metric)} AS {metric}" for metric in ("precision", "recall", "f1")),
        "miss_cost * fn + false_alarm_cost * fp AS total_cost",
        "(churn_cost - offer_cost) * tp AS potential_savings",
        "potential_savings - offer_cost * fp AS net_savings",
        "tp + fp AS flagged",
        "100D * flagged / (tp + fp + fn + tn) AS flagged_pct",
    )


def optimal_thresholds(
    costs_df: DataFrame, by: Sequence[str] = (), objectives: Sequence[str] = OBJECTIVES
) -> DataFrame:
    """Select the best :func:`threshold_costs` row for each objective, breaking ties by lowest threshold."""
    sort_keys = {
        "net_savings": F.expr("array(net_savings)"),
        "total_cost": F.expr("array(-total_cost)"),
        "f1": fraction_sort_key(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
    }
    if unknown := sorted(set(objectives) - set(sort_keys)):
        raise ValueError(f"Unknown objectives {unknown}; choose from {OBJECTIVES}")
    objective_structs = [
        F.struct(F.lit(name).alias("objective"), sort_keys[name].alias("merit"))
        for name in objectives
    ]
    output_cols = (
        "threshold",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
        "total_cost",
        "net_savings",
        "flagged_pct",
    )
    return (
        costs_df.select("*", F.inline(F.array(objective_structs)))
        .withColumn("is_best", is_best([*by, "objective"], "merit"))
        .filter("is_best")
        .select(*by, "objective", *output_cols)
    )


def business_impact(
    counts_df: DataFrame, passthrough_cols: Sequence[str] = (), costs: Costs = Costs()
) -> DataFrame:
    """Compare a model with the no-action and contact-all baselines, given its confusion counts.

    Assumes every offer succeeds. True positives are counted twice, as saved revenue and as avoided loss.
    Use ``net_savings`` from :func:`threshold_costs` to count them once.
    """
    return costs.attach(counts_df).selectExpr(
        *passthrough_cols,
        "tp AS caught",
        "fn AS missed",
        "fp AS false_alarms",
        "offer_cost * (tp + fp) AS retention_cost",
        "churn_cost * tp AS saved_revenue",
        "churn_cost * fn AS lost_revenue",
        "saved_revenue - retention_cost - lost_revenue AS model_net",
        "-churn_cost * (tp + fn) AS no_action_net",
        "churn_cost * (tp + fn) - offer_cost * (tp + fp + fn + tn) AS contact_all_net",
        "model_net - no_action_net AS gain_vs_no_action",
        "model_net - contact_all_net AS gain_vs_contact_all",
        "if(model_net > greatest(no_action_net, contact_all_net), 'model', 'other') AS best_strategy",
    )


def campaign_scenarios(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    costs: Costs = Costs(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute spend, saved revenue and lost revenue for the no-action, blanket and targeted scenarios."""
    scenarios_sql = """stack(3, 'no_action', 0L, 0L, 'blanket', tp + fp + fn + tn, tp + fn, 'targeted', tp + fp, tp)
                   AS (scenario, contacts, reached)"""
    return (
        costs.attach(confusion(scored_df, by, threshold, inclusive=True))
        .selectExpr("*", scenarios_sql)
        .selectExpr(
            *by,
            "scenario",
            "contacts",
            f"{_retained_customers_sql('reached')} AS retained",
            "offer_cost * contacts AS spend",
            "churn_cost * retained AS saved_revenue",
            "churn_cost * (tp + fn - retained) AS lost_revenue",
            "saved_revenue - spend - lost_revenue AS net",
        )
    )


def campaign_roi(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    costs: Costs = Costs(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute a targeted campaign's ROI and its gain over the no-action and blanket baselines."""
    return costs.attach(confusion(scored_df, by, threshold, inclusive=True)).selectExpr(
        *by,
        "tp + fp AS contacts",
        f"{_retained_customers_sql('tp')} AS retained",
        f"{_campaign_net_sql('tp + fp', 'tp')} AS targeted_net",
        f"targeted_net - {_campaign_net_sql('0', '0')} AS gain_vs_no_action",
        f"targeted_net - {_campaign_net_sql('tp + fp + fn + tn', 'tp + fn')} AS gain_vs_blanket",
        "try_divide(100D * gain_vs_no_action, churn_cost * (tp + fn)) AS gain_pct",
        f"{_CAMPAIGNS_PER_YEAR} * gain_vs_no_action AS annual_gain",
        "try_divide(100D * (churn_cost * retained - offer_cost * contacts), offer_cost * contacts) AS roi_pct",
    )


def campaign_sweep(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    costs: Costs = Costs(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute a targeted campaign's net value at each threshold, given the offer success rate, and flag the best."""
    sweep_df = costs.attach(threshold_counts(scored_df, by, thresholds)).selectExpr(
        *by,
        "threshold",
        "tp + fp AS contacts",
        f"{rate('precision')} AS precision",
        f"{rate('recall')} AS recall",
        f"{_retained_customers_sql('tp')} AS retained",
        f"{_campaign_net_sql('tp + fp', 'tp')} AS net",
    )
    return sweep_df.withColumn("is_best", is_best(by, "net"))


def thresholds_by_plan(
    scored_df: DataFrame,
    cost_plans_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """For each cost plan, select a threshold on the validation split and evaluate it on the test split."""
    counts_df = threshold_counts(
        scored_df.filter(F.col(SPLIT).isin("val", "test")), [*by, SPLIT], thresholds
    )

    def split_value_sql(split: str, expr: str) -> str:
        return f"max(if({SPLIT} = '{split}', {expr}, NULL))"

    return (
        cross_join_cost_plans(counts_df, cost_plans_df)
        .groupBy("plan_id", *by, "threshold")
        .agg(
            F.expr(
                f"{split_value_sql('val', _campaign_net_sql('tp + fp', 'tp'))} AS val_net"
            ),
            F.expr(f"{split_value_sql('test', 'tp + fp')} AS test_contacts"),
            F.expr(
                f"{split_value_sql('test', _retained_customers_sql('tp'))} AS test_retained"
            ),
            F.expr(
                f"{split_value_sql('test', _campaign_net_sql('tp + fp', 'tp'))} AS test_net"
            ),
        )
        .filter("val_net IS NOT NULL")
        .withColumn("is_best", is_best(["plan_id", *by], "val_net"))
        .filter("is_best")
        .drop("is_best")
    )


def segment_returns(segments_df: DataFrame) -> DataFrame:
    """Append the cost and savings of contacting each entire segment, given segment counts and cost columns."""
    return segments_df.selectExpr(
        "*",
        f"{_retained_customers_sql('expected_churners')} AS retained",
        "offer_cost * customers AS investment",
        "churn_cost * expected_churners AS cost_no_action",
        "investment + churn_cost * (expected_churners - retained) AS cost_with_action",
        "cost_no_action - cost_with_action AS savings",
        "coalesce(try_divide(100D * savings, investment), 0D) AS roi_pct",
        "savings > 0 AS recommended",
    )


def allocate_segment_budget(returns_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the profitable segments funded by each budget, with ``plan_order`` and ``budget_left``.

    Allocation is greedy: segments are funded in full, highest ROI first. One that exceeds the remaining budget is
    skipped and allocation continues, so this folds over each plan's few segments instead of capping a running sum.
    """
    candidate = F.struct(
        -F.col("roi_pct"), "priority", F.struct(*returns_df.columns).alias("row")
    )
    remaining_budget_sql = """
        aggregate(queue.investment, array(budget), (so_far, cost) -> array_append(
            so_far, element_at(so_far, -1) - if(cost <= element_at(so_far, -1), cost, 0)))"""
    return (
        returns_df.filter("recommended")
        .groupBy(*by, "budget")
        .agg(F.sort_array(F.collect_list(candidate))["row"].alias("queue"))
        .selectExpr(
            "queue", f"slice({remaining_budget_sql}, 1, size(queue)) AS available"
        )
        .selectExpr("arrays_zip(queue, available) AS turns")
        .selectExpr(
            "posexplode(filter(turns, turn -> coalesce(turn.queue.investment <= turn.available, true)))"
        )
        .selectExpr(
            "col.queue.*",
            "pos + 1 AS plan_order",
            "col.available - col.queue.investment AS budget_left",
        )
    )
