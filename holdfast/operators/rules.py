"""Rule-based scorecards, risk reasons and retention actions. They need no training and support streaming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.features import PAYS_AUTOMATICALLY
from holdfast.schema import KEY, MONTH_TO_MONTH, TWO_YEAR


class Rule(NamedTuple):
    """A SQL predicate on a single input column."""

    column: str
    test: str


def _equals(column: str, value: str) -> Rule:
    return Rule(column, f"{column} <=> '{value}'")


MONTHLY_CONTRACT = _equals("contract", MONTH_TO_MONTH)
TWO_YEAR_CONTRACT = _equals("contract", TWO_YEAR)
NO_SUPPORT = _equals("tech_support", "No")
NO_SECURITY = _equals("online_security", "No")
FIBRE = _equals("internet_service", "Fiber optic")
NO_INTERNET = _equals("internet_service", "No")
ELECTRONIC_CHECK = _equals("payment_method", "Electronic check")
AUTOMATIC_PAYMENT = Rule("payment_method", PAYS_AUTOMATICALLY)
PAPERLESS = _equals("paperless_billing", "Yes")
HIGH_CHARGE = Rule(
    "monthly_charges", "monthly_charges > 70 AND monthly_charges < double('inf')"
)


@dataclass(frozen=True)
class RuleCard:
    """An additive scorecard. Points are integer thousandths of a probability to avoid rounding at segment bounds.

    Rules on the same column must be mutually exclusive.
    """

    points: Mapping[Rule, int]
    per_month: int
    start: int = 300
    lowest: int = 20
    highest: int = 980

    @property
    def inputs(self) -> Sequence[str]:
        return list(dict.fromkeys(["tenure", *(rule.column for rule in self.points)]))

    def __call__(self, customers: DataFrame) -> DataFrame:
        """Add a ``score`` column, which is null when tenure is null."""
        terms = (
            f"if({rule.test}, {points}D, 0D)" for rule, points in self.points.items()
        )
        total = " + ".join([*terms, f"{self.start}D + {self.per_month}D * tenure"])
        # greatest and least skip nulls, so the last term is needed to propagate a null tenure to the score.
        score = f"greatest({self.lowest}D, least({self.highest}D, {total})) / 1000 + 0D * tenure"
        return customers.withColumn("score", F.expr(score))


# Point values for the two scorecards.
BASIC_CARD = RuleCard(
    {MONTHLY_CONTRACT: 250, TWO_YEAR_CONTRACT: -150, NO_SUPPORT: 100, NO_SECURITY: 80},
    per_month=-3,
)
FULL_CARD = RuleCard(
    {
        MONTHLY_CONTRACT: 250,
        TWO_YEAR_CONTRACT: -150,
        HIGH_CHARGE: 50,
        NO_SUPPORT: 100,
        NO_SECURITY: 80,
        FIBRE: 50,
        NO_INTERNET: -100,
        ELECTRONIC_CHECK: 50,
        AUTOMATIC_PAYMENT: -50,
        PAPERLESS: 30,
    },
    per_month=-4,
)

# Retention action -> eligibility predicate, in the order the actions are offered.
_ACTIONS = {
    "contract_upgrade": MONTHLY_CONTRACT.test,
    "add_tech_support": NO_SUPPORT.test,
    "add_online_security": NO_SECURITY.test,
    "early_engagement": "tenure < 12",
}


def with_reasons(customers: DataFrame) -> DataFrame:
    """Add the two main risk reasons shown to agents."""
    return customers.selectExpr(
        "*",
        f"""CASE WHEN {MONTHLY_CONTRACT.test} THEN 'Contract: Month-to-month'
                 WHEN {NO_SUPPORT.test} THEN 'No Tech Support' ELSE 'Low tenure' END AS reason_1""",
        f"if({NO_SECURITY.test}, 'No Online Security', 'High Monthly Charges') AS reason_2",
    )


def with_impacts(customers: DataFrame) -> DataFrame:
    """Add five factor impact columns. They are illustrative only and do not sum to any score."""
    return customers.selectExpr(
        "*",
        f"if({MONTHLY_CONTRACT.test}, 0.25D, -0.15D) AS contract_impact",
        "-bigint(tenure) / 100 AS tenure_impact",
        f"if({NO_SUPPORT.test}, 0.10D, -0.05D) AS support_impact",
        f"if({NO_SECURITY.test}, 0.08D, -0.03D) AS security_impact",
        f"if({FIBRE.test}, 0.05D, -0.02D) AS internet_impact",
    )


def recommended_actions(customers: DataFrame) -> DataFrame:
    """Return one row per customer and applicable retention action."""
    stack_args = ", ".join(
        f"{action_no}, '{name}', {predicate}"
        for action_no, (name, predicate) in enumerate(_ACTIONS.items(), start=1)
    )
    actions = customers.selectExpr(
        KEY,
        f"stack({len(_ACTIONS)}, {stack_args}) AS (action_no, action_name, applies)",
    )
    return actions.filter("applies").drop("applies")
