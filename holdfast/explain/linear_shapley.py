"""Shapley values for linear models: each term contributes ``weight * (value - mean)``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant, sql_double
from holdfast.runtime import collect_bounded

INTERCEPT = "intercept"
_MAX_TERMS = 2_000


class Term(NamedTuple):
    """The coefficient of a numeric feature, or of one ``category`` of a categorical feature."""

    feature: str
    category: str | None
    weight: float


def read_terms(stored_weights: DataFrame) -> list[Term]:
    rows = collect_bounded(
        stored_weights.select("term_id", *Term._fields), _MAX_TERMS, "model terms"
    )
    return [Term(*row[1:]) for row in sorted(rows)]


def with_linear_attributions(
    df: DataFrame, terms: Sequence[Term], features: Sequence[str]
) -> DataFrame:
    """Append ``base_value`` and the ``phi`` array, in log-odds. Null numeric values are mean-imputed."""
    intercept = sum(term.weight for term in terms if term.feature == INTERCEPT)
    terms, dtypes = [term for term in terms if term.feature != INTERCEPT], dict(
        df.dtypes
    )
    if unknown := sorted({term.feature for term in terms} - set(features)):
        raise ValueError(f"The model has terms for unknown inputs: {unknown}")
    values = [
        (
            f"if({term.feature} = _categories[{index}], 1, 0)"
            if dtypes[term.feature] == "string"
            else term.feature
        )
        for index, term in enumerate(terms)
    ]
    inputs = df.withColumn(
        "_categories", constant([term.category for term in terms], "array<string>")
    )
    means = [
        mean or 0.0
        for mean in inputs.selectExpr(
            "count(*)", *(f"avg({value})" for value in values)
        ).first()[1:]
    ]

    contributions = {feature: ["0D"] for feature in features}
    for term, value, mean in zip(terms, values, means):
        contributions[term.feature].append(
            f"{sql_double(term.weight)} * coalesce({value} - {sql_double(mean)}, 0D)"
        )
    base_value = intercept + sum(term.weight * mean for term, mean in zip(terms, means))
    phi = F.expr(
        f"array({', '.join(' + '.join(exprs) for exprs in contributions.values())})"
    )
    return inputs.withColumns(
        {"base_value": F.lit(float(base_value)), "phi": phi}
    ).drop("_categories")
