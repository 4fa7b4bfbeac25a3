"""Mix data sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source enqueues its documents in shuffled order, once per epoch. An entry's virtual finish time is the source's
cumulative word count, including that entry, divided by the source's target. Selecting entries by finish time until the
budget is exhausted keeps each source at its share throughout the stream as well as overall. Running totals are
computed over range partitions of a global sort, so no source has to be processed by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import constant
from holdfast.llm.documents import keyed_rows, row_key, sanitize_text
from holdfast.operators.joins import join_group_values
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import truncate_lineage, materialize_durable, temporary_results

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping of source name to weight, where null and unlisted sources get weight 0, or a
    sequence cycled over the sources in code point order, nulls last. The budget is ``budget_share`` times the total
    word count. Each document is sampled at most ``max_epochs`` times, and any shortfall from one source is
    redistributed to the others by weight.
    """

    weights: Mapping[str, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget that are not negative, and at least one epoch"
            )

    def weight(self, source: Column, source_no: Column) -> Column:
        if isinstance(self.weights, Mapping):
            return F.coalesce(
                F.try_element_at(
                    constant(dict(self.weights), "map<string, double>"), source
                ),
                F.lit(0.0),
            )
        return constant(list(self.weights), "array<double>")[
            ((source_no - 1) % len(self.weights)).cast("int")
        ]


def _source_targets(
    doc_sizes_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's ``source_size``, ``target`` and cumulative ``source_end`` offset, and the word budget."""
    sources_df = with_running_totals(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        [F.asc_nulls_last("source")],
        source_no=F.lit(1),
        source_end=F.col("source_size"),
    )
    sources_df = truncate_lineage(
        sources_df.withColumn(
            "weight", config.weight(F.col("source"), F.col("source_no"))
        )
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_epochs

    # Water-filling: increase the words per unit of weight until no additional source is exhausted.
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = weight * words_per_weight > capacity
        n_exhausted, total_words, exhausted_words, active_weight = sources_df.select(
            F.count_if(is_exhausted),
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(is_exhausted, capacity))),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        budget = round(config.budget_share * total_words)
        if n_exhausted == prev_n_exhausted or not active_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - exhausted_words) / active_weight
        )
        prev_n_exhausted = n_exhausted
    target = F.least(capacity.cast("double"), weight * words_per_weight)
    return (
        sources_df.select(
            "source", "source_size", "source_end", target.alias("target")
        ),
        budget,
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Plan how often each document is sampled and where it appears in the mix. Requires a ``source`` column.

    Returns ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, and
    ``starts``, the word offset of each occurrence in the mix. Documents are never split, so a source falls short of
    its target by less than one document. Null or empty texts have size 0 and are never sampled. A null source is its
    own group, and duplicate rows count as separate documents. The plan is deterministic for a given seed.
    """
    with temporary_results(docs.sparkSession):
        size = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("bigint").alias("size")
        row_no = F.monotonically_increasing_id().alias("row_no")
        doc_sizes_df = truncate_lineage(
            docs.select(row_key("source"), row_no, "doc_id", "source", size)
        )
        sources_df, budget = _source_targets(doc_sizes_df, config)

        shuffled_order = [
            F.asc_nulls_last("source"),
            F.xxhash64(F.lit(config.seed), "key"),
            "key",
            "row_no",
        ]
        queue_df = with_running_totals(doc_sizes_df, shuffled_order, end=F.col("size"))
        cumulative_words = F.col("epoch") * F.col("source_size") - (
            F.col("source_end") - F.col("end")
        )
        candidates_df = (
            join_group_values(queue_df, sources_df, ["source"], sources_df.count())
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(1), F.lit(config.max_epochs)))
            )
            .withColumn(
                "finish",
                F.when(F.col("size") > 0, F.try_divide(cumulative_words, "target")),
            )
        )
        finish_order = [F.asc_nulls_last("finish"), "end", "row_no", "epoch"]
        schedule_df = with_running_totals(
            candidates_df, finish_order, spent=F.col("size")
        )

        start = F.when(
            F.col("finish").isNotNull() & (F.col("spent") <= budget),
            F.col("spent") - F.col("size"),
        )
        plan_df = schedule_df.groupBy(
            "row_no", "key", "doc_id", "source", "size", "source_size", "target"
        ).agg(F.sort_array(F.collect_list(start)).alias("starts"))
        return materialize_durable(plan_df.drop("row_no"), "mix-plan")


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), position: str | None = None
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as :func:`plan_mix` samples it.

    If ``position`` is set, that column holds each row's word offset in the mix. Sort by it to get the training order.
    """
    samples_df = plan_mix(docs, config).select(
        "key", F.explode("starts").alias("start")
    )
    mixed_df = samples_df.join(
        keyed_rows(docs, "source").dropDuplicates(["key"]), "key"
    )
    if position:
        mixed_df = mixed_df.withColumn(
            "row", F.col("row").withField(position, F.col("start"))
        )
    return mixed_df.select("row.*")
