"""Mixing sources to target weights by Efraimidis-Spirakis sampling, in built-in SQL.

Each source gets a target in words. It is first taken whole as often as fits. For the rest, every document draws
an exponential key divided by its quality weight; taking documents in the order of those keys is weighted sampling
without replacement. The running sum of sizes in that order, computed in even slices so that a hot source is
shared by many tasks, gives the key at which the target is reached. A source's plan is thus two numbers, and
applying it needs no shuffle of the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from carbonpanel.llm.corpus import WORD_PATTERN, null_safe_hash, text_or_empty
from carbonpanel.llm.staging import StagedTable, join_lookup, stage
from carbonpanel.operators.ordering import PrefixScan, add_row_numbers

MIN_QUALITY = 1e-6

_PLAN_ROW_BYTES = 80


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``budget_share`` times the words of the corpus, and takes no source over ``max_epochs`` times."""

    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def letter_share(text: Column) -> Column:
    """A plain quality weight: the squared share of a text that is letters or white space."""
    return F.pow(
        try_divide(length(regexp_replace(text, r"[^\p{L}\s]+", "")), length(text)), 2
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, take the weights of ``cycle`` in turn."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = add_row_numbers(sources, [asc_nulls_last("source")], "rank")
    return ranked.select(
        "source",
        lit(list(cycle))[((col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """A row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` and the ``copies`` that the mix takes.

    ``weights`` has ``source`` and ``weight``; a source without a positive weight is left out. What a source cannot
    supply is shared among the others by weight. Documents are taken whole, so a source misses its target by at
    most half a document. ``quality`` defaults to :func:`letter_share`; where it is null, NaN or not positive, the
    document comes last. A null text has the size 0 and is sampled like any other. Rows with the same id and text
    tie, and are taken or left together. The same seed gives the same mix.
    """
    drawn = _stage_sampling_keys(docs, quality, settings)
    planned = _with_copies(drawn, _plan_sources(drawn, weights, settings))
    return planned.select("doc_id", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as :func:`plan_mix` says."""
    plan = _plan_sources(
        _stage_sampling_keys(docs, quality, settings), weights, settings
    )
    rows = _with_copies(
        docs.select(
            struct("*").alias("row"), *_sampling_key_columns(quality, settings)
        ),
        plan,
    )
    return rows.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _source_key() -> Column:
    return null_safe_hash(col("source").cast("string")).alias("source_key")


def _sampling_key_columns(
    quality: Column | None, settings: MixSettings
) -> list[Column]:
    """A document's source and its key, which comes from a hash and so is the same when a task runs again."""
    weight = nanvl(
        (letter_share(text_or_empty()) if quality is None else quality).cast("double"),
        lit(0.0),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2.0**52
    return [
        _source_key(),
        (-log(uniform) / greatest(weight, lit(MIN_QUALITY))).alias("key"),
    ]


def _stage_sampling_keys(
    docs: DataFrame, quality: Column | None, settings: MixSettings
) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    return stage(
        docs.select(
            col("doc_id").cast("long"), size, *_sampling_key_columns(quality, settings)
        ),
        "mix_keys",
    ).table


def _plan_sources(
    drawn: DataFrame, weights: DataFrame, settings: MixSettings
) -> StagedTable:
    """Per source: its size, its target, the number of whole ``epochs`` and the ``last_key`` taken once more."""
    sizes = drawn.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    wanted = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = stage(
        sizes.join(wanted, "source_key", "left").fillna(0),
        "mix_sources",
        words=F.sum("source_size"),
    )

    most = col("source_size") * float(settings.max_epochs)
    words, weight = _solve_water_filling(
        sources.table, most, settings.budget_share * (sources.metrics["words"] or 0)
    )
    target = least(most, col("weight") * words / weight)
    epochs = zeroifnull(floor(try_divide(target, col("source_size"))))
    targets = sources.table.select(
        "source_key", "source_size", target.alias("target"), epochs.alias("epochs")
    )

    lots = drawn.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
    summed = PrefixScan(["source_key"], ["key"], sums=["size"]).by_slices(lots)
    taken = join_lookup(summed, targets, ["source_key"], _PLAN_ROW_BYTES * sources.rows)
    taken = taken.where("size_before + size / 2 < target - epochs * source_size")
    last_keys = taken.groupBy("source_key").agg(F.max("key").alias("last_key"))
    return stage(targets.join(last_keys, "source_key", "left"), "mix_plan")


def _solve_water_filling(
    sources: DataFrame, most: Column, budget: float
) -> tuple[float, float]:
    """The words and the total weight of the sources that stay below their ``most``, once the others are full."""
    words, weight, n_full = 0.0, 1.0, -1
    while True:
        is_full = (col("weight") > 0) & (most <= col("weight") * words / weight)
        totals = [
            count_if(is_full),
            F.sum(when(is_full, most)),
            F.sum(when(~is_full, col("weight"))),
        ]
        now_full, supplied, open_weight = sources.agg(*totals).first()
        if now_full <= n_full or not open_weight:
            return words, weight
        words = budget - (supplied or 0.0)
        weight = open_weight
        n_full = now_full


def _with_copies(rows: DataFrame, plan: StagedTable) -> DataFrame:
    once_more = when(col("key") <= col("last_key"), 1).otherwise(0)
    planned = join_lookup(rows, plan.table, ["source_key"], _PLAN_ROW_BYTES * plan.rows)
    return planned.withColumn("copies", col("epochs") + once_more)
