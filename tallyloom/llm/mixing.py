"""Mixing to target weights by iterative proportional fitting (Deming and Stephan, 1940), in built-in functions only.

Tokens are summed per cell, a combination of values such as source, language and topic. The cells' weights are
raked, one dimension after the other, until the expected tokens of every value meet its target. A weight above 1
counts as 1 while raking, so other cells make up for a cell that runs out and the weights are true probabilities.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.llm.columns import group_key, named, pack_row, unpack_row
from tallyloom.llm.groups import join_groups, join_salted
from tallyloom.sources.workspace import RollingScratchTable, temporary

log = logging.getLogger(__name__)

MAX_CELLS_PER_TASK = 100_000
_ITERATIONS_PER_JOB = 4
_MAX_WEIGHT = 1e12
_MIN_IMPROVEMENT = 0.01


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares in proportion to each value's tokens to this power: 1 keeps the mix, 0 evens it out."""

    exponent: float


# Explicit weights need not add up to 1. They are keyed by the value as text, or by None for null.
Target = TemperedTarget | Mapping[str | None, float]
_MarginSum = Callable[[DataFrame, int, Column], DataFrame]


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tokens: str = "n_tokens",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``probability`` and ``sampled``, so that the sample's tokens meet the target of each column in ``targets``.

    The sample is expected to hold ``keep_share`` of all tokens, or less if a value has too few for an explicit weight.
    A value with too few for a tempered target is taken whole, with a warning, and the others share its shortfall.
    Values left out of explicit weights get nothing, and weights of absent values go to the others. Null is a value
    like any other. A null or negative token count is 0, and a cell without tokens has probability 0. The draw is a
    hash of id and seed, so it survives retries, and rows with the same id, null included, share their draw. An
    empty table gives an empty result.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "need at least one target, and a keep_share above 0 and at most 1"
        )
    draw = (
        shiftrightunsigned(
            xxhash64(lit(f"mix {seed}"), named(doc_id).cast("string")), 11
        )
        / 2.0**53
    )
    rows = pack_row(
        docs, cell=group_key(targets), tokens=greatest(named(tokens), lit(0)), draw=draw
    )
    cells = rows.groupBy("cell").agg(
        F.sum("tokens").cast("double").alias("tokens"), count("*").alias("size")
    )
    with temporary(cells) as stored:
        raked = rake(stored, list(targets.values()), keep_share)
    drawn = join_groups(rows.drop("tokens"), raked, "cell", col("draw"))
    return unpack_row(
        drawn.withColumn("sampled", col("draw") < col("probability")),
        "probability",
        "sampled",
    )


def rake(
    cells: DataFrame,
    targets: Sequence[Target],
    keep_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> DataFrame:
    """The ``probability`` of each stored cell ``(cell, tokens, size)``, where ``cell`` has one value per target.

    Raking ends when every margin is within the relative ``tolerance``. If the targets contradict each other, it
    ends with a warning once it stops getting closer, and the last target is met as well as whole values allow.
    """
    margin_sum = (
        _sum_margins_in_one_task
        if cells.count() <= MAX_CELLS_PER_TASK
        else _JoinMarginSum()
    )
    rounds = RollingScratchTable()
    probability = least("weight", lit(1.0))
    cells = _with_target_margins(cells, targets, keep_share, margin_sum)
    error = math.inf
    for _ in range(math.ceil(max_sweeps / _ITERATIONS_PER_JOB)):
        for _ in range(_ITERATIONS_PER_JOB):
            cells = cells.withColumn("error", lit(0.0))
            for axis in range(len(targets)):
                ratio = coalesce(try_divide(f"goal_{axis}", "margin"), lit(1.0))
                weight = least(col("weight") * ratio, lit(_MAX_WEIGHT))
                cells = margin_sum(cells, axis, col("tokens") * probability)
                cells = cells.withColumns(
                    {"weight": weight, "error": greatest("error", F.abs(ratio - 1))}
                )
        cells = rounds.replace_with(cells)
        before = error
        error = cells.agg(F.max("error")).first()[0] or 0.0
        if error <= tolerance or abs(before - error) < _MIN_IMPROVEMENT * error:
            break
    if error > tolerance:
        log.warning(
            "The targets cannot all be met: a margin is still off by %.2g%%",
            100 * error,
        )
    return cells.select("cell", "size", F.round(probability, 12).alias("probability"))


def _with_target_margins(
    cells: DataFrame,
    targets: Sequence[Target],
    keep_share: float,
    margin_sum: _MarginSum,
) -> DataFrame:
    """Add a starting ``weight``, and for each axis the tokens that the cell's value should get as ``goal_AXIS``."""
    stated = {
        axis: _explicit_target_weight(axis, target)
        for axis, target in enumerate(targets)
        if not isinstance(target, TemperedTarget)
    }
    wanted = least(lit(1.0), col("tokens"), *stated.values()) > 0
    cells = cells.withColumns(
        {"offered": col("tokens"), "tokens": when(wanted, col("tokens")).otherwise(0.0)}
    )
    figures = []
    for axis, target in enumerate(targets):
        wish = stated[axis] if axis in stated else F.pow("margin", target.exponent)
        cells = margin_sum(cells, axis, col("tokens"))
        cells = cells.withColumns({f"wish_{axis}": wish, f"have_{axis}": col("margin")})
        wish_per_token = when(
            col("tokens") > 0, col(f"wish_{axis}") / col(f"have_{axis}")
        )
        figures.append(
            struct(F.sum(wish_per_token * col("tokens")), F.max(wish_per_token))
        )

    offered, usable, *axes = cells.agg(
        F.sum("offered"), F.sum("tokens"), *figures
    ).first()
    limits = [
        wishes / steepest
        for axis, (wishes, steepest) in enumerate(axes)
        if usable and axis in stated
    ]
    budget = min(keep_share * offered, usable, *limits) if usable else 0.0
    goals, whole = [], lit(False)
    for axis, (wishes, steepest) in enumerate(axes):
        wish = col(f"wish_{axis}")
        have = col(f"have_{axis}")
        scale = budget / (wishes or 1.0)
        if usable and axis not in stated and scale * steepest > 1:
            log.warning(
                "Target %d has values with too few tokens: they are taken whole, and others get more",
                axis + 1,
            )
            scale = _solve_water_filling_scale(cells, wish, have, budget, scale)
            whole |= wish * scale >= have
        goals.append(least(wish * scale, have).alias(f"goal_{axis}"))
    # Cells of a whole value start so high that raking the other axes leaves their probability at 1.
    start = when(whole, _MAX_WEIGHT).otherwise(budget / (usable or 1.0))
    weight = when(col("tokens") > 0, start).otherwise(0.0)
    return cells.select("cell", "size", "tokens", weight.alias("weight"), *goals)


def _solve_water_filling_scale(
    cells: DataFrame, wish: Column, have: Column, budget: float, scale: float
) -> float:
    """Raise ``scale`` until the values meet the budget, each giving ``scale * wish`` or else all that it has."""
    tokens, before = col("tokens"), None
    while True:
        scarce = wish * scale >= have
        sums = F.sum(when(scarce, tokens).otherwise(0.0)), F.sum(
            when(~scarce, wish * tokens / have)
        )
        n_scarce, taken, open_wishes = (
            cells.filter(tokens > 0).agg(count_if(scarce), *sums).first()
        )
        if n_scarce == before or not open_wishes:
            return scale
        scale = max(scale, (budget - taken) / open_wishes)
        before = n_scarce


def _explicit_target_weight(axis: int, weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("target weights must be finite and not negative")
    value = col("cell")[axis]
    return coalesce(
        *[
            when(value.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        ],
        lit(0.0),
    )


def _sum_margins_in_one_task(cells: DataFrame, axis: int, amount: Column) -> DataFrame:
    """Set ``margin`` to the sum of ``amount`` over the cells with the same value. Few cells need no shuffle."""
    return cells.coalesce(1).withColumn(
        "margin", F.sum(amount).over(Window.partitionBy(col("cell")[axis]))
    )


class _JoinMarginSum:
    """The same as :func:`_sum_in_one_task` for any number of cells."""

    def __init__(self) -> None:
        self._cells = RollingScratchTable()

    def __call__(self, cells: DataFrame, axis: int, amount: Column) -> DataFrame:
        stored = self._cells.replace_with(
            cells.drop("margin").withColumn("value", F.slice("cell", axis + 1, 1))
        )
        margins = stored.groupBy("value").agg(
            F.sum(amount).alias("margin"), count("*").alias("size")
        )
        return unpack_row(
            join_salted(
                pack_row(stored, value=col("value")), margins, "value", col("row.cell")
            ),
            "margin",
        )
