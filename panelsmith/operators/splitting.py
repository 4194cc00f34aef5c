"""Stratified train and held-out sets and cross-validation folds, exact and repeatable."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.operators.ranking import shuffle_within_groups
from panelsmith.runtime import MAX_TARGETS, collect_bounded, create_local_df

IS_TRAIN = "split_name = 'train'"
IS_HELD_OUT = "split_name = 'held_out'"

FOLD_PLAN_TYPE = (
    "struct<size: bigint, start: bigint, width: bigint, in_columns: bigint, turn: bigint, "
    "shifts: array<bigint>, salt: bigint>"
)


class LabelCounts(NamedTuple):
    """A target's number of rows with label 0 and with label 1."""

    negatives: int = 0
    positives: int = 0


def count_labels(labelled: DataFrame) -> dict[str, LabelCounts]:
    """The label counts of every ``target_name`` that has rows, in ascending order of name."""
    counts = labelled.groupBy("target_name").agg(
        F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
    )
    return {
        row[0]: LabelCounts(*row[1:])
        for row in sorted(collect_bounded(counts, MAX_TARGETS, "targets"))
    }


def split_stratified(
    samples: DataFrame,
    stratum: str,
    seed: int,
    by: Sequence[str] = (),
    train_singletons: bool = True,
) -> DataFrame:
    """Hold out the share in the ``split_size`` column, keeping the strata's proportions.

    Each value of ``split_size`` and ``by`` is split on its own. With ``train_singletons``, a stratum of one
    sample goes to train. Of the other n samples, ceil(share * n) are held out, and the training places are divided
    by largest remainder, ties to the smaller stratum. Rows with a null stratum are in neither set.

    Adds ``split_name`` and the quotas ``stratum_train`` and ``stratum_held_out``. ``samples`` is read more
    than once.
    """
    group = [*by, "split_size"]
    sizes = samples.groupBy(*group, stratum).count().dropna()
    quotas = _compute_training_quotas(
        sizes.where("count > 1") if train_singletons else sizes, group, stratum
    )
    shuffled = shuffle_within_groups(
        samples, [*group, stratum], "sample_name", seed, "split"
    )
    return (
        shuffled.join(quotas, [*group, stratum], "left")
        .fillna({"stratum_train": 1})
        .selectExpr(
            *samples.columns,
            "IF(position < stratum_train, 'train', 'held_out') AS split_name",
            "stratum_train",
            "group_size - stratum_train AS stratum_held_out",
        )
    )


def _compute_training_quotas(
    sizes: DataFrame, group: Sequence[str], stratum: str
) -> DataFrame:
    """Largest remainders over a row per stratum, in decimals so that no product is inexact or overflows."""
    strata = Window.partitionBy(*group)
    shares = (
        sizes.withColumn("n", F.sum("count").over(strata))
        .withColumn(
            "places",
            F.expr(
                "CAST(n - ceil(CAST(split_size AS decimal(12, 10)) * n) AS decimal(18, 0))"
            ),
        )
        .selectExpr(
            "*", "(places * count) DIV n AS whole", "(places * count) % n AS remainder"
        )
    )
    left_over = F.col("places") - F.sum("whole").over(strata)
    gets_one_more = (
        F.row_number().over(strata.orderBy(F.desc("remainder"), stratum)) <= left_over
    )
    return shares.select(
        *group,
        stratum,
        (F.col("whole") + gets_one_more.cast("bigint")).alias("stratum_train"),
    )


def plan_fold_assignment(
    counts: LabelCounts, hands: int, seed: int | None, purpose: str, repeat: int
) -> list[dict]:
    """The random choices of one repeat for label 0 and label 1, as values of :data:`DEAL_TYPE`."""
    plans = []
    for label, size in enumerate(counts):
        draw, width = random.Random(f"{purpose}:{seed}:{repeat}:{label}"), max(
            1, size // hands
        )
        plans.append(
            {
                "size": size,
                "start": label * counts.negatives,
                "width": width,
                "in_columns": size - size % hands,
                "turn": draw.getrandbits(62) % max(1, size),
                "shifts": [draw.getrandbits(62) % width for _ in range(hands)],
                "salt": draw.getrandbits(62),
            }
        )
    return plans


def deal(position: Column, plan: Column, hands: int) -> Column:
    """The hand of the row at ``position`` among its label's shuffled rows, under that label's ``plan``.

    Hands get as many rows as they would by dealing in turn, label 1 going on where label 0 ended. So they
    differ by at most one row, both per label and in total.

    The rows are laid out in ``hands`` lines, each line is shifted at random, and each column of the
    layout is dealt from a random first hand. Rows in different columns land independently. That takes
    one sort for any number of repeats, instead of one sort per repeat.
    """
    place = (position + plan["turn"]) % plan["size"]
    width = plan["width"]
    line = F.call_function("div", place, width)
    column = (place + plan["shifts"][line]) % width
    hand = F.when(
        place < plan["in_columns"], line + F.hash(plan["salt"] + column)
    ).otherwise(place)
    return F.pmod(hand + plan["start"], F.lit(hands)).cast("int")


def assign_fold_array(positions: np.ndarray, plan: Mapping, hands: int) -> np.ndarray:
    """The hands of :func:`deal` for many positions at once, for tasks that deal each row hundreds of times."""
    place = (positions + plan["turn"]) % plan["size"]
    width = plan["width"]
    line = place // width
    column = (place + np.take(plan["shifts"], line, mode="clip")) % width
    hand = np.where(
        place < plan["in_columns"], line + _murmur3(plan["salt"] + column), place
    )
    return (hand + plan["start"]) % hands


def _murmur3(numbers: np.ndarray) -> np.ndarray:
    """The 32-bit MurmurHash3 of 64-bit integers with seed 42, which is what the SQL function ``hash`` gives."""
    state = np.full(len(numbers), 42, np.uint32)
    for half in (numbers, numbers >> 32):
        block = half.astype(np.uint32) * 0xCC9E2D51
        state ^= (block << 15 | block >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int32)


def shuffle_within_labels(labelled: DataFrame, seed: int) -> DataFrame:
    """Add each row's random ``position`` among the rows of its target and label."""
    return shuffle_within_groups(
        labelled, ["target_name", "label"], "sample_name", seed, "folds"
    ).drop("group_size")


def assign_folds(
    labelled: DataFrame, repeats: Mapping[str, int], folds: int, seed: int, purpose: str
) -> DataFrame:
    """One row per labelled row and repeat of its target, adding ``repeat_no`` and ``fold_no``."""
    plans = create_local_df(
        labelled.sparkSession,
        [
            (
                name,
                [
                    plan_fold_assignment(counts, folds, seed, purpose, repeat)
                    for repeat in range(repeats[name])
                ],
            )
            for name, counts in count_labels(labelled).items()
        ],
        f"target_name string, plans array<array<{FOLD_PLAN_TYPE}>>",
    )
    return (
        shuffle_within_labels(labelled, seed)
        .join(F.broadcast(plans), "target_name")
        .selectExpr("*", "posexplode(plans) AS (repeat_no, plan)")
        .select(
            *labelled.columns,
            "repeat_no",
            deal(F.col("position"), F.expr("plan[label]"), folds).alias("fold_no"),
        )
    )
