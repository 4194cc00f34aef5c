"""Render logged conversations for training, using only DataFrame functions.

Chat logs often store a snapshot of a conversation after every turn. Each turn gets a rolling prefix hash, and a
conversation is a snapshot if its full hash matches a proper prefix hash of another one. An anti-join removes these
snapshots, shuffling only hashes. The texts are shuffled once, at turn granularity, to join them to their positions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from panelsmith.llm.corpus import text_or_empty
from panelsmith.llm.joins import skew_aware_join, broadcast_if_small
from panelsmith.operators.ranking import running_total
from panelsmith.runtime import materialize

HASH_MODULUS = Decimal(2**96)

_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column | str) -> Column:
        """Escape template markers in a text by inserting a space, so they cannot be parsed as turn boundaries."""
        markers = filter(None, (self.opening.strip(), self.closing.strip()))
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return F.regexp_replace(text, pattern or "(?!)", "$0 ")


def render_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render the conversations (``conv_id``, ``turn``, ``role``, ``text``) that are not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, regardless of the turn numbers. Among duplicates,
    the smallest id is kept. Returns one row per turn: ``conv_id``, its ``position`` from 1 to ``n_turns``, ``role``
    and the rendered ``text``. Concatenating the texts by position gives the transcript, in which a turn spans
    ``start`` to ``end``, in code points. For trained roles, the training span is ``trained_from`` to ``end``; for
    other roles, ``trained_from`` is null.

    Long conversations are processed in parts of ``turns_per_part`` turns, so that no task holds one in full. The
    result does not depend on the part size, and long texts are not truncated.

    A null text is treated as empty and a null role as ``unknown``. Duplicate rows count once. Null turn numbers sort
    last, and ties on the turn number are broken by a content hash. Rows with a null ``conv_id`` are dropped. Other
    columns are ignored, and empty input gives empty output.
    """
    turns_df = _render_turns(conversations_df, template)
    row_counts_df = turns_df.groupBy("conv_id").agg(F.count("*").alias("n_rows"))
    oversized_df = materialize(row_counts_df.where(F.col("n_rows") > turns_per_part))
    digests_df = turns_df.select(
        "conv_id",
        "turn",
        "digest",
        (F.length("head") + F.length("body")).alias("length"),
    )
    single_part_columns = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1)}
    parts_df = skew_aware_join(
        digests_df, oversized_df, ["conv_id"], "n_rows", "left_anti"
    ).withColumns(single_part_columns)
    if oversized_df.count():
        oversized_digests_df = skew_aware_join(
            digests_df, oversized_df, ["conv_id"], "n_rows", "left_semi"
        )
        parts_df = parts_df.unionByName(
            _assign_parts_by_rank(oversized_digests_df, turns_per_part)
        )
    prefixes_df = _prefix_hashes(parts_df, turns_per_part)
    deduplicated_df = skew_aware_join(
        prefixes_df, _maximal_conversations(prefixes_df), ["conv_id"], "n_turns"
    )
    return _join_turn_content(deduplicated_df, turns_df).select(
        "conv_id",
        "position",
        "n_turns",
        "role",
        F.concat("head", "body").alias("text"),
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        F.when(
            F.col("role").isin(*template.trained_roles), F.col("end") - F.length("body")
        ).alias("trained_from"),
    )


def _render_turns(conversations_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn as a ``head`` and a ``body``, and add a ``digest`` of its role and text."""
    role = F.coalesce("role", F.lit("unknown"))
    text = text_or_empty()
    return conversations_df.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
        .substr(1, 16)
        .alias("digest"),
        role.alias("role"),
        F.concat(
            F.lit(template.opening), template.defused(role), F.lit(template.separator)
        ).alias("head"),
        F.concat(template.defused(text), F.lit(template.closing)).alias("body"),
    )


def _assign_parts_by_rank(digests_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the distinct turns with their ``part`` and the ``n_parts`` of their conversation."""
    ranked_df = running_total(
        digests_df.distinct(), ["conv_id"], _turn_order(), F.lit(1)
    )
    part_exprs = (
        f"preceding DIV {turns_per_part} AS part",
        f"(total - 1) DIV {turns_per_part} + 1 AS n_parts",
    )
    return materialize(ranked_df.selectExpr(*digests_df.columns, *part_exprs))


def _join_turn_content(digests_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Join the rendered content to each turn. Duplicate turns are reduced to one row per task before the shuffle."""
    join_key = F.struct("conv_id", "turn", "digest").alias("key")
    content_df = turns_df.select(join_key, "role", "head", "body").dropDuplicates(
        ["key"]
    )
    return content_df.join(digests_df.select("*", join_key).hint("shuffle_hash"), "key")


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("digest")]


def _turn_window() -> WindowSpec:
    return Window.partitionBy(*_PART_KEYS).orderBy(*_turn_order())


def _running_sum(value: Column) -> Column:
    return F.sum(value).over(_turn_window().rowsBetween(Window.unboundedPreceding, 0))


def _deduplicate_turns(turns_df: DataFrame) -> DataFrame:
    turn_key = F.struct("turn", "digest")
    return (
        turns_df.withColumn(
            "repeat", turn_key.eqNullSafe(F.lag(turn_key).over(_turn_window()))
        )
        .where("NOT repeat")
        .drop("repeat")
    )


def _hash_term() -> Column:
    """Return a 96-bit hash of a turn's position and content. A prefix hash is the sum of these terms."""
    hex_digest = F.sha2(
        F.concat(F.col("position").cast("string").cast("binary"), "digest"), 256
    )
    high, low = (
        F.conv(hex_digest.substr(start, 12), 16, 10).cast("decimal(15, 0)")
        for start in (1, 13)
    )
    return high * 2**48 + low


def _prefix_hashes(digests_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's prefix ``hash`` and ``end`` offset, and flag the last turn of a conversation as ``is_whole``."""
    position = F.col("part") * turns_per_part + F.row_number().over(_turn_window())
    is_last_in_part = F.lead("digest").over(_turn_window()).isNull()
    turns_df = _deduplicate_turns(digests_df).withColumns(
        {"position": position, "ends_part": is_last_in_part}
    )
    running_sums = {
        "hash": _running_sum(_hash_term()) % HASH_MODULUS,
        "end": _running_sum(F.col("length")),
    }
    part_sums_df = materialize(turns_df.withColumns(running_sums))
    preceding_parts_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offsets_df = part_sums_df.where("ends_part AND n_parts > 1").select(
        *_PART_KEYS,
        *(
            F.sum(name).over(preceding_parts_window).alias(f"earlier_{name}")
            for name in running_sums
        ),
    )
    total_hash, end = (
        F.zeroifnull(f"earlier_{name}") + F.col(name) for name in running_sums
    )
    return part_sums_df.join(
        broadcast_if_small(materialize(part_offsets_df)), _PART_KEYS, "left"
    ).withColumns(
        {
            "hash": total_hash % HASH_MODULUS,
            "end": end,
            "is_whole": F.expr("ends_part AND part = n_parts - 1"),
        }
    )


def _maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` of the distinct conversations that are not a prefix of a longer one."""
    # Deduplicate both sides by hash first, so that a common first turn or conversation does not skew the join.
    grouped_by_hash = prefixes_df.where("is_whole").groupBy(
        "hash", F.col("position").alias("n_turns")
    )
    canonical_df = materialize(grouped_by_hash.agg(F.min("conv_id").alias("conv_id")))
    proper_prefixes_df = prefixes_df.where("NOT is_whole").select("hash").distinct()
    return materialize(
        canonical_df.join(proper_prefixes_df, "hash", "left_anti").drop("hash")
    )
