"""Near-duplicate clustering using locality-sensitive hashing (LSH) over banded SetSketch registers.

1. Sketch every text, and deduplicate texts with identical shingle sets.
2. Group texts that share a band value into a neighbourhood, keyed by the smallest id with that value (the pivot).
   Each neighbourhood forms one tile: a group of texts compared within a single task.
3. Prefilter each tile using parity bitmaps, and fetch the full text only for the remaining candidates. A task
   filters their pairs by likelihood and verifies them against the full shingle sets. It skips pairs that are already
   connected and returns a spanning forest, so there are fewer edges than texts.
4. Split each oversized neighbourhood into many overlapping tiles, which connects most of it. Any missed edge has an
   endpoint outside the largest component (a ``straggler``), and is recovered by prefix filtering on that text's
   rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.batches import matrix_to_column
from panelsmith.llm.components import connected_components
from panelsmith.llm.corpus import text_hash, select_texts
from panelsmith.llm.joins import skew_aware_join, broadcast_if_small
from panelsmith.llm.parity import may_be_similar, parity_bitmap
from panelsmith.llm.setsketch import JointEstimate, SetSketch, band_values
from panelsmith.llm.words import (
    RaggedArray,
    ngram_hashes,
    split_words,
    rebatch_by_text_size,
)
from panelsmith.runtime import materialize

# A text occupies one slot in a tile, plus one more for every SHINGLES_PER_SLOT shingles.
SHINGLES_PER_SLOT = 2048

_SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_hash binary, bands array<long>, bitmap binary"
_SHINGLE_SET_SCHEMA = "doc_id long, label long, straggler boolean, n_shingles long, shingles array<long>, bitmap binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    A pair at exactly 75 percent similarity shares none of 32 bands with probability 5e-6, and is rejected by the
    likelihood filter with probability ``miss_chance``. Both false negative rates are far lower for more similar pairs.
    ``tile_places`` is the tile capacity in slots; it controls the work per task and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    miss_chance: float = 1e-6
    tile_places: int = 512


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents whose word shingle sets meet the Jaccard similarity threshold.

    Text is split on ASCII whitespace and A-Z is lowercased; a text shorter than a shingle forms a single shingle.
    Shingles are compared by 64-bit hash. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the connected component), ``kept`` (whether that is the row's own id) and ``text_hash``.

    A text that is null or has no words matches nothing. Neither does a row with a null id: it is kept, with a null
    component. Rows that share an id are treated as one document with several texts. Very long texts are compared in
    full and occupy more slots in a tile. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(documents, text_hash())
    sketches = _with_canonical_id(
        materialize(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
    )
    canonical = sketches.where("doc_id = original AND n_shingles > 0").withColumn(
        "label", F.col("doc_id")
    )
    bands = canonical.select("doc_id", "label", "n_shingles", F.posexplode("bands"))
    keys = bands.select(
        "doc_id", "label", "n_shingles", F.xxhash64("pos", "col").alias("key")
    )
    members = _with_oversized_flag(
        _build_neighbourhoods(keys, _shared_band_keys(keys), "mixed"),
        similarity.tile_places,
    )
    oversized_members = members.where("crowded").select("pivot", "doc_id", "places")
    tiles = _prefilter_tiles(
        canonical,
        _assign_random_blocks(members, similarity.tile_places),
        similarity.min_percent,
    )
    # Fetch members of oversized neighbourhoods even if they have no tile, since the second pass may need them.
    doc_tiles = tiles.unionByName(
        oversized_members.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    doc_tiles = materialize(doc_tiles.agg(F.collect_set("tile").alias("tiles")))
    candidates = materialize(
        texts.join(broadcast_if_small(doc_tiles), "doc_id").withColumn(
            "label", F.col("doc_id")
        )
    )
    components = connected_components(
        _verified_links(candidates.withColumn("tile", F.explode("tiles")), similarity)
    )
    if (
        not oversized_members.isEmpty()
        and not (
            unresolved := _unresolved_members(oversized_members, components)
        ).isEmpty()
    ):
        unresolved_texts = candidates.select("doc_id", "text").join(
            broadcast_if_small(unresolved), "doc_id"
        )
        components = _merge_components(
            components,
            connected_components(_remaining_links(unresolved_texts, similarity)),
        )
    return _with_component_label(sketches, "original", components).select(
        "doc_id",
        "n_shingles",
        F.col("label").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("label")).alias("kept"),
        "text_hash",
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    vocabulary, codes = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    sets = []
    for word_hashes in RaggedArray(vocab_hashes[codes.values], codes.offsets):
        shingles = np.sort(
            ngram_hashes(word_hashes, min(shingle_words, len(word_hashes) or 1))
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch = SetSketch(similarity.bands)
    for batch in rebatch_by_text_size(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": matrix_to_column(
                    band_values(
                        np.stack([sketch.registers(shingles) for shingles in sets])
                    )
                ),
                "bitmap": [parity_bitmap(shingles).tobytes() for shingles in sets],
            }
        )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same non-empty shingle set."""
    duplicates = sketches.where("n_shingles > 0").groupBy("set_hash")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_rows")
    ).where("n_rows > 1")
    sketches = skew_aware_join(
        sketches, materialize(duplicates), ["set_hash"], "n_rows", "left"
    )
    return sketches.withColumn(
        "original",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("original", "doc_id")),
    )


def _with_component_label(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add ``label``, the component root of the id in ``node_col``."""
    roots = (
        df.groupBy(node_col)
        .agg(F.count("*").alias("uses"))
        .join(components.toDF(node_col, "root"), node_col)
    )
    return skew_aware_join(
        df, materialize(roots), [node_col], "uses", "left"
    ).withColumn("label", F.coalesce("root", node_col))


def _merge_components(components: DataFrame, root_components: DataFrame) -> DataFrame:
    """Return each node's new ``root``, given the ``root_components`` formed by new edges between the old roots."""
    non_roots = components.where("node != root").toDF("node", "old_root")
    return root_components.union(
        _with_component_label(non_roots, "old_root", root_components).select(
            "node", "label"
        )
    )


def _shared_band_keys(keys: DataFrame) -> DataFrame:
    """Return the keys shared by multiple texts, with their minimum id and set size and whether labels are ``mixed``."""
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("n_rows"),
        F.min("doc_id").alias("pivot"),
        F.min("n_shingles").alias("smallest"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    return materialize(key_stats.where("n_rows > 1"))


def _build_neighbourhoods(
    keys: DataFrame, shared_keys: DataFrame, condition: str
) -> DataFrame:
    """Return one row per text and ``pivot`` for keys matching ``condition``. Texts sharing such a key share a pivot."""
    members = skew_aware_join(keys, shared_keys, ["key"], "n_rows").where(condition)
    n_slots = 1 + F.floor(F.col("n_shingles") / SHINGLES_PER_SLOT)
    return materialize(
        members.select("pivot", "doc_id", "label", n_slots.alias("places")).distinct()
    )


def _with_oversized_flag(members: DataFrame, tile_places: int) -> DataFrame:
    """Add the ``size`` of each member's neighbourhood and a ``crowded`` flag, set if it exceeds the tile capacity."""
    sizes = materialize(members.groupBy("pivot").agg(F.sum("places").alias("size")))
    return skew_aware_join(members, sizes, ["pivot"], "size").withColumn(
        "crowded", F.col("size") > tile_places
    )


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Add each neighbourhood's ``size``, and the label (``main``) and size (``main_size``) of its largest component."""
    component_sizes = members.groupBy("pivot", "label").agg(
        F.sum("places").alias("size")
    )
    sizes = component_sizes.groupBy("pivot").agg(
        F.max_by("label", "size").alias("main"),
        F.max("size").alias("main_size"),
        F.sum("size").alias("size"),
    )
    return skew_aware_join(members, materialize(sizes), ["pivot"], "size")


def _unresolved_members(
    oversized_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of oversized neighbourhoods that span multiple components, with their ``label``.

    ``straggler`` is true if the member is outside the largest component in any of those neighbourhoods.
    """
    members = _with_largest_component(
        materialize(_with_component_label(oversized_members, "doc_id", components))
    ).where("main_size < size")
    return materialize(
        members.groupBy("doc_id", "label").agg(
            F.expr("bool_or(label != main) AS straggler")
        )
    )


def _random_block(blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id", F.lit(salt)), blocks)


def _assign_random_blocks(members: DataFrame, tile_places: int) -> DataFrame:
    """Assign each text its ``own`` blocks: one per neighbourhood that fits a tile, two at random per oversized one."""
    n_blocks = F.when(
        F.col("crowded"), F.ceil(2 * F.col("size") / tile_places)
    ).otherwise(1)
    block_id = F.explode(
        F.array_distinct(F.array(*(_random_block(n_blocks, salt) for salt in range(2))))
    )
    assignments = members.select("doc_id", "pivot", block_id.alias("own"))
    return materialize(
        assignments.selectExpr("*", "own AS first_partner", "own AS last_partner")
    )


def _assign_covering_blocks(members: DataFrame, tile_places: int) -> DataFrame:
    """Assign each member its ``own`` block and a range of partner blocks covering all members with a different label.

    The largest component gets dedicated blocks that need not be compared with each other, so with only a few texts
    outside a huge component, the work is linear in that component's size.
    """
    n_main_blocks = F.ceil(F.col("main_size") / tile_places)
    n_other_blocks = F.ceil((F.col("size") - F.col("main_size")) / tile_places)
    in_main = F.col("label") == F.col("main")
    block_id = F.when(in_main, n_other_blocks + _random_block(n_main_blocks)).otherwise(
        _random_block(n_other_blocks)
    )
    last_partner = (
        F.when(in_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1
    )
    block_cols = {
        "own": block_id,
        "first_partner": F.lit(0),
        "last_partner": last_partner,
    }
    return materialize(
        _with_largest_component(members)
        .withColumns(block_cols)
        .select("doc_id", "pivot", *block_cols)
    )


def _prefilter_tiles(
    bitmaps_df: DataFrame, blocks: DataFrame, min_percent: int
) -> DataFrame:
    """Return each ``doc_id`` and ``tile`` where the text's parity bitmap is close to that of another text.

    A tile covers the pairs between one block and one partner block.
    """

    def filter_tile(tile: pa.Table) -> pa.Table:
        labels, block_ids, partner_ids, sizes = (
            tile[name].to_numpy() for name in ("label", "own", "partner", "n_shingles")
        )
        bitmaps = [
            np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
        ]
        pair_mask = (labels[:, None] != labels) & (block_ids[:, None] == partner_ids)
        return tile.select(["doc_id", "tile"]).filter(
            may_be_similar(bitmaps, sizes, pair_mask, min_percent)
        )

    assignments = bitmaps_df.select("doc_id", "label", "n_shingles", "bitmap").join(
        broadcast_if_small(blocks), "doc_id"
    )
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    )
    tiled = assignments.withColumn(
        "tile",
        F.xxhash64("pivot", F.least("own", "partner"), F.greatest("own", "partner")),
    )
    by_tile = tiled.drop("pivot", "first_partner", "last_partner").groupBy("tile")
    return by_tile.applyInArrow(filter_tile, "doc_id long, tile long")


def _remaining_links(
    unresolved_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between texts with different ``label`` values using prefix filtering, which has no false negatives.

    With a ``straggler`` text's shingles ordered from rare to common, its entire overlap with another text lies at or
    after their first shared shingle. Shingles too near the end to leave enough overlap, such as those from a common
    passage, need not be looked up.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.select(
            "doc_id", "label", "n_shingles", F.explode("shingles").alias("key")
        )

    sets_df = materialize(
        unresolved_texts.mapInArrow(
            partial(_compute_shingle_batches, similarity), _SHINGLE_SET_SCHEMA
        )
    )
    probe_df = sets_df.where("straggler")
    shared_keys = _shared_band_keys(explode_shingles(sets_df))
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("n_rows"), "key"))
        .cast("long")
    )
    ranked = (
        skew_aware_join(explode_shingles(probe_df), shared_keys, ["key"], "n_rows")
        .where("mixed")
        .withColumn("overlap", max_overlap)
    )
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("overlap"), F.lit(0)
    )
    prefix_keys = ranked.where(
        100 * F.col("overlap") >= similarity.min_percent * min_union
    ).selectExpr("key", "true AS rare")
    members = _build_neighbourhoods(
        explode_shingles(sets_df),
        materialize(shared_keys.join(prefix_keys.distinct(), "key", "left")),
        "rare",
    )
    tiles = _prefilter_tiles(
        sets_df,
        _assign_covering_blocks(members, similarity.tile_places),
        similarity.min_percent,
    )
    return _verified_links(
        unresolved_texts.join(
            broadcast_if_small(materialize(tiles.distinct())), "doc_id"
        ),
        similarity,
    )


def _compute_shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        shingles = RaggedArray.from_lengths(
            np.concatenate(sets).view(np.int64),
            np.array([len(hashes) for hashes in sets]),
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "label", "straggler")},
                "n_shingles": shingles.lengths,
                "shingles": shingles.to_lists(),
                "bitmap": [parity_bitmap(hashes).tobytes() for hashes in sets],
            }
        )


def _verified_links(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = SetSketch(similarity.bands)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        edges = _spanning_links(sets, tile["label"].to_numpy(), sketch, similarity)
        src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"a": src, "b": dst})

    return (
        texts.select("tile", "label", "text")
        .groupBy("tile")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )


def _spanning_links(
    sets: list[np.ndarray],
    labels: np.ndarray,
    sketch: SetSketch,
    similarity: SimilarityConfig,
) -> set[tuple[int, int]]:
    """Return a ``(label, root)`` edge per non-root label, where the root is the smallest label verified pairs reach."""
    registers = np.stack([sketch.registers(shingles) for shingles in sets])
    bands = band_values(registers)
    sizes = np.array([len(shingles) for shingles in sets])
    roots = labels.copy()
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(
            (roots[:i] != roots[i]) & (bands[:i] == bands[i]).any(axis=1)
        )
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        similarity_order = np.argsort(-estimate.similarity)
        is_plausible = estimate.may_reach(
            similarity.min_percent / 100, similarity.miss_chance
        )
        candidates = candidates[similarity_order[is_plausible[similarity_order]]]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= similarity.min_percent * (
                sizes[i] + sizes[j] - overlap
            ):
                roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
                candidates = candidates[roots[candidates] != roots[i]]
    return {
        (label, root)
        for label, root in zip(labels.tolist(), roots.tolist())
        if label != root
    }
