"""An exact Jaccard self-join on word shingles, with candidates from PartEnum signatures.

Each document is represented by its set of five-word shingles, after lowercasing A-Z and splitting
on ASCII whitespace. A shorter text forms a single shingle. A text that is null or has no words has
an empty set and matches nothing. Shingles are compared by their 64-bit hashes.

Documents that share a retained signature form a *bucket*, and every similar pair shares a bucket.
To find the connected components without comparing all pairs in a bucket:

1. Count signatures across the corpus. Most documents retain no shared signature and are skipped.
2. Deduplicate identical sets, keeping one representative.
3. Compare each set with its buckets' leaders (most typical sets). This links most near-duplicates.
4. Search pairwise only in buckets that still span several components, and only across components.
   Prune with exact bounds first. Split large buckets by their members' rarest shared shingles,
   and partition any that are still too large into tiles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stormsieve.llm.arrays import sizes_to_offsets
from stormsieve.llm.blocks import Blocks, Lookup, KeyCounts
from stormsieve.llm.columns import (
    ColumnValues,
    select_id_and_text,
    restore_original_row,
    wrap_original_row,
)
from stormsieve.llm.components import connected_components
from stormsieve.llm.lexicon import GOLDEN_RATIO, key_hashes, mix64
from stormsieve.llm.partenum import BandSignatures, compute_signatures
from stormsieve.llm.texts import Texts
from stormsieve.operators.joins import skew_join
from stormsieve.operators.ordered import top_k_per_group
from stormsieve.sources.scratch import Materializer, stored, workspace

LEADERS_PER_SET = 2
# Approximate maximum number of bucket members on each side of a task's pairwise comparison.
TILE_MEMBERS = 500
SKETCH_WORDS = 16
SET_COLUMNS = ["doc_id", "size"]
SIGNATURES_SCHEMA = """doc_id long, size long, digest binary, commonness double, sketch array<long>,
    shingles array<long>, signatures array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingles is at least `percent`."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must be 50 to 100 percent, on shingles of some words."
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes that share `overlap` elements meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest ID).

    Rows with the same `doc_id` are one node and share a component. A row with a null `doc_id` has
    no matches and a null component. Other columns are ignored. Empty input gives empty output.
    """
    with workspace(docs.sparkSession, "near-duplicates") as store:
        join = _Join.prepare(docs, similarity, store)
        components = connected_components(
            join.copies().union(join.verify(join.leader_pairs())), store
        )
        cross_edges = join.verify(join.pairs_across(components))
        components = connected_components(cross_edges.union(components), store).toDF(
            "doc_id", "component"
        )
        return stored(
            join.signed.join(components, "doc_id", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "doc_id").alias("component_id"),
            )
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return matching pairs as `left` < `right`, with `same_set` flagging identical shingle sets.

    Documents with identical sets pair only with their representative, the smallest `doc_id`. Pair
    count is quadratic in near-duplicate group size, so prefer `near_duplicate_groups` for
    deduplication. Rows with a null `doc_id` or no words produce no pairs.
    """
    with workspace(docs.sparkSession, "similar-pairs") as store:
        join = _Join.prepare(docs, similarity, store)
        exact_pairs = join.copies()
        near_pairs = join.verify(join.pairs_across(exact_pairs.limit(0)))
        return stored(
            exact_pairs.withColumn("same_set", F.lit(True))
            .union(near_pairs.withColumn("same_set", F.lit(False)))
            .distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    If several rows share that ID, keep the one whose text sorts last. Rows with no words or a null
    `doc_id` form their own groups. Texts are sorted only for duplicate IDs.
    """
    has_id = F.col("doc_id").isNotNull()
    is_canonical = F.col("doc_id") == F.col("component_id")
    grouped = (
        near_duplicate_groups(docs, similarity)
        .filter(has_id)
        .groupBy("doc_id", "component_id")
    )
    duplicate_ids = stored(grouped.count().filter(~is_canonical | (F.col("count") > 1)))
    rows = wrap_original_row(docs)
    deduped = skew_join(rows.filter(has_id), duplicate_ids, ["doc_id"], how="left_anti")
    if not duplicate_ids.filter(is_canonical).isEmpty():
        ties = skew_join(
            rows, duplicate_ids.filter(is_canonical), ["doc_id"], how="left_semi"
        )
        deduped = deduped.union(
            top_k_per_group(ties, ["doc_id"], [F.desc("text")], 1, "place").drop(
                "place"
            )
        )
    return restore_original_row(deduped.union(rows.filter(~has_id)))


def compute_shingle_sets(texts: Texts, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = texts.lowered().words()
    sets = []
    for hashes in np.split(key_hashes(words.keys()), words.offsets[1:-1]):
        width = min(n_words, len(hashes))
        shingles = hashes[: len(hashes) - width + 1]
        for offset in range(1, width):
            shingles = shingles * GOLDEN_RATIO + hashes[offset : offset + len(shingles)]
        shingles = np.sort(mix64(shingles))
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


@dataclass(frozen=True)
class _Join:
    """Intermediate state of the similarity self-join.

    `signed` has one row per document, `sets` per distinct set, and `members` per set in a bucket.
    """

    similarity: SimilarityConfig
    store: Materializer
    signed: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, similarity: SimilarityConfig, store: Materializer
    ) -> "_Join":
        blocks = Blocks.of(select_id_and_text(docs))
        counts = store(
            blocks.repeat_counts(
                blocks.tallies(partial(_emit_signature_counts, similarity))
            )
        )
        signatures = store(
            blocks.map_with(
                counts,
                partial(_compute_signature_columns, similarity),
                SIGNATURES_SCHEMA,
            )
        )
        candidates = signatures.dropna(subset=["doc_id", "digest"])
        sets = store(
            top_k_per_group(candidates, ["digest"], ["doc_id"], 1, "place").drop(
                "place"
            )
        )
        return cls(
            similarity, store, signatures, sets, store(_get_bucket_members(sets, store))
        )

    def copies(self) -> DataFrame:
        """Pair each set's smallest `doc_id` with every other document that has the same set."""
        docs = self.signed.select("digest", F.col("doc_id").alias("right")).dropna()
        canonical = self.sets.select("digest", F.col("doc_id").alias("left"))
        return (
            skew_join(docs, canonical, ["digest"])
            .select("left", "right")
            .filter("left < right")
        )

    def leader_pairs(self) -> DataFrame:
        """Pair each set with the leaders it shares the most buckets with."""
        non_leaders = self.members.filter(
            F.col("doc_id") != F.col("leader")
        ).repartition("doc_id")
        counts = non_leaders.groupBy("doc_id", "leader").count()
        top_leaders = top_k_per_group(
            counts, ["doc_id"], [F.desc("count"), "leader"], LEADERS_PER_SET, "place"
        )
        return top_leaders.select(
            F.col("leader").alias("left"), F.col("doc_id").alias("right")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return same-bucket, cross-component candidate pairs that pass the exact bounds.

        Each such pair has a member outside the leader's component, so one side of the join is
        restricted to those members.
        """
        members = self._open_members(components)
        is_outside_home = F.col("component") != F.col("home")
        tile_counts = self.store(
            members.groupBy("signature")
            .agg(
                F.ceil(F.count_if(is_outside_home) / TILE_MEMBERS).alias("n_rows"),
                F.ceil(F.count("*") / TILE_MEMBERS).alias("n_columns"),
            )
            .filter(F.col("n_rows") > 0)
        )
        tiled = skew_join(members, tile_counts, ["signature"])

        def assign_tiles(
            rows: DataFrame, alias: str, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return rows.select(
                "signature",
                F.pmod(F.xxhash64("doc_id"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)
                ).alias(replicate_axis),
                F.struct(
                    "doc_id", "component", "home", "size", "reach", "sketch"
                ).alias(alias),
            )

        a, b = F.col("a"), F.col("b")
        # Each differing element flips one sketch bit, so this lower-bounds the symmetric difference.
        hamming_distance = sum(
            F.bit_count(a.sketch[i].bitwiseXOR(b.sketch[i]))
            for i in range(SKETCH_WORDS)
        )
        sizes = a["size"], b["size"]
        return (
            assign_tiles(tiled.filter(is_outside_home), "a", "row", "column")
            .join(
                assign_tiles(tiled, "b", "column", "row").hint("merge"),
                ["signature", "row", "column"],
            )
            .filter((b.component == b.home) | (a.component < b.component))
            .filter(self.similarity.reached(F.least(a.reach, b.reach), *sizes))
            .filter(
                self.similarity.reached((sum(sizes) - hamming_distance) / 2, *sizes)
            )
            .select(F.least(a.doc_id, b.doc_id), F.greatest(a.doc_id, b.doc_id))
            .toDF("left", "right")
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the (`left`, `right`) pairs whose exact Jaccard similarity meets the threshold."""
        pairs = self.store(pairs)
        sets = self.sets.select("doc_id", "shingles")
        joined = skew_join(pairs, sets.toDF("left", "a"), ["left"])
        joined = skew_join(joined, sets.toDF("right", "b"), ["right"], sized_by=pairs)
        is_similar = self.similarity.reached(
            F.size(F.array_intersect("a", "b")).cast("long"), F.size("a"), F.size("b")
        )
        return joined.filter(is_similar).select("left", "right")

    def _open_members(self, components: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with `reach` as an upper bound on overlap.

        Members of oversized buckets are re-bucketed by shared shingle. A pair only needs to be
        found under its rarest shared shingle, so most members are pruned from the common ones.
        """
        labelled = self.members.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        labelled = self.store(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        mixed = self.store(
            _filter_mixed_buckets(labelled, F.col("doc_id") == F.col("leader"))
        )
        is_oversized = F.col("n_members") > TILE_MEMBERS
        max_overlap = F.col("reach")
        size = F.col("size")
        docs = mixed.groupBy("doc_id", "component").agg(
            F.bool_or(is_oversized).alias("crowded")
        )
        sets = self.store(self.sets.drop("signatures").join(docs, "doc_id"))
        shingles = _find_shared_shingles(sets).filter(
            self.similarity.reached(max_overlap, size, max_overlap)
        )
        shingles = self.store(shingles.withColumnRenamed("shingle", "signature"))

        overlap_bounds = shingles.groupBy(SET_COLUMNS).agg(
            F.max(max_overlap).alias("reach")
        )
        small_buckets = (
            mixed.filter(~is_oversized).drop("leader").join(overlap_bounds, SET_COLUMNS)
        )
        split_buckets = _filter_mixed_buckets(
            shingles.filter("crowded").drop("crowded"), max_overlap / size
        )
        can_match = self.similarity.reached(max_overlap, size, F.col("least_size"))
        members = small_buckets.unionByName(split_buckets).filter(can_match)
        return self.store(
            members.join(sets.select(*SET_COLUMNS, "sketch"), SET_COLUMNS)
        )


def _get_bucket_members(sets: DataFrame, store: Materializer) -> DataFrame:
    """Return each bucket's members, with the most typical member as `leader`.

    Near-duplicates share hundreds of signatures, so buckets with the same members are deduplicated.
    """
    entries = sets.select(
        "doc_id",
        "size",
        "commonness",
        F.xxhash64("digest").alias("set_hash"),
        "signatures",
    ).select("*", F.explode("signatures").alias("signature"))
    buckets = (
        entries.groupBy("signature")
        .agg(
            F.count("*").alias("n_members"),
            F.min("doc_id").alias("first"),
            F.bit_xor("set_hash").alias("members_hash"),
            F.max_by("doc_id", "commonness").alias("leader"),
        )
        .filter(F.col("n_members") > 1)
        .groupBy("n_members", "first", "members_hash")
        .agg(F.min("signature").alias("signature"), F.min("leader").alias("leader"))
    )
    leaders = store(buckets.select("signature", "leader"))
    return skew_join(
        entries.select("signature", "doc_id", "size"), leaders, ["signature"]
    )


def _filter_mixed_buckets(members: DataFrame, rank: Column) -> DataFrame:
    """Return members of multi-component buckets. `home` is the top-ranked member's component."""
    buckets = members.groupBy("signature").agg(
        _has_multiple_components(),
        F.count("*").alias("n_members"),
        F.min("size").alias("least_size"),
        F.max(F.struct(rank, "component"))["component"].alias("home"),
    )
    return skew_join(members, buckets.filter("mixed").drop("mixed"), ["signature"])


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's shingles that also occur in another component, with their `reach`.

    `reach` is a shingle's rank among these by descending frequency. It bounds the overlap with any
    set in another component that shares no rarer shingle, which prunes documents that have only a
    passage in common.
    """
    shingles = sets.select(
        *SET_COLUMNS, "component", "crowded", F.explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(
        _has_multiple_components(), F.count("*").alias("n_sets")
    )
    frequency_window = Window.partitionBy(SET_COLUMNS).orderBy(
        F.desc("n_sets"), "shingle"
    )
    max_overlap = F.row_number().over(frequency_window).cast("long").alias("reach")
    return skew_join(shingles, counts.filter("mixed"), ["shingle"]).select(
        *shingles.columns, max_overlap
    )


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _compute_signatures(
    similarity: SimilarityConfig, rows: pa.Table
) -> tuple[list, list, np.ndarray]:
    """Return per-row shingle sets, per-row band signatures, and a flat array of all signatures."""
    sets = compute_shingle_sets(Texts.of(rows["text"]), similarity.shingle_words)
    row_bands = [
        compute_signatures(shingle_set, similarity.percent) for shingle_set in sets
    ]
    signatures = [band.signatures for bands in row_bands for band in bands]
    return sets, row_bands, np.concatenate([np.zeros(0, np.int64), *signatures])


def _emit_signature_counts(similarity: SimilarityConfig, rows: pa.Table) -> KeyCounts:
    *_, signatures = _compute_signatures(similarity, rows)
    return signatures, np.ones(len(signatures), np.int8)


def _compute_signature_columns(
    similarity: SimilarityConfig, rows: pa.Table, count_of: Lookup
) -> ColumnValues:
    sets, row_bands, signatures = _compute_signatures(similarity, rows)
    offsets = sizes_to_offsets(
        np.array(
            [len(band.signatures) for bands in row_bands for band in bands], np.int64
        )
    )
    counts = iter(np.split(count_of(signatures), offsets[1:-1]))
    summaries = [
        _summarise_shingle_set(shingle_set, [(band, next(counts)) for band in bands])
        for shingle_set, bands in zip(sets, row_bands)
    ]
    return [
        rows["doc_id"],
        [len(shingle_set) for shingle_set in sets],
        *map(list, zip(*summaries)),
    ]


def _summarise_shingle_set(
    shingle_set: np.ndarray, band_counts: list[tuple[BandSignatures, np.ndarray]]
) -> tuple:
    """Return the last five `SIGNATURES_SCHEMA` columns, or nulls if the set cannot match another."""
    retained = [band.rarest_shared(counts) for band, counts in band_counts]
    if not any(map(len, retained)):
        return (None,) * 5
    band, counts = band_counts[0]
    shingles = shingle_set.view(np.int64)
    n_bits = 64 * SKETCH_WORDS
    sketch = np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )
    digest = xxh3_128_digest(shingle_set)
    return (
        digest,
        band.commonness(counts),
        sketch,
        shingles,
        np.unique(np.concatenate(retained)),
    )
