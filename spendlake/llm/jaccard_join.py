"""An exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Count all shingles into a fixed number of counters to derive their frequency classes.
2. Deduplicate documents with identical sets, and index each representative by prefix signature.
3. Group documents that share signatures into *neighbourhoods*, each keyed by a *hub* document, so
   that every similar pair shares one. Large near-duplicate clusters are never expanded into pairs.
4. Verify neighbourhoods on the full sets, using matrix products over *tiles* of bounded size.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import lengths_to_offsets, is_run_start, run_bounds
from spendlake.llm.batches import (
    Batches,
    map_batches,
    sum_over_tasks,
    slice_text_batches,
    slice_batches_by_group,
)
from spendlake.llm.corpus import filter_by_ids, deduplicate_by_id, select_texts
from spendlake.llm.shingles import (
    MAX_RARE_DOCUMENTS,
    PrefixScheme,
    counter_indices,
    frequency_classes,
    shingle_sets,
)
from spendlake.operators.components import connected_components
from spendlake.operators.keyed import lookup_join
from spendlake.sources.scratch import materialize, release_shuffle_files, staged

_COUNTERS_PER_DOCUMENT = 32
_DOCUMENTS_PER_COUNT = 50_000
# Shuffling a pair of ids costs about as much as shuffling this many words.
_WORDS_PER_PAIR = 2
_DOCUMENTS_PER_BLOCK = 512
_CELLS_PER_PRODUCT = 1 << 22

type _PairChoice = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Full texts are compared using 64-bit hashes of their ``shingle_words``-word shingles. The other
    settings do not affect recall: ``max_counters``, a power of two, limits the size of the
    broadcast frequency table, and a tile holds about twice ``block_shingles`` shingles.

    Null texts and texts with no words never match. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the greatest text. Other columns are ignored. Empty input produces
    empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        max_counters: int = 1 << 23,
        block_shingles: int = 1 << 18,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._texts = deduplicate_by_id(select_texts(docs))
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._max_counters = max_counters
        self._block_shingles = block_shingles

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's minimum id.

        Pairs within a neighbourhood's largest connected component are not compared again, so the
        cost of a near-duplicate cluster is linear in its size.
        """
        blocked = self._blocked_members
        hubs = blocked.selectExpr("hub", "hub AS doc_id", "block").distinct()
        with_hubs = (
            blocked.filter("doc_id != hub").select("hub", "doc_id", "block").union(hubs)
        )
        edges = self._verify(
            with_hubs.withColumn("partner", F.col("block")), _spanning_pairs
        )
        components = connected_components(edges.select("doc_id", "other_id"))

        pending_tiles = materialize(
            self._unsettled_tiles(components), "unsettled-tiles"
        )
        if not pending_tiles.isEmpty():
            extra_edges = self._verify(pending_tiles, _spanning_pairs).select(
                "doc_id", "other_id"
            )
            components = connected_components(extra_edges.union(components))
        components = components.withColumnRenamed("node", "representative_id")
        return lookup_join(
            self.copies, components, ["representative_id"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative_id) AS component_id",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as ``doc_id``, ``other_id``, ``similarity``.

        Each pair has ``doc_id < other_id``. Join with :attr:`copies` to cover all documents. The
        number of pairs is quadratic in the size of a near-duplicate cluster.
        """
        partners = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        tiles = self._blocked_members.withColumn("partner", partners)
        return self._verify(
            tiles, lambda linked: np.nonzero(np.triu(linked, 1))
        ).distinct()

    @cached_property
    def copies(self) -> DataFrame:
        """The exact-duplicate mapping: ``doc_id``, ``n_shingles`` and ``representative_id``.

        The representative is the minimum id among documents with the same shingle set.
        """
        set_hashes = self._profiles.select("doc_id", "n_shingles", "set_hash")
        min_ids = set_hashes.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
        representative = "IF(n_shingles = 0, doc_id, first_id) AS representative_id"
        joined = lookup_join(set_hashes, min_ids, ["set_hash"])
        return materialize(
            joined.selectExpr("doc_id", "n_shingles", representative), "copies"
        )

    def _prefix_scheme(self) -> PrefixScheme:
        shingle_words = self._shingle_words
        n_docs = self._texts.count()
        n_counters = min(
            1 << (n_docs * _COUNTERS_PER_DOCUMENT).bit_length(), self._max_counters
        )
        # Each task emits a full counter array, so its input should be much larger than that array.
        parallelism = self._texts.sparkSession.sparkContext.defaultParallelism
        texts = self._texts.select("text").coalesce(
            max(n_docs // _DOCUMENTS_PER_COUNT, parallelism)
        )

        def count_shingles(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in slice_text_batches([batch]):
                shingles = np.concatenate(shingle_sets(chunk["text"], shingle_words))
                np.add.at(counts, counter_indices(shingles, n_counters), np.float32(1))

        counts = sum_over_tasks(texts, count_shingles, n_counters, np.float32)
        return PrefixScheme(self._threshold, frequency_classes(counts))

    @cached_property
    def _profiles(self) -> DataFrame:
        shingle_words = self._shingle_words
        scheme_bc = self._texts.sparkSession.sparkContext.broadcast(
            self._prefix_scheme()
        )

        def build_profiles(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                sets = shingle_sets(batch["text"], shingle_words)
                signatures, min_overlaps = zip(*map(scheme_bc.value.signatures, sets))
                counts = np.array(list(map(len, signatures)))
                flattened = np.concatenate(signatures).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": list(map(len, sets)),
                        "set_hash": list(map(xxhash.xxh3_128_digest, sets)),
                        "guarantee": list(min_overlaps),
                        "n_signatures": counts,
                        "signatures": pa.ListArray.from_arrays(
                            lengths_to_offsets(counts), flattened
                        ),
                    }
                )

        schema = (
            "doc_id long, n_shingles long, set_hash binary, guarantee long, n_signatures long, "
            "signatures array<long>"
        )
        return materialize(map_batches(self._texts, build_profiles, schema), "profiles")

    def _shared_postings(self) -> DataFrame:
        """Return the inverted index postings for signatures shared by multiple representatives.

        A signature's *leader* is its minimum document id. A document is close to a leader that
        shares at least a quarter of its signatures, and its *home* is the smallest such leader, or
        itself if there is none. A signature's ``hub`` is its leader's home. A document ``is_near``
        that hub if it is close to the leader or has the same home. It is also near if pairing it
        with the leader's documents would cost more than shuffling its text to the hub, which
        bounds the number of pairs by the text length.
        """
        duplicates = self.copies.filter("doc_id != representative_id")
        representatives = filter_by_ids(self._profiles, duplicates, "anti")
        postings = representatives.select(
            "doc_id", F.explode("signatures").alias("signature")
        )
        buckets = postings.groupBy("signature").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("documents")
        )
        shared = lookup_join(postings, buckets.filter("documents > 1"), ["signature"])
        shared = shared.join(self._profiles.drop("set_hash", "signatures"), "doc_id")

        doc_window = Window.partitionBy("doc_id")
        doc_leader_window = Window.partitionBy("doc_id", "leader")
        n_pairs = F.sum(F.col("documents") - 1).over(doc_leader_window)
        is_frequent = F.col("documents") > MAX_RARE_DOCUMENTS
        shared = shared.withColumns(
            {
                "is_close": 4 * F.count("*").over(doc_leader_window)
                >= F.col("n_signatures"),
                "is_costly": is_frequent
                | (n_pairs * _WORDS_PER_PAIR >= F.col("n_shingles")),
            }
        )
        shared = shared.withColumns(
            {
                "home": F.min(F.expr("IF(is_close, leader, doc_id)")).over(doc_window),
                "n_shared": F.count("*").over(doc_window),
            }
        )
        with staged(shared, "postings") as (shared, _):
            hubs = (
                shared.filter("doc_id = leader")
                .selectExpr("leader", "home AS hub")
                .distinct()
            )
            is_near = "is_close OR home = hub OR is_costly AS is_near"
            flagged = lookup_join(shared, hubs, ["leader"]).selectExpr(
                "signature",
                "hub",
                "doc_id",
                "n_shingles",
                "n_shared",
                "guarantee",
                is_near,
            )
            return materialize(flagged, "postings")

    def _neighbourhoods(self) -> DataFrame:
        """Return ``hub`` and ``doc_id`` rows such that every similar pair shares a hub.

        Documents near the same hub are grouped under it. Any other pair is a candidate only if its
        count of shared signatures reaches the minimum guaranteed for a similar pair.
        """
        postings = self._shared_postings()
        release_shuffle_files(postings.sparkSession)
        near_members = postings.filter("is_near AND doc_id != hub").select(
            "hub", "doc_id"
        )

        numerator, denominator = self._threshold.as_integer_ratio()
        join_condition = F.expr(
            "a.signature = b.signature AND (b.is_near OR a.doc_id < b.doc_id)"
            " AND least(a.n_shared, b.n_shared) >= least(a.guarantee, b.guarantee)"
            f" AND {denominator} * least(a.n_shingles, b.n_shingles)"
            f" >= {numerator} * greatest(a.n_shingles, b.n_shingles)"
        )
        pairs = (
            postings.filter("NOT is_near")
            .alias("a")
            .join(postings.alias("b"), join_condition)
            .groupBy(
                F.least("a.doc_id", "b.doc_id").alias("hub"),
                F.greatest("a.doc_id", "b.doc_id").alias("doc_id"),
            )
            .agg(
                F.expr(
                    "count(*) >= min(least(a.guarantee, b.guarantee)) AS is_candidate"
                )
            )
        )
        members = near_members.union(
            pairs.filter("is_candidate").select("hub", "doc_id")
        )
        return members.selectExpr(
            "hub", "explode(array(hub, doc_id)) AS doc_id"
        ).distinct()

    @cached_property
    def _blocked_members(self) -> DataFrame:
        """Each neighbourhood's members, hashed into ``blocks`` according to total ``weight``."""
        weight = F.greatest(
            "n_shingles", F.lit(self._block_shingles // _DOCUMENTS_PER_BLOCK)
        )
        weights = self._profiles.select("doc_id", weight.alias("weight"))
        members = materialize(
            self._neighbourhoods().join(weights, "doc_id"), "neighbourhoods"
        )
        sizes = members.groupBy("hub").agg(
            self._blocks_for(F.sum("weight")).alias("blocks")
        )
        blocked = lookup_join(members, sizes, ["hub"]).withColumn(
            "block", _assign_block("blocks")
        )
        return materialize(blocked, "blocks")

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_shingles)

    def _unsettled_tiles(self, components: DataFrame) -> DataFrame:
        """Build tiles covering a neighbourhood's pairs, except within its largest component."""
        members = self._blocked_members.filter("blocks > 1")
        members = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        layouts = (
            members.groupBy("hub", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("hub")
            .agg(
                F.max_by("component", F.struct("weight", "component")).alias("largest"),
                self._blocks_for(F.max("weight")).alias("inner"),
                self._blocks_for(F.sum("weight") - F.max("weight")).alias("outer"),
            )
        )
        is_inner = F.col("component") == F.col("largest")
        n_outer = F.col("outer")
        block = F.when(is_inner, n_outer + _assign_block("inner")).otherwise(
            _assign_block("outer")
        )
        n_partners = F.when(is_inner, n_outer).otherwise(n_outer + F.col("inner"))
        return lookup_join(members, layouts.filter(n_outer > 0), ["hub"]).select(
            "hub",
            "doc_id",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )

    def _verify(self, members: DataFrame, select_pairs: _PairChoice) -> DataFrame:
        """Compare all documents in each tile: a hub's ``block`` plus its ``partner`` block."""
        shingle_words = self._shingle_words
        threshold = self._threshold

        def verify_tiles(batches: Batches) -> Batches:
            for batch in slice_batches_by_group(batches, "tile"):
                sets, ids = (
                    shingle_sets(batch["text"], shingle_words),
                    batch["doc_id"].to_numpy(),
                )
                matches = [
                    _find_similar_pairs(
                        ids[start:end], sets[start:end], threshold, select_pairs
                    )
                    for start, end in pairwise(run_bounds(batch["tile"].to_numpy()))
                ]
                columns = list(map(np.concatenate, zip(*matches)))
                yield pa.record_batch(
                    columns, names=["doc_id", "other_id", "similarity"]
                )

        tile = F.xxhash64(
            "hub", F.least("block", "partner"), F.greatest("block", "partner")
        )
        assignments = members.select("doc_id", tile.alias("tile"))
        tiles = assignments.join(
            filter_by_ids(self._texts, members), "doc_id"
        ).repartition("tile")
        sorted_tiles = tiles.sortWithinPartitions("tile", "doc_id")
        return map_batches(
            sorted_tiles, verify_tiles, "doc_id long, other_id long, similarity double"
        )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _find_similar_pairs(
    ids: np.ndarray,
    sets: list[np.ndarray],
    threshold: Fraction,
    select_pairs: _PairChoice,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array(list(map(len, sets)))
    intersections = _intersection_sizes(sets, sizes)
    unions = sizes[:, None] + sizes - intersections
    pairs = select_pairs(
        threshold.denominator * intersections >= threshold.numerator * unions
    )
    return ids[pairs[0]], ids[pairs[1]], intersections[pairs] / unions[pairs]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as ``incidence @ incidence.T``, in column chunks."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    chunk_width = max(_CELLS_PER_PRODUCT // len(sets), 1)
    chunk_ids, columns = np.divmod(np.cumsum(is_first[is_shared]) - 1, chunk_width)

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(run_bounds(chunk_ids)):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _spanning_pairs(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each document with its component's root, preserving connectivity with fewer edges."""
    nodes = labels = np.arange(len(linked))
    while True:
        min_labels = np.where(linked, labels, len(linked)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels[labels != nodes], nodes[labels != nodes]
        labels = min_labels[min_labels]
