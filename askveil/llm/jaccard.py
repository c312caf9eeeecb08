"""Self-join documents on the Jaccard similarity of their word n-gram sets.

1. Documents with identical sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes are shuffled on their MinHash LSH band hashes. In a bucket with multiple nodes, the minimum
   node ID is the *leader*.
3. A node's text is sent once per leader, regardless of how many buckets they share. A Bloom filter
   drops texts with no bucket collisions before the shuffle.
4. In a large group (a *crowd*), the similarity bounds in ``crowds`` resolve most pairs without
   comparing them. Members proven to be pairwise similar form a *clique*.
5. Groups that are still large are split into blocks, and each pair of blocks forms a bounded
   *tile*. This distributes large groups across the cluster without capping bucket size.
6. Each tile verifies its candidate pairs on their full sets. When computing classes, it emits one
   row per node rather than one per pair.

There are no false positives. A similar pair is missed only if no band matches, and ``recall``
bounds that probability.

Texts are tokenized with ``tokenize_words``. Texts with no words match only if they are equal, and
null is treated as empty. Rows with a null ``doc_id`` are excluded. Rows with the same ``doc_id``
count as one document; if their texts differ, the one with the smallest hash is used. Other columns
are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    ifnull,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from askveil.llm.bloom_cascade import PREFILTER_BYTES, build_bloom_prefilter
from askveil.llm.crowds import with_core_flag, with_outlier_flag
from askveil.llm.jaccard_tiles import Tile
from askveil.llm.minhash import Banding, NgramSets
from askveil.llm.ragged import list_array, matrix_to_list_array
from askveil.llm.tasks import rebatch_by_key, rebatch_by_size, sanitize_text
from askveil.plans.components import connected_components
from askveil.plans.joins import join_lookup
from askveil.plans.ordered import earliest_per_key
from askveil.plans.sizing import shuffle_partitions
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches

# Per-row overhead added to the n-gram count, so that blocks of short texts are bounded too.
_ROW_WEIGHT = 256

# Fraction of the narrow band rows sampled to detect skewed buckets. Only affects load balancing.
_SKEW_SAMPLE_FRACTION = 0.02

_TILES_PER_BATCH = 256
_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, fingerprint binary, size bigint, buckets array<bigint>"
_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"
_EDGE_SCHEMA = "one bigint, other bigint, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard similarity self-join that clusters, pairs or deduplicates documents.

    Attributes:
        n: Number of words per n-gram.
        threshold: Minimum similarity for a pair to match.
        recall: Minimum probability of finding a pair at the threshold. Recall rises steeply for
            more similar pairs.
        most_hashes: Maximum number of MinHash values computed per text.
        block_ngrams: Mean number of n-grams per block, which bounds task memory.
        crowd_size: A group is treated as a crowd if it has more members than this, or more text
            than fits in one tile. Only affects performance.
        screen_bytes: Size limit of the Bloom filters that keep unique texts out of the shuffles.
            Only affects performance.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    most_hashes: int = 192
    block_ngrams: int = 1 << 18
    crowd_size: int = 128
    screen_bytes: int = PREFILTER_BYTES

    @property
    def banding(self) -> Banding:
        """The LSH bands and rows per band that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.most_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Assign each document to a class of near-duplicates.

        Returns:
            One row per document with ``doc_id``; ``class_id``, the minimum ID in its connected
            component; and ``n_links``, the number of other documents similar to it, including
            exact duplicates.
        """
        return self._classes(docs, *self._sketches_and_nodes(docs))

    def _classes(
        self, docs: DataFrame, sketches: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        members = self._settled(self._candidates(docs, nodes), with_cliques=True)
        clique_members = members.filter("clique_links > 0").select(
            "node", "clique", "clique_links"
        )
        summaries = self._map_tiles(members, self._summaries, _SUMMARY_SCHEMA).union(
            clique_members
        )
        # A node has one root per tile, so connected components only needs to run on those roots.
        linked_nodes = materialize(
            summaries.groupBy("node").agg(
                F.min("root").alias("root"),
                collect_set("root").alias("roots"),
                F.sum("links").alias("links"),
            )
        )
        labeled_nodes = join_lookup(
            linked_nodes,
            _resolve_class_ids(linked_nodes),
            ["root"],
            "left",
            salt="node",
        )
        set_results = nodes.join(labeled_nodes, "node", "left").select(
            "fingerprint",
            coalesce("class_id", "root", "node").alias("class_id"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        return _join_sets_to_documents(sketches, set_results)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar node pairs and the mapping from documents to nodes.

        A document's node is the minimum ID among documents with the same n-gram set. A group of
        near-duplicates produces quadratically many pairs; ``classes`` avoids listing them.

        Returns:
            Rows of ``one``, ``other`` and ``similarity``, and rows of ``doc_id`` and ``node``.
        """
        sketches, nodes = self._sketches_and_nodes(docs)
        members = self._settled(self._candidates(docs, nodes), with_cliques=False)
        edges = self._map_tiles(members, self._links, _EDGE_SCHEMA)
        return edges, _join_sets_to_documents(
            sketches, nodes.select("fingerprint", "node")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ID in each class, with all columns unchanged.

        Among rows with the same ID, the one whose text was compared is kept. Rows with a null
        ``doc_id`` cannot be distinguished by ID, so they are only deduplicated on exact text.
        """
        sketches, nodes = self._sketches_and_nodes(docs)
        classes = self._classes(docs, sketches, nodes)
        dropped_ids = classes.filter("doc_id <> class_id").selectExpr(
            "doc_id", "true AS goes"
        )
        repeated_ids = sketches.groupBy("doc_id").count().filter("count > 1")
        affected_ids = materialize(
            dropped_ids.union(repeated_ids.selectExpr("doc_id", "false"))
        )

        text_hash = xxhash64(sanitize_text())
        # Key rows with a null ID by their text hash, which also avoids null-key skew.
        keyed_docs = docs.select(
            ifnull(col("doc_id").cast("bigint"), text_hash).alias("doc_id"),
            isnull("doc_id").alias("lacks_id"),
            text_hash.alias("text_hash"),
            struct("*").alias("row"),
        )
        # Only possible duplicates are shuffled; all other rows stay in their input partitions.
        maybe_duplicate = col("lacks_id") | build_bloom_prefilter(
            affected_ids, "doc_id", self.screen_bytes
        )
        retained = keyed_docs.filter(maybe_duplicate).join(
            affected_ids.filter("goes"), "doc_id", "left_anti"
        )
        return (
            keyed_docs.filter(~maybe_duplicate)
            .select("row.*")
            .union(_deduplicate_by_id(retained).select("row.*"))
        )

    def _sketches_and_nodes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a sketch per row, and a sketch per distinct set with its number of ``copies``."""
        sketches = materialize(
            map_batches(_prepare_texts(docs), self._sketch, _SKETCH_SCHEMA)
        )
        by_fingerprint = _deduplicate_by_id(sketches).groupBy("fingerprint")
        return sketches, materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("node"),
                min_by("text_hash", "doc_id").alias("text_hash"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("buckets").alias("buckets"),
            )
        )

    def _sketch(self, batches: Batches) -> Batches:
        banding = self.banding
        for batch in rebatch_by_size(batches, "text"):
            ngram_sets = NgramSets.of(batch["text"], self.n)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "fingerprint": ngram_sets.fingerprints(),
                    "size": np.diff(ngram_sets.offsets),
                    "buckets": matrix_to_list_array(banding.buckets(ngram_sets)),
                }
            )

    def _candidates(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return nodes that share a bucket, with their ``text`` and ``groups`` (one per leader).

        ``home`` is the leader of the largest crowd the node belongs to, if any.
        """
        memberships = materialize(_explode_memberships(nodes))
        num_members = count("*")
        num_blocks = ceil(self._blocks_filled())
        is_crowd = (num_members > self.crowd_size) | (num_blocks > 2)
        group_sizes = memberships.groupBy("leader").agg(
            num_members.alias("members"),
            num_blocks.alias("blocks"),
            is_crowd.alias("is_crowd"),
        )
        large_groups = materialize(group_sizes.filter("blocks > 1 OR is_crowd"))
        with_sizes = join_lookup(
            memberships, large_groups, ["leader"], "left", salt="node"
        )
        group_struct = struct("members", "leader", "led_bands", "blocks", "is_crowd")
        by_node = with_sizes.fillna({"blocks": 1, "is_crowd": False}).groupBy(
            "node", "text_hash"
        )
        node_groups = by_node.agg(
            first("copies").alias("copies"),
            first("size").alias("size"),
            collect_list(group_struct).alias("groups"),
        )
        texts = _prepare_texts(docs).withColumnRenamed("doc_id", "node")
        join_keys = ["node", "text_hash"]
        candidate_texts = texts.filter(
            build_bloom_prefilter(memberships, "node", self.screen_bytes)
        )
        with_text = (
            node_groups.join(candidate_texts, join_keys)
            .dropDuplicates(join_keys)
            .drop("text_hash")
        )
        largest_crowd = array_max(F.filter("groups", lambda group: group.is_crowd))
        return materialize(
            with_text.withColumns(
                {"home": largest_crowd.leader, "home_size": largest_crowd.members}
            )
        )

    def _blocks_filled(self) -> Column:
        weight = least(col("size") + _ROW_WEIGHT, lit(self.block_ngrams))
        return F.sum(weight) / self.block_ngrams

    def _settled(self, candidates: DataFrame, with_cliques: bool) -> DataFrame:
        """Prune outliers from crowds and add ``clique`` (its minimum node) and ``clique_links``."""
        crowd_members = candidates.filter(isnotnull("home"))
        if crowd_members.isEmpty():
            return candidates.withColumns(
                {"clique": col("node"), "clique_links": lit(0)}
            )
        if with_cliques:
            flagged = with_core_flag(crowd_members, self.n, self.threshold)
        else:
            flagged = crowd_members.withColumn("in_core", lit(False))
        flagged = with_outlier_flag(flagged, crowd_members, self.n, self.threshold)
        groups = F.filter("groups", lambda group: ~(group.is_crowd & col("is_loner")))
        remaining = materialize(
            flagged.withColumn("groups", groups).filter(size("groups") > 0)
        )

        cores = (
            remaining.filter("in_core")
            .groupBy("home", "in_core")
            .agg(F.min("node").alias("clique"), F.sum("copies").alias("clique_copies"))
        )
        labeled_members = join_lookup(
            remaining, materialize(cores), ["home", "in_core"], "left", salt="node"
        )
        non_crowd_members = candidates.filter(isnull("home")).drop("home")
        clique_links = zeroifnull(col("clique_copies") - col("copies"))
        return labeled_members.unionByName(
            non_crowd_members, allowMissingColumns=True
        ).withColumns(
            {"clique": ifnull("clique", "node"), "clique_links": clique_links}
        )

    def _crowd_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each crowd into blocks.

        The largest clique gets the last blocks, which are never compared with each other.
        """
        cliques = members.groupBy("leader", "clique").agg(
            self._blocks_filled().alias("filled"), count("*").alias("nodes")
        )
        layouts = cliques.groupBy("leader").agg(
            F.sum("filled").alias("filled"),
            F.max(when(col("nodes") > 1, struct("filled", "clique"))).alias("main"),
        )
        with_layout = join_lookup(
            members, materialize(layouts), ["leader"], "inner", salt="node"
        )
        main_clique_fill = zeroifnull("main.filled")
        num_other_blocks = ceil(col("filled") - main_clique_fill)
        num_main_blocks = ceil(main_clique_fill)
        in_main_clique = col("clique") == col("main.clique")
        block_columns = {
            "block": when(
                in_main_clique, num_other_blocks + _assign_block(num_main_blocks)
            ).otherwise(_assign_block(num_other_blocks)),
            "partners": when(in_main_clique, num_other_blocks).otherwise(
                num_other_blocks + num_main_blocks
            ),
        }
        return with_layout.withColumns(block_columns).filter("partners > 0")

    def _map_tiles(
        self, members: DataFrame, func: Callable[[Iterator[Tile]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to all tiles, pairing each block with its group's first ``partners``."""
        block_columns = {
            "block": _assign_block(col("blocks")),
            "partners": col("blocks"),
        }
        non_crowd_members = (
            _explode_groups(members).filter("NOT is_crowd").withColumns(block_columns)
        )
        crowd_members = _explode_groups(members.filter(isnotnull("home"))).filter(
            "is_crowd"
        )
        replicated = (
            non_crowd_members.union(
                self._crowd_blocks(crowd_members).select(*non_crowd_members.columns)
            )
            .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
            .select(
                "leader",
                least("block", "partner").alias("low"),
                greatest("block", "partner").alias("high"),
                *("block", "node", "clique", "copies", "led_bands", "text"),
            )
        )
        # A tile's byte size does not reflect its cost, so small partitions must not be coalesced.
        tiles = replicated.repartition(
            shuffle_partitions(replicated), "leader", "low", "high"
        )
        sorted_tiles = tiles.sortWithinPartitions("leader", "low", "high", "block")
        return map_batches(
            sorted_tiles, lambda batches: func(self._tiles(batches)), schema
        )

    def _tiles(self, batches: Batches) -> Iterator[Tile]:
        banding = self.banding

        def with_ngram_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
            # Texts are smaller than their n-gram sets, so shuffle the texts and recompute the sets.
            ngram_sets = NgramSets.of(batch["text"], self.n)
            led_bands = batch["led_bands"]
            band_mask = np.zeros((len(batch), banding.bands), np.int8)
            band_mask[led_bands.value_parent_indices(), led_bands.flatten()] = 1
            return (
                batch.drop_columns(["text", "led_bands"])
                .append_column("ngrams", list_array(*ngram_sets))
                .append_column(
                    "buckets", matrix_to_list_array(banding.buckets(ngram_sets))
                )
                .append_column("is_led", matrix_to_list_array(band_mask))
            )

        ngram_batches = map(with_ngram_sets, rebatch_by_size(batches, "text"))
        return map(Tile, rebatch_by_key(ngram_batches, ["leader", "low", "high"]))

    def _summaries(self, tiles: Iterator[Tile]) -> Batches:
        tile_summaries = (tile.summary(self.threshold) for tile in tiles)
        for summaries in batched(tile_summaries, _TILES_PER_BATCH):
            yield pa.record_batch(
                list(np.vstack(summaries).T), ["node", "root", "links"]
            )

    def _links(self, tiles: Iterator[Tile]) -> Batches:
        for tile in tiles:
            for row, matches, similarity in tile.similar(self.threshold):
                endpoints = tile.nodes[row], tile.nodes[matches]
                yield pa.record_batch(
                    {
                        "one": np.minimum(*endpoints),
                        "other": np.maximum(*endpoints),
                        "similarity": similarity,
                    }
                )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.filter(isnotnull("doc_id")).withColumn("text_hash", xxhash64("text"))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return earliest_per_key(rows, ["doc_id"], ["text_hash"])


def _explode_memberships(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket ``leader``, with those buckets' bands in ``led_bands``."""
    band_rows = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    leaders = (
        band_rows.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    sample = nodes.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(
        explode("buckets").alias("bucket")
    )
    with_leaders = join_lookup(
        band_rows, leaders, ["bucket"], "inner", salt="node", key_sample=sample
    )
    return (
        with_leaders.repartition("node")
        .groupBy("node", "leader")
        .agg(collect_list("band").alias("led_bands"))
        .join(nodes.select("node", "text_hash", "copies", "size"), "node")
    )


def _explode_groups(members: DataFrame) -> DataFrame:
    return members.select("node", "clique", "copies", "size", "text", inline("groups"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _join_sets_to_documents(sketches: DataFrame, set_results: DataFrame) -> DataFrame:
    """Join per-set results back to each ``doc_id``, salting large groups of duplicates."""
    members = _deduplicate_by_id(sketches).select("doc_id", "fingerprint")
    join_keys = ["fingerprint"]
    joined = join_lookup(
        members,
        set_results,
        join_keys,
        "inner",
        salt="doc_id",
        key_sample=sketches[join_keys],
    )
    return joined.drop("fingerprint")


def _resolve_class_ids(linked_nodes: DataFrame) -> DataFrame:
    """Return the ``class_id`` of each ``root`` that shares a node with another root."""
    edges = linked_nodes.select(
        col("root").alias("one"), explode("roots").alias("other")
    )
    components = connected_components(edges).withColumnRenamed("node", "root")
    class_ids = components.groupBy("component").agg(F.min("root").alias("class_id"))
    return join_lookup(components, class_ids, ["component"], "inner", salt="root").drop(
        "component"
    )
