"""Exact similarity verification of near-duplicate candidates, grouped into neighbourhoods by their signatures.

Texts are compared in tiles of bounded size. To find connected components, a tile emits one edge per text instead of
all similar pairs. The first pass compares each text in roughly one tile, which connects almost all of even the largest
component. The second pass resolves neighbourhoods that still span several components, without comparing the largest
component with itself again. Only texts that look alike but are not connected therefore need quadratic work, and that
work is distributed across many tiles.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tiffin.llm.frames import prefilter_by_bitmap
from tiffin.llm.shingles import ShingleSets
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch

# Approximate limits per block, in bytes and in number of texts. A tile holds one or two blocks.
BLOCK_BYTES = 3 << 20
_BLOCK_TEXTS = 1024

_REPRESENTATIVES_PER_BLOCK = 32


@dataclass
class CandidateVerifier:
    """Verifies near-duplicate candidates, given `texts` (node, text) and neighbourhood `members` (pivot, node)."""

    texts: DataFrame
    members: DataFrame
    percent: int
    width: int
    block_bytes: int
    scratch: Scratch

    def roots(self) -> DataFrame:
        """Map each `node` to its `root`, the smallest node in its connected component. Roots themselves are omitted."""
        new_edges = self.scratch.keep(
            self._spanning_links(self._later_tiles(for_all_links=False))
        )
        return (
            self._first_roots
            if new_edges.isEmpty()
            else connected_components(self._first_roots.union(new_edges))
        )

    def links(self) -> DataFrame:
        """Return all pairs with `node` < `other` that meet the similarity threshold, with their `jaccard` score."""
        percent, width = self.percent, self.width

        def find_similar_pairs(tile: pa.Table) -> pa.Table:
            nodes, shingles = _build_shingle_sets(tile, width)
            overlaps = shingles.overlaps()
            left, right = np.nonzero(
                np.triu(shingles.are_similar(overlaps, percent), 1)
            )
            jaccard = overlaps[left, right] / (
                shingles.sizes[left] + shingles.sizes[right] - overlaps[left, right]
            )
            return pa.table(
                {"node": nodes[left], "other": nodes[right], "jaccard": jaccard}
            )

        tiles = self._filled(self._later_tiles(for_all_links=True))
        return tiles.applyInArrow(
            find_similar_pairs, "node long, other long, jaccard double"
        ).distinct()

    @cached_property
    def _candidates(self) -> DataFrame:
        """Candidate texts, each with its primary neighbourhood (smallest pivot) as `home` and its `weight` in bytes."""
        min_pivots = self.members.groupBy("node").agg(F.min("pivot").alias("home"))
        weight = F.greatest(
            F.octet_length("text"), F.lit(self.block_bytes // _BLOCK_TEXTS)
        )
        candidates = (
            prefilter_by_bitmap(self.texts, self.members, "node")
            .dropDuplicates(["node"])
            .join(min_pivots, "node")
        )
        return self.scratch.keep(candidates.withColumn("weight", weight))

    @cached_property
    def _homes(self) -> DataFrame:
        size_aggs = (
            self._blocks_for(F.lit(True)).alias("blocks"),
            F.count("*").alias("residents"),
        )
        return self._candidates.groupBy("home").agg(*size_aggs)

    @cached_property
    def _residents(self) -> DataFrame:
        """First-pass tile assignments, which hash each text to one block of its primary neighbourhood."""
        return self.scratch.keep(
            lookup(self._candidates, self._homes, ["home"]).select(
                _assign_block(0), "node", "weight"
            )
        )

    @cached_property
    def _first_roots(self) -> DataFrame:
        """First-pass components. A large neighbourhood's blocks are connected by members sampled from all of it."""
        multi_block_members = lookup(
            self.members.withColumnRenamed("pivot", "home"),
            self._homes.filter("blocks > 1"),
            ["home"],
        )
        representatives = multi_block_members.filter(
            F.pmod(F.xxhash64("home", "node"), "residents")
            < _REPRESENTATIVES_PER_BLOCK * F.col("blocks")
        )
        tiles = self._residents.select("tile", "node").union(
            representatives.select(_assign_block(1), "node")
        )
        return connected_components(self._spanning_links(tiles))

    def _later_tiles(self, for_all_links: bool) -> DataFrame:
        """Build second-pass tiles for neighbourhoods the first pass left unresolved, or for all if `for_all_links`.

        `host` is the largest component in a neighbourhood, and neighbourhoods that share it are processed together.
        Texts outside that component (`is_guest`) fill the first blocks, and each of those blocks is paired with every
        other block to form a tile.
        """
        assignments = with_roots(self._residents, self._first_roots)
        assignments = lookup(
            assignments,
            assignments.groupBy("root").agg(F.count("*").alias("group_size")),
            ["root"],
        )
        members = self.scratch.keep(self.members.join(assignments, "node"))
        largest_components = members.groupBy("pivot").agg(
            F.max(F.struct("group_size", "root"))["root"].alias("host"),
            ((F.min("root") != F.max("root")) & (F.min("tile") != F.max("tile"))).alias(
                "is_open"
            ),
        )
        pending = lookup(
            members,
            largest_components.filter(F.col("is_open") | F.lit(for_all_links)),
            ["pivot"],
        )
        needs_all_pairs = (F.col("root") != F.col("host")) | F.lit(for_all_links)
        pending = self.scratch.keep(
            pending.select(
                "host", "node", "weight", needs_all_pairs.alias("is_guest")
            ).distinct()
        )
        block_counts = pending.groupBy("host").agg(
            self._blocks_for(F.col("is_guest")).alias("guest_blocks"),
            self._blocks_for(~F.col("is_guest")).alias("host_blocks"),
        )
        node_hash = F.xxhash64("node")
        n_outside_blocks = F.col("guest_blocks")
        other_block = F.col("other")
        own_block = F.when(
            F.col("is_guest"), F.pmod(node_hash, n_outside_blocks)
        ).otherwise(n_outside_blocks + F.pmod(node_hash, "host_blocks"))
        n_paired_blocks = n_outside_blocks + F.when(
            F.col("is_guest"), F.col("host_blocks")
        ).otherwise(0)
        paired = lookup(pending, block_counts, ["host"]).withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
        )
        tile = F.struct(
            "host",
            F.least(own_block, other_block).alias("low"),
            F.greatest(own_block, other_block).alias("high"),
        )
        return paired.filter(other_block != own_block).select(
            tile.alias("tile"), "node"
        )

    def _blocks_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by texts matching `condition`, or 1 if none match."""
        return F.coalesce(
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / self.block_bytes),
            F.lit(1),
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        percent, width = self.percent, self.width

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            nodes, shingles = _build_shingle_sets(tile, width)
            local_roots = nodes[shingles.groups(percent)]
            return pa.table({"node": nodes, "root": local_roots}).filter(
                nodes != local_roots
            )

        return self._filled(tiles).applyInArrow(
            find_spanning_edges, "node long, root long"
        )

    def _filled(self, tiles: DataFrame) -> GroupedData:
        return tiles.join(self._candidates.select("node", "text"), "node").groupBy(
            "tile"
        )


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's `root`, defaulting to the node itself if it has no match in `roots`."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_shingle_sets(tile: pa.Table, width: int) -> tuple[np.ndarray, ShingleSets]:
    tile = tile.sort_by("node")
    return tile["node"].to_numpy(), ShingleSets.of(tile["text"].combine_chunks(), width)


def _assign_block(salt: int) -> Column:
    return F.struct(
        "home", F.pmod(F.xxhash64(F.lit(salt), "node"), "blocks").alias("block")
    ).alias("tile")
