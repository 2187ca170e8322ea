"""From hash buckets to verified links between texts, without listing the pairs of a bucket.

Every member of a bucket is first compared with the bucket's smallest member, its centre. These *star edges* are as
many as the members, and where they all hold the bucket is connected and done. Where one fails, two members may still
resemble each other. So the largest verified group of such an *open* bucket is its core, and the other members are
compared with all. That runs in tiles of two blocks of bounded size, each of which reports only a spanning forest of its
links. No link within a bucket is thus lost.

Near copies meet in many buckets. Where it is less work, the open buckets that star edges tie together are therefore
searched as one. Either way, what is searched together is called a *family*.
"""

from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import local_connected_components
from tillstream.llm.chunks import Columns, as_numpy, map_chunks
from tillstream.llm.grouping import (
    Materializer,
    connected_components,
    with_first_occurrence,
)
from tillstream.operators.skew import salted_join

# A block holds about this much text. Short texts weigh more than their bytes, which also bounds their number.
BLOCK_BYTES = 1 << 20
_LEAST_WEIGHT = 2048
WEIGHT = f"greatest(octet_length(text), {_LEAST_WEIGHT})"


class SimilarityMeasure(Protocol):
    """Decides, inside a task, which texts are linked."""

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Whether each text on the left is linked with the one beside it on the right."""

    def links(
        self, texts: pa.Array, groups: np.ndarray, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs (i, j) among those that ``wanted[i, j]`` marks, enough to connect all groups that they can."""


def find_shared_buckets(keep: Materializer, members: DataFrame) -> DataFrame:
    """The rows of ``bucket`` and ``node`` whose bucket has other members, with the ``centre`` of each."""
    return with_first_occurrence(keep, members, ["bucket"], ["node"]).selectExpr(
        "bucket", "node", "first.node AS centre"
    )


def build_star_edges(keep: Materializer, buckets: DataFrame) -> DataFrame:
    """An edge from each node (a) to the centre (b) of every one of the `shared_buckets` that it is in."""
    return keep(
        buckets.filter("node != centre")
        .selectExpr("node AS a", "centre AS b")
        .distinct()
    )


def get_edge_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(a, b)) AS node").distinct()


def verify_edges(
    keep: Materializer, stars: DataFrame, texts: DataFrame, likeness: SimilarityMeasure
) -> DataFrame:
    """The star edges that hold, given one ``text`` for each ``node``."""
    members = stars.join(texts.toDF("a", "member"), "a")
    pairs = salted_join(members, texts.toDF("b", "centre"), ["b"], "a").select(
        "a", "b", "member", "centre"
    )
    return keep(map_chunks(pairs, partial(_verify, likeness), "a BIGINT, b BIGINT"))


def build_candidate_clusters(
    keep: Materializer,
    buckets: DataFrame,
    stars: DataFrame,
    links: DataFrame,
    block_bytes: int,
) -> DataFrame:
    """Each ``node`` of an open bucket, with its verified ``group``, once for every ``family`` that it belongs to."""
    blocks = f"ceil({{}} * {_LEAST_WEIGHT} / {block_bytes})".format
    groups = (
        connected_components(keep, stars)
        .toDF("node", "tied")
        .join(connected_components(keep, links), "node", "left")
        .selectExpr("node", "tied", "coalesce(component, node) AS group")
    )
    members = keep(buckets.join(groups, "node").drop("centre"))
    sizes = members.groupBy("bucket").agg(
        *named_columns(size="count(*)", is_split="min(group) < max(group)")
    )
    opened = keep(
        salted_join(members, sizes.filter("is_split AND size > 2"), ["bucket"], "node")
    )
    as_one = f"count(DISTINCT node) * {blocks('count(DISTINCT node)')} <= sum({blocks('size')})"
    chosen = salted_join(
        opened,
        opened.groupBy("tied").agg(*named_columns(as_one=as_one)),
        ["tied"],
        "node",
    )
    return chosen.selectExpr(
        "node", "group", "IF(as_one, tied, bucket) AS family"
    ).distinct()


def remaining_links(
    keep: Materializer,
    members: DataFrame,
    likeness: SimilarityMeasure,
    block_bytes: int,
) -> DataFrame:
    """Edges (a, b) that connect all linked groups, given the members of the `families` with their ``text``."""
    groups = members.groupBy("family", "group").agg(
        *named_columns(bytes=f"sum({WEIGHT})")
    )
    layouts = groups.groupBy("family").agg(
        *named_columns(
            core="max_by(group, struct(bytes, group))",
            core_blocks=f"ceil(max(bytes) / {block_bytes})",
            outer_blocks=f"ceil((sum(bytes) - max(bytes)) / {block_bytes})",
        )
    )
    # Blocks outside the core are numbered first. A tile pairs one of them with any later block.
    block = "IF(group = core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks))"
    partners = "sequence(0, outer_blocks + IF(group = core, 0, core_blocks) - 1)"
    tiles = (
        salted_join(members, layouts.filter("outer_blocks > 0"), ["family"], "node")
        .selectExpr(
            "family",
            "group",
            "text",
            f"{block} AS block",
            f"explode({partners}) AS partner",
        )
        .filter("block != partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("family", "low", "high")
    )
    return keep(
        tiles.applyInArrow(
            lambda tile: _link_tile(likeness, tile), "a BIGINT, b BIGINT"
        )
    )


def _verify(
    likeness: SimilarityMeasure,
    a: pa.Array,
    b: pa.Array,
    members: pa.Array,
    centres: pa.Array,
) -> Columns:
    holds = pa.array(likeness.holds(members, centres), pa.bool_())
    return a.filter(holds), b.filter(holds)


def _link_tile(likeness: SimilarityMeasure, tile: pa.Table) -> pa.Table:
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    groups = as_numpy(tile["group"])
    is_low = as_numpy(tile["block"]) == low
    wanted = np.outer(is_low, ~is_low)
    if high == low + 1:
        # Pairs within a block are left to the first of its tiles.
        wanted |= np.triu(np.outer(is_low, is_low))
    wanted &= np.not_equal.outer(groups, groups)
    left, right = likeness.links(tile["text"].combine_chunks(), groups, wanted)
    nodes, roots = local_connected_components(groups[left], groups[right])
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
