"""Near-duplicate document detection using one-permutation MinHash with optimal densification.

Each shingle is hashed once into a signature bin, and each bin keeps its minimum hash (Li, Owen and Zhang, "One
permutation hashing", 2012). An empty bin copies the first non-empty bin on its own probe sequence (Shrivastava,
"Optimal densification for fast and accurate minwise hashing", 2017). Bands of bins form the LSH buckets, and `linkage`
verifies candidates against their full sets of 64-bit shingle hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.llm import linkage
from tillstream.llm.arrays import (
    GOLDEN,
    lengths_to_bounds,
    hash_ngrams,
    mix64,
    parent_indices,
    generate_seeds,
    sorted_unique,
)
from tillstream.llm.chunks import Columns, to_list_array, map_chunks
from tillstream.llm.grouping import (
    Materializer,
    connected_components,
    find_duplicate_rows,
    workspace,
)
from tillstream.llm.texts import hash_strings, select_texts_with_id, word_hashes
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize

_EMPTY_BIN = np.iinfo(np.uint64).max
_SETS_PER_BATCH = 4096
_SHINGLES_PER_BATCH = 4096
# Shuffling a text's shingles as individual rows costs about as much as replicating the text to this many tiles.
_MIN_BLOCKS_FOR_PRUNING = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text shorter than a shingle yields one shingle of all its words, or none if it has no words.
        """
        words, word_bounds = word_hashes(texts)
        shingles, bounds = hash_ngrams(words, word_bounds, self.shingle_words)
        shingle_sets = [
            sorted_unique(shingles[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        for short_row in np.flatnonzero(
            (np.diff(bounds) == 0) & (np.diff(word_bounds) > 0)
        ):
            shingle_sets[short_row] = hash_strings(
                [words[word_bounds[short_row] : word_bounds[short_row + 1]].tobytes()]
            )
        return shingle_sets

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        pairs = list(zip(self.sets(left), self.sets(right), strict=True))
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        return self.suffices(
            intersection_sizes, np.array([len(a) + len(b) for a, b in pairs])
        )

    def links(
        self, texts: pa.Array, groups: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = self.sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        return np.nonzero(
            candidate_mask
            & self.suffices(
                _intersection_sizes(shingle_sets, sizes), np.add.outer(sizes, sizes)
            )
        )

    def suffices(
        self, intersection_sizes: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_sizes >= self.percent * (
            summed_sizes - intersection_sizes
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    band_size: int = 6,
    block_bytes: int = linkage.BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Documents are linked by `JaccardSimilarity` on words with A-Z lowercased. There are no false positives. A link is
    missed only if its texts share no band. With the default bands, the false negative rate is 3 in ten million at 85%
    similarity and 6 in a hundred thousand at 80%.

    Null texts and texts without words are never linked. Rows with a null id are dropped. Rows with the same id count
    as one document, with the union of their links and the largest of their shingle counts.
    """
    similarity = JaccardSimilarity(shingle_words, percent)
    texts = select_texts_with_id(docs).selectExpr(
        "doc_id", "xxhash64(text) AS wording", "text"
    )
    schema = "doc_id BIGINT, wording BIGINT, n_shingles BIGINT, set_sum BIGINT, mixed_sum BIGINT, buckets ARRAY<BIGINT>"
    with workspace(docs.sparkSession) as materializer:
        # Each row gets its own node, since rows with the same id may have different texts.
        raw_sketches = map_chunks(
            texts, partial(_compute_sketches, similarity, bands, band_size), schema
        )
        sketches = materializer(
            raw_sketches.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        # Two 64-bit checksums identify a shingle set. Only the first node with each set is bucketed.
        non_empty = sketches.filter("n_shingles > 0")
        checksum_cols = ["set_sum", "mixed_sum"]
        exact_edges = find_duplicate_rows(
            materializer, non_empty, checksum_cols, ["doc_id"]
        ).selectExpr("doc_id AS a", "first.doc_id AS b")
        representatives = non_empty.groupBy(*checksum_cols, "buckets").agg(
            *named_columns(node="min(node)")
        )
        buckets = linkage.find_shared_buckets(
            materializer,
            representatives.selectExpr("explode(buckets) AS bucket", "node"),
        )
        star_edges = linkage.build_star_edges(materializer, buckets)

        endpoints = sketches.select("node", "doc_id", "wording").join(
            linkage.get_edge_nodes(star_edges), "node"
        )
        endpoint_texts = texts.join(
            endpoints.hint("shuffle_hash"), ["doc_id", "wording"]
        )
        candidates = materializer(
            endpoint_texts.groupBy("node").agg(*named_columns(text="max(text)"))
        )
        verified_edges = linkage.verify_edges(
            materializer, star_edges, candidates, similarity
        )
        members = materializer(
            linkage.build_candidate_clusters(
                materializer, buckets, star_edges, verified_edges, block_bytes
            ).join(candidates, "node")
        )
        members = _prune_unmatchable_members(
            materializer, members, similarity, block_bytes
        )
        edges = verified_edges.union(
            linkage.remaining_links(materializer, members, similarity, block_bytes)
        )
        for endpoint_col, other_col in ("ab", "ba"):
            node_to_doc = sketches.selectExpr(f"node AS {endpoint_col}", "doc_id")
            edges = materializer(
                salted_join(edges, node_to_doc, [endpoint_col], other_col).selectExpr(
                    f"doc_id AS {endpoint_col}", other_col
                )
            )

        doc_sizes = sketches.groupBy("doc_id").agg(
            *named_columns(n_shingles="max(n_shingles)")
        )
        return materialize(
            doc_sizes.join(
                connected_components(materializer, exact_edges.unionByName(edges)).toDF(
                    "doc_id", "component"
                ),
                "doc_id",
                "left",
            )
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
            .selectExpr("*", "doc_id = component_id AS kept")
        )


def compute_signatures(shingle_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute the densified one-permutation signature of each set of hashes. All sets must be non-empty."""
    hashes = np.concatenate(shingle_sets)
    row = parent_indices(np.fromiter(map(len, shingle_sets), np.int64))
    minima = np.full(len(shingle_sets) * num_bins, _EMPTY_BIN)
    np.minimum.at(
        minima,
        row * num_bins + ((hashes >> 32) * num_bins >> 32).astype(np.int64),
        hashes >> 1,
    )

    densified = minima.copy()
    empty_bins = np.flatnonzero(minima == _EMPTY_BIN)
    column = empty_bins % num_bins
    probe_seeds = generate_seeds(num_bins)
    for attempt in count():
        if not len(empty_bins):
            break
        probe_offsets = (mix64(probe_seeds + attempt) % num_bins).astype(
            np.int64
        ) - np.arange(num_bins)
        densified[empty_bins] = probed_values = minima[
            empty_bins + probe_offsets[column]
        ]
        still_empty = probed_values == _EMPTY_BIN
        empty_bins = empty_bins[still_empty]
        column = column[still_empty]
    return densified.reshape(len(shingle_sets), num_bins)


def _compute_sketches(
    likeness: JaccardSimilarity,
    bands: int,
    band_size: int,
    ids: pa.Array,
    wordings: pa.Array,
    texts: pa.Array,
) -> Columns:
    shingle_sets = likeness.sets(texts)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    non_empty = list(filter(len, shingle_sets))
    buckets = np.empty((len(non_empty), bands), np.uint64)
    for start in range(0, len(non_empty), _SETS_PER_BATCH):
        batch = slice(start, start + _SETS_PER_BATCH)
        terms = mix64(
            compute_signatures(non_empty[batch], bands * band_size)
            + generate_seeds(bands * band_size)
        )
        buckets[batch] = terms.reshape(-1, bands, band_size).sum(axis=2)
    hashes = np.concatenate(shingle_sets)
    bounds = lengths_to_bounds(sizes)
    checksums = (
        np.diff(lengths_to_bounds(terms.view(np.int64))[bounds])
        for terms in (hashes, mix64(hashes + GOLDEN))
    )
    return (
        ids,
        wordings,
        sizes,
        *checksums,
        to_list_array(
            buckets.ravel().view(np.int64), lengths_to_bounds(bands * (sizes > 0))
        ),
    )


def _prune_unmatchable_members(
    materializer: Materializer,
    members: DataFrame,
    likeness: JaccardSimilarity,
    block_bytes: int,
) -> DataFrame:
    """Drop members of large clusters that have too many unshared shingles to match any other member.

    Shared boilerplate puts many unrelated texts in one cluster. This prunes them in linear time without losing links.
    """

    def explode_shingles(
        cluster_ids: pa.Array, nodes: pa.Array, texts: pa.Array
    ) -> Columns:
        shingle_sets = likeness.sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        row = parent_indices(sizes)
        return (
            cluster_ids.take(row),
            np.concatenate(shingle_sets).view(np.int64),
            nodes.take(row),
            sizes[row],
        )

    cluster_sizes = members.groupBy("family").agg(
        *named_columns(bytes=f"sum({linkage.WEIGHT})")
    )
    large_clusters = salted_join(
        members,
        cluster_sizes.filter(f"bytes > {_MIN_BLOCKS_FOR_PRUNING * block_bytes}"),
        ["family"],
        "node",
    )
    schema = "family BIGINT, shingle BIGINT, node BIGINT, size BIGINT"
    unmatchable = (
        map_chunks(
            large_clusters.select("family", "node", "text"), explode_shingles, schema
        )
        .groupBy("family", "shingle")
        .agg(*named_columns(holders="count(*)", node="min(node)", size="min(size)"))
        .filter("holders = 1")
        .groupBy("family", "node", "size")
        .count()
        .filter(f"100 * (size - count) < {likeness.percent} * size")
    )
    return materializer(members.join(unmatchable, ["family", "node"], "left_anti"))


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using matrix products over the shared shingles."""
    _, shingle_index, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    row = parent_indices(sizes)[is_shared[shingle_index]]
    column = (np.cumsum(is_shared) - 1)[shingle_index[is_shared[shingle_index]]]
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _SHINGLES_PER_BATCH):
        in_batch = (column >= start) & (column < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_BATCH, num_shared - start)),
            np.float32,
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
