"""Remove passages that are exact or near duplicates of a passage in an earlier document.

The first pass verifies the candidate spans from `compact_windows` against their text. Each window is compared only with
the first window that has its MinHash, so earlier documents containing parts or variants of a passage can split its
votes. A second pass therefore runs exact matching on the remaining subsequences that share a full signature. A third
compares the spans that could still lose words with all earlier documents that share their MinHashes, in bounded tiles.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import (
    GOLDEN,
    lengths_to_bounds,
    hash_ngrams,
    parent_indices,
    run_start_mask,
    concat_ranges,
)
from tillstream.llm.chunks import (
    Columns,
    to_list_array,
    as_numpy,
    list_lengths,
    map_chunks,
)
from tillstream.llm.compact_windows import (
    MAX_WORDS,
    find_candidate_spans,
    unpack_positions,
    find_shared_spans,
    find_shared_windows,
    unpack_windows,
)
from tillstream.llm.grouping import Materializer, workspace
from tillstream.llm.linkage import BLOCK_BYTES, WEIGHT
from tillstream.llm.minhash import JaccardSimilarity
from tillstream.llm.occurrences import Fields, group_by_document, unpack_occurrences
from tillstream.llm.passage_bundles import assign_bundles
from tillstream.llm.passage_matching import MAX_GAP_WORDS, SOURCE_BITS, Shingles
from tillstream.llm.texts import (
    SPACE,
    apply_findings,
    select_texts_with_id,
    sql_let,
    join_findings,
    word_keys,
)
from tillstream.operators.combine import union_by_name
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize

_DUPLICATE_COLUMNS = ["doc_id", "start", "end"]
_SOURCE_COLUMNS = ["source_id", "source_start", "source_end"]
_PASSAGE_SCHEMA = "doc_id BIGINT, start INT, end INT, source_id BIGINT, source_start INT, source_end INT, similarity DOUBLE"
_MATCH_SCHEMA = f"{_PASSAGE_SCHEMA}, region INT, source_region INT, tiles ARRAY<BIGINT>"
# Size budget for a wave (a batch of bundles): the average copies per region, and the minimum budget in blocks.
_WAVE_COPIES, _WAVE_BLOCKS = 2, 256
_LOW_32_MASK = 0xFFFFFFFF


def dedup_passages(docs: DataFrame, **settings: int) -> DataFrame:
    """Return ``docs`` with duplicate passages removed from ``text``. ``settings`` go to `find_duplicate_passages`.

    ``passages`` lists the removed spans and their sources, and ``removed_words`` counts the removed words. Each word is
    removed along with its trailing whitespace; the rest of the text is preserved.

    A fully duplicated text becomes empty, and a null text stays null. Rows without an id are not matched and are
    unchanged. Rows with the same id count as one document and lose the same word positions. Other columns pass through,
    except that existing ``passages`` or ``removed_words`` columns are replaced.
    """
    cuts_expr = f"sort_array(collect_list(struct(start, end, {', '.join(_SOURCE_COLUMNS)}, similarity)))"
    cuts = (
        find_duplicate_passages(docs, **settings)
        .groupBy("doc_id")
        .agg(*named_columns(cuts=cuts_expr))
    )
    # With starts and ends sorted independently, words are retained wherever an end is less than the next start.
    ends = "array_prepend(sort_array(cuts.end), 0)"
    gaps = f"zip_with({ends}, cuts.start, (low, high) -> greatest(high - low, 0))"
    gap_text = "IF(low < high, array_join(transform(sequence(low, high - 1), place -> words[place]), ''), '')"
    starts = "array_append(transform(cuts.start, place -> least(place, size(words))), size(words))"
    indent = f"regexp_extract(doc.text, r'^[{SPACE}]*', 0)"
    words = f"regexp_extract_all(doc.text, r'[^{SPACE}]+[{SPACE}]*', 0)"
    remaining = sql_let(
        "words", words, f"zip_with({ends}, {starts}, (low, high) -> {gap_text})"
    )
    return apply_findings(
        docs,
        cuts,
        text=f"IF(cuts IS NULL, doc.text, {indent} || array_join({remaining}, ''))",
        removed_words=f"IF(cuts IS NULL, 0L, array_max(cuts.end) - aggregate({gaps}, 0, (sum, gap) -> sum + gap))",
        passages="coalesce(cuts, array())",
    )


def find_duplicate_passages(
    docs: DataFrame,
    least_words: int = 50,
    shingle_words: int = 5,
    percent: int = 80,
    hash_count: int = 6,
    least_votes: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per passage of at least ``least_words`` words that matches one in a document with a smaller id.

    The passage is the zero-based word range [``start``, ``end``) of ``doc_id``; ``source_id``, ``source_start`` and
    ``source_end`` locate its source. Their shingles, after ASCII lowercasing, have a Jaccard ``similarity`` of at least
    ``percent`` percent, verified against the texts. Passages may overlap. Duplicates within a single document are
    ignored.

    Exact duplicates are never missed. With the defaults, a minimum-length passage at the similarity threshold matches
    its source on enough hashes 98% of the time, and recall is higher for longer passages. Partial copies of the passage
    in other documents do not reduce recall.
    """
    if not (
        0 < shingle_words <= least_words <= MAX_WORDS and 0 < least_votes <= hash_count
    ):
        raise ValueError(
            f"least_words must be from a shingle to {MAX_WORDS}, and the votes at most the hashes"
        )
    likeness = JaccardSimilarity(shingle_words, percent)
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession) as persist:
        shared_windows = find_shared_windows(
            persist, texts, least_words, shingle_words, hash_count
        )
        with workspace(docs.sparkSession) as persist_temp:
            candidate_spans = find_candidate_spans(
                persist_temp, shared_windows, least_words, least_votes
            )
            matches = persist(
                _verify_candidate_spans(
                    persist_temp, candidate_spans, texts, likeness, least_words
                )
            )
        with workspace(docs.sparkSession) as persist_temp:
            matches = persist(
                matches.union(
                    _find_remaining_exact_matches(
                        persist_temp, shared_windows, matches, texts, least_words
                    )
                )
            )
        near_matches = _find_remaining_near_matches(
            persist,
            shared_windows,
            matches,
            texts,
            likeness,
            least_words,
            least_votes,
            block_bytes,
        )
        return materialize(matches.union(near_matches))


def _verify_candidate_spans(
    persist: Materializer,
    stretches: DataFrame,
    texts: DataFrame,
    likeness: JaccardSimilarity,
    length: int,
) -> DataFrame:
    excerpts = _extract_excerpts(
        persist,
        stretches.select(*_DUPLICATE_COLUMNS).union(stretches.select(*_SOURCE_COLUMNS)),
        texts,
    )
    pairs = salted_join(
        stretches.join(excerpts, _DUPLICATE_COLUMNS),
        excerpts.toDF(*_SOURCE_COLUMNS, "source_text"),
        _SOURCE_COLUMNS,
        "doc_id",
    )
    pairs = pairs.select(
        *_DUPLICATE_COLUMNS[:2], "text", *_SOURCE_COLUMNS[:2], "source_text"
    )
    return _select_earliest_source(
        map_chunks(
            pairs, partial(_verify_candidates, likeness, length), _PASSAGE_SCHEMA
        )
    )


def _select_earliest_source(passages: DataFrame) -> DataFrame:
    earliest = passages.groupBy(*_DUPLICATE_COLUMNS).agg(
        *named_columns(source=f"min(struct({', '.join(_SOURCE_COLUMNS)}, similarity))")
    )
    return earliest.select(*_DUPLICATE_COLUMNS, "source.*")


def _find_remaining_exact_matches(
    persist: Materializer,
    shared_windows: DataFrame,
    known_matches: DataFrame,
    texts: DataFrame,
    length: int,
) -> DataFrame:
    """Return passages of ``length`` words that cover the exact duplicates missed by ``known_matches``."""

    def is_unresolved(signature: Fields) -> np.ndarray:
        return signature["first_id"] < ~signature["least_mark"]

    def is_duplicate(window: Fields) -> np.ndarray:
        same_signature = (window["place"] ^ window["first_place"]) & _LOW_32_MASK == 0
        return same_signature & (window["first_id"] < window["doc_id"])

    cuts = _collect_removal_spans(persist, known_matches)
    intervals = group_by_document(
        persist,
        _with_removal_spans(shared_windows, cuts),
        partial(_signature_intervals, length),
        is_unresolved,
        ["key", "place"],
    )
    candidate_docs = join_findings(texts, persist(intervals))
    ddl = "signature BIGINT, wording BIGINT, doc_id BIGINT, start INT"
    window_hashes = persist(
        map_chunks(candidate_docs, partial(_window_hashes, length), ddl)
    )
    duplicates = group_by_document(
        persist,
        window_hashes,
        _positional_window_hashes,
        is_duplicate,
        ["place", "first_id", "first_place"],
        marked=False,
    )
    return map_chunks(
        _with_removal_spans(duplicates, cuts),
        partial(_select_covering_duplicates, length),
        _PASSAGE_SCHEMA,
    )


def _find_remaining_near_matches(
    persist: Materializer,
    shared_windows: DataFrame,
    known_matches: DataFrame,
    texts: DataFrame,
    likeness: JaccardSimilarity,
    length: int,
    least_votes: int,
    block_bytes: int,
) -> DataFrame:
    """Find passages covering words missed by ``known_matches``, searching every earlier region that shares a MinHash.

    A window is *open* if it has not been removed and an earlier document has its MinHash. Its region is compared with
    all such documents, unless even the union of their shingles cannot form a new passage. This prunes boilerplate in
    linear time.
    """

    def has_open_window(window: Fields) -> np.ndarray:
        return window["least_mark"] == 0

    def is_duplicate(shingle: Fields) -> np.ndarray:
        return shingle["first_id"] < shingle["doc_id"]

    cuts = _collect_removal_spans(persist, known_matches)
    extract_windows = partial(_region_windows, length, least_votes)
    with workspace(texts.sparkSession) as persist_temp:
        region_windows = persist(
            group_by_document(
                persist_temp,
                _with_removal_spans(shared_windows, cuts),
                extract_windows,
                has_open_window,
                ["key", "place", "mark"],
            )
        )
    excerpts = _extract_excerpts(
        persist,
        map_chunks(
            region_windows, _extract_regions, "doc_id BIGINT, start INT, end INT"
        ),
        texts,
    )

    ddl = "doc_id BIGINT, start INT, end INT, windows ARRAY<STRUCT<min_hash: BIGINT, is_open: BOOLEAN>>"
    with workspace(texts.sparkSession) as persist_temp:
        extract_shingles = partial(_positional_shingles, likeness.shingle_words)
        positions = group_by_document(
            persist_temp,
            excerpts.drop("end"),
            extract_shingles,
            is_duplicate,
            ["place"],
            marked=False,
        )
        positions = _with_removal_spans(region_windows, cuts).join(
            positions.toDF("doc_id", "places").hint("shuffle_hash"), "doc_id", "left"
        )
        positions = positions.selectExpr(
            "doc_id", "coalesce(places, X'') AS places", "occurrences", "cuts"
        )
        weights = excerpts.selectExpr(*_DUPLICATE_COLUMNS, f"{WEIGHT} AS weight")
        regions = persist(
            map_chunks(
                positions, partial(_prune_open_windows, likeness, length), ddl
            ).join(weights, _DUPLICATE_COLUMNS)
        )

    assignments = assign_bundles(
        persist,
        regions.selectExpr(*_DUPLICATE_COLUMNS, "weight", "inline(windows)"),
        block_bytes,
    )
    assigned_weight, distinct_weight = (
        df.selectExpr("coalesce(sum(weight), 1)").first()[0]
        for df in (assignments, regions)
    )
    num_waves = math.ceil(
        assigned_weight
        / max(_WAVE_COPIES * distinct_weight, _WAVE_BLOCKS * block_bytes)
    )
    schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def process_wave(wave_id: int) -> DataFrame:
        wave_assignments = _with_removal_spans(
            assignments.where(f"pmod(xxhash64(bundle), {num_waves}) = {wave_id}"), cuts
        )
        bundles = wave_assignments.join(excerpts, _DUPLICATE_COLUMNS).groupBy("bundle")
        return persist(
            bundles.applyInArrow(
                lambda bundle: _search_bundle(likeness, length, schema, bundle),
                _MATCH_SCHEMA,
            )
        )

    sortable_match = "struct(source_id, source_region, -start, start, end, source_start, source_end, similarity, tiles)"
    region_matches = union_by_name(map(process_wave, range(num_waves))).groupBy(
        "doc_id", "region"
    )
    region_matches = _with_removal_spans(
        region_matches.agg(
            *named_columns(findings=f"sort_array(collect_list({sortable_match}))")
        ),
        cuts,
    )
    passages = map_chunks(region_matches, _merge_tile_matches, _PASSAGE_SCHEMA)
    window_spec = "PARTITION BY doc_id ORDER BY start, end DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    ranked = _select_earliest_source(passages).selectExpr(
        "*", f"max(end) OVER ({window_spec}) AS reached"
    )
    return ranked.where("reached IS NULL OR reached < end").drop("reached")


def _collect_removal_spans(persist: Materializer, passages: DataFrame) -> DataFrame:
    return persist(
        passages.groupBy("doc_id").agg(
            *named_columns(cuts="sort_array(collect_list(struct(start, end)))")
        )
    )


def _with_removal_spans(df: DataFrame, cuts: DataFrame) -> DataFrame:
    joined = df.join(cuts.hint("shuffle_hash"), "doc_id", "left")
    return joined.selectExpr("* EXCEPT (cuts)", "coalesce(cuts, array()) AS cuts")


def _is_removed(
    row: np.ndarray, start: np.ndarray, end: np.ndarray, cuts: pa.Array
) -> np.ndarray:
    """Return a mask of the spans contained in one of their row's removal spans. ``cuts`` must be sorted."""
    starts, ends = (
        parent_indices(list_lengths(cuts)) << 32 | as_numpy(field)
        for field in cuts.flatten().flatten()
    )
    running_max_end = np.append(-1, np.maximum.accumulate(ends))
    return (
        running_max_end[np.searchsorted(starts, row << 32 | start, "right")]
        >= row << 32 | end
    )


def _signature_intervals(
    length: int, ids: pa.Array, occurrences: pa.Array, cuts: pa.Array
) -> Columns:
    """Return each signature with its interval of start positions.

    A signature's minimum mark is the bitwise complement of the largest document id where it has not been removed.
    """
    windows = unpack_windows(occurrences)
    (_, first_start, _, last_start), doc_id = (
        unpack_positions(windows.places),
        as_numpy(ids)[windows.row],
    )
    mark = np.where(
        _is_removed(windows.row, first_start, last_start + length, cuts),
        np.iinfo(np.int64).max,
        ~doc_id,
    )
    return windows.signature, doc_id, first_start << 32 | last_start, mark


def _region_windows(
    length: int, least_votes: int, ids: pa.Array, occurrences: pa.Array, cuts: pa.Array
) -> Columns:
    """Return each region's distinct MinHashes, with its ``start << 32 | end`` and a mark of 0 if a window is open."""
    windows = unpack_windows(occurrences)
    (centre, low, high, _), doc_id = (
        unpack_positions(windows.places),
        as_numpy(ids)[windows.row],
    )
    is_closed = (windows.first_id >= doc_id) | _is_removed(
        windows.row, low, high + length, cuts
    )
    row, start, end = find_shared_spans(windows, length, least_votes)
    centres = windows.row << 32 | centre
    order = np.argsort(centres)
    start_idx, end_idx = (
        np.searchsorted(centres, row << 32 | position, sorter=order)
        for position in (start, end)
    )
    region = parent_indices(end_idx - start_idx)
    window = order[concat_ranges(start_idx, end_idx - start_idx)]
    key = (
        region << 32
        | as_numpy(pa.array(windows.min_hash).dictionary_encode().indices)[window]
    )
    order = np.argsort(2 * key + is_closed[window])
    distinct = order[run_start_mask(key[order])]
    region = region[distinct]
    window = window[distinct]
    return (
        windows.min_hash[window],
        doc_id[window],
        (start << 32 | end)[region],
        is_closed[window],
    )


def _extract_regions(ids: pa.Array, windows: pa.Array) -> Columns:
    row, _, region, _ = unpack_occurrences(windows, 3)
    _, first = np.unique(row << 32 | region >> 32, return_index=True)
    return ids.take(row[first]), region[first] >> 32, region[first] & _LOW_32_MASK


def _positional_shingles(
    size: int, ids: pa.Array, starts: pa.Array, texts: pa.Array
) -> Columns:
    """Return each shingle hash with its document id and its position, packed as ``region_start << 32 | offset``."""
    hashes, bounds = hash_ngrams(*word_keys(texts), size)
    row = parent_indices(np.diff(bounds))
    offset = concat_ranges(0, np.diff(bounds))
    return (
        hashes.view(np.int64),
        as_numpy(ids)[row],
        as_numpy(starts).astype(np.int64)[row] << 32 | offset,
    )


def _find_candidate_spans(
    row: np.ndarray, position: np.ndarray, likeness: JaccardSimilarity, length: int
) -> np.ndarray:
    """Return the (row, start, end) word spans that `Shingles.similar_parts` may match, given sorted shared positions."""
    is_chain_start = run_start_mask(row)
    is_chain_start[1:] |= np.diff(position) - 1 > MAX_GAP_WORDS * likeness.shingle_words
    chains = np.stack(
        [
            row[is_chain_start],
            position[is_chain_start],
            position[np.roll(is_chain_start, -1)] + likeness.shingle_words,
        ],
        axis=1,
    )
    has_enough_matches = (
        np.bincount(row)
        >= (length - likeness.shingle_words + 1) * likeness.percent // 100
    )
    return chains[
        has_enough_matches[chains[:, 0]] & (chains[:, 2] - chains[:, 1] >= length)
    ]


def _retained_word_mask(start: int, end: int, cuts: list[dict[str, int]]) -> np.ndarray:
    """Return a mask of the words from ``start`` to ``end`` that no removal span covers."""
    retained = np.ones(end - start, bool)
    for span in cuts:
        retained[max(span["start"] - start, 0) : max(span["end"] - start, 0)] = False
    return retained


def _prune_open_windows(
    likeness: JaccardSimilarity, length: int, *columns: pa.Array
) -> Columns:
    """Return each region's windows, closing them unless its duplicate shingles form a chain with a retained word."""
    ids, positions, windows, cuts = columns
    row, position = unpack_occurrences(positions, 1)
    encoded = pa.array(row << 32 | position >> 32).dictionary_encode()
    regions = as_numpy(encoded.dictionary)
    position = position & _LOW_32_MASK
    hits = np.sort(as_numpy(encoded.indices).astype(np.int64) << 32 | position)
    is_unresolved = np.zeros(len(regions), bool)
    for region_idx, start, end in _find_candidate_spans(
        hits >> 32, hits & _LOW_32_MASK, likeness, length
    ).tolist():
        doc_idx, offset = divmod(regions[region_idx], 1 << 32)
        is_unresolved[region_idx] |= _retained_word_mask(
            offset + start, offset + end, cuts[doc_idx].as_py()
        ).any()
    row, min_hash, region, mark = unpack_occurrences(windows, 3)
    is_open = (mark == 0) & np.isin(row << 32 | region >> 32, regions[is_unresolved])
    order = np.argsort(row << 32 | region >> 32)
    group_starts = np.flatnonzero(run_start_mask(row[order], region[order]))
    window_structs = pa.StructArray.from_arrays(
        [min_hash[order], is_open[order]], ["min_hash", "is_open"]
    )
    row = row[order[group_starts]]
    region = region[order[group_starts]]
    return (
        ids.take(row),
        region >> 32,
        region & _LOW_32_MASK,
        to_list_array(window_structs, np.append(group_starts, len(order))),
    )


class _RemainingWordMasks:
    """Per-tile bitmasks of the words in a region that have not been removed yet."""

    def __init__(self, retained: np.ndarray):
        initial_mask = int.from_bytes(
            np.packbits(retained, bitorder="little"), "little"
        )
        self._stays = defaultdict(lambda: initial_mask)

    def cut(self, start: int, end: int, tiles: Iterable[int]) -> list[int]:
        """Clear the word range in each tile's mask and return the tiles whose mask changed."""
        span_mask = (1 << end) - (1 << start)
        tile_masks = self._stays
        tiles = [tile for tile in tiles if tile_masks[tile] & span_mask]
        for tile in tiles:
            tile_masks[tile] &= ~span_mask
        return tiles


def _search_bundle(
    likeness: JaccardSimilarity, length: int, schema: pa.Schema, bundle: pa.Table
) -> pa.Table:
    """Match each tile's open regions against its sources, earliest first, and return passages that remove more words.

    Each pair of regions is compared only once, regardless of how many tiles they share.
    """
    bundle = bundle.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids, starts, ends = (bundle[name].to_pylist() for name in _DUPLICATE_COLUMNS)
    texts, query_families, source_tiles = (
        bundle[name].combine_chunks() for name in ("text", "asks", "serves")
    )
    shingles = Shingles(texts, likeness, length)
    tile_fields = [*map(as_numpy, source_tiles.flatten().flatten())]
    tile_bounds = lengths_to_bounds(list_lengths(source_tiles))

    @cache
    def get_tile_by_family(source: int) -> dict[int, int]:
        source_slice = slice(tile_bounds[source], tile_bounds[source + 1])
        return dict(
            zip(*(field[source_slice].tolist() for field in tile_fields), strict=True)
        )

    def iter_passages(query: int, matches: Iterator[tuple]) -> Iterator[tuple]:
        families = set(as_numpy(query_families[query].values).tolist())
        query_offset = starts[query]
        remaining_words = _RemainingWordMasks(retained[query])
        for pair, start, end, source_start, source_end, similarity in matches:
            source = int(sources[pair])
            tile_by_family = get_tile_by_family(source)
            source_offset = starts[source]
            if tiles := remaining_words.cut(
                start, end, map(tile_by_family.get, tile_by_family.keys() & families)
            ):
                source_span = (
                    ids[source],
                    source_offset + source_start,
                    source_offset + source_end,
                )
                yield ids[
                    query
                ], query_offset + start, query_offset + end, *source_span, similarity, query_offset, source_offset, tiles

    retained = {}
    bounds = shingles.bounds
    has_retained_word = np.zeros(len(shingles.codes), bool)
    for query in np.flatnonzero(list_lengths(query_families)).tolist():
        retained[query] = _retained_word_mask(
            starts[query], ends[query], bundle["cuts"][query].as_py()
        )
        retained_cumsum = lengths_to_bounds(retained[query])
        shingle_count = bounds[query + 1] - bounds[query]
        has_retained_word[bounds[query] : bounds[query + 1]] = (
            retained_cumsum[:shingle_count]
            < retained_cumsum[likeness.shingle_words :][:shingle_count]
        )
    target_positions = np.flatnonzero(has_retained_word)
    queries, sources = shingles.chained_pairs(
        _candidate_source_masks(
            as_numpy(bundle["doc_id"]), query_families, source_tiles
        ),
        target_positions,
    )
    matches_by_query = groupby(
        shingles.similar_parts(queries, sources, target_positions),
        lambda match: queries[match[0]],
    )
    passages = (
        passage
        for query, matches in matches_by_query
        for passage in iter_passages(query, matches)
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in passages], schema
    )


def _candidate_source_masks(
    ids: np.ndarray, query_families: pa.Array, source_tiles: pa.Array
) -> Iterator[np.ndarray]:
    """For each batch of 64 sources, yield each region's bitmask of the earlier sources in a family that it queries."""
    encoded = pa.concat_arrays(
        [query_families.flatten(), source_tiles.flatten().field(0)]
    ).dictionary_encode()
    query_bounds = lengths_to_bounds(list_lengths(query_families))
    queries = np.flatnonzero(list_lengths(query_families))
    query_codes, source_codes = np.split(as_numpy(encoded.indices), query_bounds[-1:])
    source = parent_indices(list_lengths(source_tiles))
    earlier_count = np.searchsorted(ids, ids[queries])
    low_bit_masks = np.append(SOURCE_BITS - 1, ~np.uint64(0))
    for batch_start in range(0, len(ids), len(SOURCE_BITS)):
        batch = slice(
            *np.searchsorted(source, [batch_start, batch_start + len(SOURCE_BITS)])
        )
        family_masks = np.zeros(len(encoded.dictionary), np.uint64)
        candidate_masks = np.zeros(len(ids), np.uint64)
        np.bitwise_or.at(
            family_masks, source_codes[batch], SOURCE_BITS[source[batch] - batch_start]
        )
        earlier_masks = low_bit_masks.take(earlier_count - batch_start, mode="clip")
        candidate_masks[queries] = (
            np.bitwise_or.reduceat(family_masks[query_codes], query_bounds[queries])
            & earlier_masks
        )
        yield candidate_masks


def _merge_tile_matches(*columns: pa.Array) -> Columns:
    """Merge each region's matches across all bundles of a tile, keeping those that still remove additional words."""
    passages = {
        name: [] for name in (*_DUPLICATE_COLUMNS, *_SOURCE_COLUMNS, "similarity")
    }
    for values in zip(*columns, strict=True):
        doc_id, region, matches, cuts = (value.as_py() for value in values)
        remaining_words = _RemainingWordMasks(
            _retained_word_mask(region, max(match["end"] for match in matches), cuts)
        )
        for passage in matches:
            if remaining_words.cut(
                passage["start"] - region, passage["end"] - region, passage["tiles"]
            ):
                passage["doc_id"] = doc_id
                for name, column in passages.items():
                    column.append(passage[name])
    return list(passages.values())


def _window_hashes(
    length: int, ids: pa.Array, texts: pa.Array, intervals: pa.Array
) -> Columns:
    """Hash the window of ``length`` words at every start position in the intervals."""
    row, signature, starts = unpack_occurrences(intervals, 2)
    order = np.lexsort([signature, starts, row])
    distinct = order[run_start_mask(row[order], starts[order], signature[order])]
    row, signature, first_start, last_start = (
        row[distinct],
        signature[distinct],
        *np.divmod(starts[distinct], 1 << 32),
    )
    interval = parent_indices(last_start - first_start + 1)
    start = concat_ranges(first_start, last_start - first_start + 1)
    row = row[interval]
    words, bounds = word_keys(texts)
    in_bounds = start + length <= np.diff(bounds)[row]
    interval = interval[in_bounds]
    start = start[in_bounds]
    row = row[in_bounds]
    window_hash = np.zeros(len(start), np.uint64)
    first_word = bounds[row] + start
    for offset in range(length):
        window_hash = window_hash * GOLDEN + words[first_word + offset]
    return signature[interval], window_hash.view(np.int64), ids.take(row), start


def _positional_window_hashes(
    signatures: pa.Array, wordings: pa.Array, ids: pa.Array, starts: pa.Array
) -> Columns:
    """Return each window's hash key, its document id, and its start packed above the low 32 bits of its signature.

    The signature bits distinguish true duplicates from key collisions.
    """
    signature = as_numpy(signatures)
    start = as_numpy(starts).astype(np.int64)
    return (
        as_numpy(wordings) + signature,
        as_numpy(ids),
        start << 32 | signature & _LOW_32_MASK,
    )


def _select_covering_duplicates(
    length: int, ids: pa.Array, repeats: pa.Array, cuts: pa.Array
) -> Columns:
    """From each run of duplicate windows not yet removed, select the first, the last and enough others to cover it."""
    row, position, source_id, source_position = unpack_occurrences(repeats, 3)
    start = position >> 32
    selected = np.flatnonzero(~_is_removed(row, start, start + length, cuts))
    selected = selected[np.lexsort([start[selected], row[selected]])]
    is_consecutive = (
        np.diff(row[selected] << 32 | start[selected], prepend=-2, append=-2) == 1
    )
    selected = selected[
        ~(is_consecutive[:-1] & is_consecutive[1:]) | (start[selected] % length == 0)
    ]
    duplicate_start = start[selected]
    source_start = source_position[selected] >> 32
    return (
        ids.take(row[selected]),
        duplicate_start,
        duplicate_start + length,
        source_id[selected],
        source_start,
        source_start + length,
        np.ones(len(selected)),
    )


def _extract_excerpts(
    persist: Materializer, stretches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Extract the ``text`` of each distinct span, tokenizing each document only once."""
    spans_by_doc = stretches.groupBy("doc_id").agg(
        *named_columns(wanted="collect_set(struct(start, end))")
    )
    docs_with_spans = join_findings(texts, persist(spans_by_doc)).groupBy("doc_id")
    docs_with_spans = docs_with_spans.agg(
        *named_columns(texts="collect_set(text)", wanted="first(wanted)")
    )
    return persist(
        map_chunks(
            docs_with_spans,
            _slice_word_spans,
            "doc_id BIGINT, start INT, end INT, text STRING",
        )
    )


def _slice_word_spans(ids: pa.Array, texts: pa.Array, stretches: pa.Array) -> Columns:
    """Join each span's words with single spaces. If a document has several texts, keep the excerpt that sorts last."""
    doc_idx = parent_indices(list_lengths(texts))
    tokens = pc.ascii_split_whitespace(texts.flatten())
    stretches = stretches.take(doc_idx)
    words = tokens.flatten()
    is_word = as_numpy(pc.binary_length(words)) > 0
    text_idx = parent_indices(list_lengths(stretches))
    bounds = lengths_to_bounds(is_word)[as_numpy(tokens.offsets)]
    start, end = map(as_numpy, stretches.flatten().flatten())
    start_idx, end_idx = (
        np.minimum(bounds[text_idx] + position, bounds[text_idx + 1])
        for position in (start, end)
    )
    span_words = to_list_array(
        words.take(
            np.flatnonzero(is_word)[concat_ranges(start_idx, end_idx - start_idx)]
        ),
        lengths_to_bounds(end_idx - start_idx),
    )
    excerpts = pa.table(
        [ids.take(doc_idx[text_idx]), start, end, pc.binary_join(span_words, " ")],
        [*_DUPLICATE_COLUMNS, "text"],
    )
    deduplicated = excerpts.group_by(_DUPLICATE_COLUMNS, use_threads=False).aggregate(
        [("text", "max")]
    )
    return [
        deduplicated[name].combine_chunks()
        for name in (*_DUPLICATE_COLUMNS, "text_max")
    ]


def _verify_candidates(
    likeness: JaccardSimilarity,
    least_words: int,
    ids: pa.Array,
    starts: pa.Array,
    texts: pa.Array,
    source_ids: pa.Array,
    source_starts: pa.Array,
    source_texts: pa.Array,
) -> Columns:
    shingles = Shingles(pa.concat_arrays([texts, source_texts]), likeness, least_words)
    rows = np.arange(len(texts))
    *positions, similarity = (
        np.array(list(shingles.similar_parts(rows, len(rows) + rows))).reshape(-1, 6).T
    )
    row, start, end, source_start, source_end = np.array(positions, np.int64)
    query_offset = as_numpy(starts)[row]
    source_offset = as_numpy(source_starts)[row]
    duplicate_spans = ids.take(row), query_offset + start, query_offset + end
    return (
        *duplicate_spans,
        source_ids.take(row),
        source_offset + source_start,
        source_offset + source_end,
        similarity,
    )
