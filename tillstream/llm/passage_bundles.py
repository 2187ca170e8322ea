"""Partition text regions into size-bounded *bundles*, co-locating each with earlier regions that share a min-hash.

Regions that share a min-hash form a candidate cluster (``family``). All of them are sources, split into *tiles* of
about one block each, and the open ones are also queries. Near-duplicates produce hundreds of clusters that differ in
only a few members, and searching each separately would compare the same pairs repeatedly. Clusters with mostly the same
regions therefore share a *label*. A label that is too large for one bundle becomes a grid of bundles, with its query
regions hash-partitioned into rows and its sources into columns.
"""

from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.llm.grouping import Materializer
from tillstream.operators.skew import salted_join

_REGION_COLUMNS = ["doc_id", "start", "end", "weight"]
# A bundle holds about this many blocks of query regions, and as many blocks of sources.
_BUNDLE_BLOCKS = 4
_SHUFFLE_COST_SQL = "IF(columns = 1, serving, asking * columns + serving * rows)"


def assign_bundles(
    materializer: Materializer, members: DataFrame, block_bytes: int
) -> DataFrame:
    """Return one row per region and ``bundle``, with the clusters it queries (``asks``) and its source tiles (``serves``).

    ``members`` has one row per region and ``min_hash``, with the region's ``weight`` and ``is_open`` flag.
    """
    side_bytes = _BUNDLE_BLOCKS * block_bytes
    weight_aggs = named_columns(
        asking="sum(IF(is_open, weight, 0))", serving="sum(weight)"
    )
    num_splits_sql = (
        f"IF(serving > {2 * side_bytes}, ceil({{}} / {side_bytes}), 1)".format
    )
    grid_dims = named_columns(
        rows=num_splits_sql("asking"), columns=num_splits_sql("serving")
    )

    cluster_aggs = named_columns(
        family="bit_xor(xxhash64(doc_id, start, end, is_open))",
        label="min(xxhash64(doc_id, start))",
        last_id="max(IF(is_open, doc_id, NULL))",
    )
    queried_hashes = (
        members.groupBy("min_hash")
        .agg(*cluster_aggs, *weight_aggs)
        .filter("asking > 0")
    )
    # Deduplicate clusters, since the min-hashes of a long passage repeatedly group the same regions.
    clusters = materializer(
        queried_hashes.dropDuplicates(["family"]).select("*", *grid_dims)
    )
    tile_sql = f"xxhash64(family, pmod(xxhash64(doc_id, start), ceil(serving / {block_bytes}))) AS tile"
    # Label propagation: each region votes for its clusters' most common label, and each cluster takes its top vote.
    region_votes = materializer(
        salted_join(members, clusters, ["min_hash"], "doc_id")
        .filter("doc_id <= last_id")
        .selectExpr(
            *_REGION_COLUMNS,
            "is_open",
            "family",
            tile_sql,
            "mode(label, true) OVER (PARTITION BY doc_id, start) AS vote",
        )
    )
    vote_counts = region_votes.groupBy("family", "vote").count()
    labels = vote_counts.groupBy("family").agg(
        *named_columns(label="max_by(vote, struct(count, vote))")
    )
    clusters = materializer(clusters.drop("label").join(labels, "family"))
    memberships = salted_join(
        region_votes,
        clusters.select("family", "label", "rows", "columns"),
        ["family"],
        "doc_id",
    )
    regions = materializer(_group_by_region(memberships, "label"))

    # Split a label whose clusters overlap so little that one grid would shuffle more than processing them separately.
    num_parts_sql = f"ceil(sum(IF(columns = 1, serving, 0)) / {2 * side_bytes})"
    split_costs = clusters.groupBy("label").agg(
        *named_columns(apart=f"sum({_SHUFFLE_COST_SQL})", parts=num_parts_sql)
    )
    grids = (
        regions.groupBy("label")
        .agg(*weight_aggs)
        .select("*", *grid_dims)
        .join(split_costs, "label")
    )
    grids = grids.selectExpr(
        "label", "rows", "columns", "parts", f"{_SHUFFLE_COST_SQL} <= apart AS as_one"
    )
    regions = materializer(salted_join(regions, grids, ["label"], "doc_id"))
    memberships = regions.filter("NOT as_one").selectExpr(
        *_REGION_COLUMNS, "label", "parts", "inline(seats)"
    )
    split_label_sql = (
        "IF(columns > 1, family, xxhash64(label, pmod(family, parts))) AS label"
    )
    split_regions = _group_by_region(
        memberships.selectExpr("* EXCEPT (label)", split_label_sql),
        "label",
        "rows",
        "columns",
    )
    return materializer(
        _assign_grid_cells(
            regions.filter("as_one").select(split_regions.columns).union(split_regions)
        )
    )


def _group_by_region(memberships: DataFrame, *keys: str) -> DataFrame:
    aggs = named_columns(
        seats="collect_list(struct(family, tile, is_open, rows, columns))",
        is_open="max(is_open)",
    )
    return (
        memberships.repartition("label", "doc_id")
        .groupBy(*keys, *_REGION_COLUMNS)
        .agg(*aggs)
    )


def _assign_grid_cells(regions: DataFrame) -> DataFrame:
    """Replicate each region across its grid column as a source and, if it is open, across its grid row as a query."""
    column_cells_sql = (
        "transform(sequence(0L, rows - 1), other -> other * columns + column)"
    )
    row_cells_sql = (
        "IF(is_open, sequence(row * columns, (row + 1) * columns - 1), array())"
    )
    bundle_cols = named_columns(
        bundle="xxhash64(label, cell)",
        asks="IF(cell DIV columns = row, filter(seats, seat -> seat.is_open).family, array())",
        serves="IF(cell % columns = column, transform(seats, seat -> struct(seat.family, seat.tile)), array())",
    )
    grid_coords = named_columns(
        row="pmod(hash(doc_id, start), rows)",
        column="pmod(xxhash64(doc_id, start), columns)",
    )
    cells = regions.select("*", *grid_coords).selectExpr(
        "*", f"explode(array_union({column_cells_sql}, {row_cells_sql})) AS cell"
    )
    return cells.select(*_REGION_COLUMNS, *bundle_cols)
