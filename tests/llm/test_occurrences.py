from collections import defaultdict

import numpy as np

from tillstream.llm.chunks import as_numpy
from tillstream.llm.grouping import workspace
from tillstream.llm.occurrences import group_by_document, unpack_occurrences


def test_aggregates_are_global_for_keys_spanning_multiple_ranges(spark):
    key = "IF(id % 3 = 0, xxhash64(id % 100003), id % 5 - 2)"
    input_df = (
        spark.range(200_000)
        .selectExpr(key, "xxhash64(id) % 900", "id % 77", "xxhash64(id, 1)")
        .toDF(*"abcd")
    )
    occurrences_by_key = defaultdict(list)
    for key, *values in zip(*input_df.toArrow().to_pydict().values(), strict=True):
        occurrences_by_key[key].append(values)
    expected = []
    for key, occurrences in occurrences_by_key.items():
        aggregates = (
            *min(occurrences)[:2],
            min(mark for *_, mark in occurrences),
            len(occurrences),
        )
        expected += [
            (doc_id, key, position, *aggregates)
            for doc_id, position, _ in occurrences
            if len(occurrences) > 1
        ]

    def columns_to_numpy(*columns):
        return list(map(as_numpy, columns))

    fields = ["key", "place", "first_id", "first_place", "least_mark", "count"]
    with workspace(spark) as materialize:
        result = group_by_document(
            materialize,
            input_df,
            columns_to_numpy,
            lambda stats: stats["count"] > 1,
            fields,
            range_size=1 << 14,
        ).toArrow()
    row_indices, *columns = unpack_occurrences(
        result["occurrences"].combine_chunks(), len(fields)
    )
    assert sorted(
        map(
            tuple,
            np.stack(
                [as_numpy(result["doc_id"])[row_indices], *columns], axis=1
            ).tolist(),
        )
    ) == sorted(expected)
