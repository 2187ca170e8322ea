"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_df

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti ción ü ço".split()

# Column names that the operators use internally. Every test corpus includes them to catch name collisions.
CONFLICTING_COLUMN_NAMES = "node first doc kept score words place item items cuts line_nos size count ids length original".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "x",
    "  Two  spaces, a\ttab and\r\nlines ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "\x00nul ▁mark ▁ \ufffd <s></s> <unk> <0x41> <|endoftext|>",
    "日本語のテキスト 😀👍🏽 e\u0301 \u0301 İSTANBUL ΟΔΟΣ ß ﬁ it's 'LL 12345",
]


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with ids starting at 0 unless ``ids`` is given."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    df = create_df(
        spark,
        "doc_id BIGINT, text STRING",
        ({"doc_id": doc_id, "text": text} for doc_id, text in pairs),
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3, "doc_id")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders that depend only on the position."""
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def brute_force_components[K: Hashable, V](
    items: Mapping[K, V], has_edge: Callable[[V, V], bool]
) -> dict[K, K]:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    return components_from_edges(
        list(items),
        [(a, b) for a, b in combinations(items, 2) if has_edge(items[a], items[b])],
    )


def components_from_edges[K: Hashable](
    nodes: Sequence[K], edges: Iterable[tuple[K, K]]
) -> dict[K, K]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
