"""Detect licence texts and notices by word bigram similarity, using only DataFrame functions.

Each sentence, line and paragraph, as well as the full text, is compared with the templates using the Dice coefficient
of their bigram sets, 2 |A & B| / (|A| + |B|). The coefficient can reach a threshold t only if |A| lies between
|B| t / (2 - t) and |B| (2 - t) / t, so set size is used as the join key to limit each passage to a few candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tillstream.functions.sql import literal, named_columns
from tillstream.llm.license_templates import TEMPLATES
from tillstream.llm.texts import select_ids_and_texts, sql_let

# Matches a lowercase copyright statement up to the end of its sentence. The year and holder are not part of a licence.
COPYRIGHT = r"(copyright +(\(c\) *|© *)?|© *)[0-9]{4}[^.\n]*"
# Matches a line without letters or digits, which ends a paragraph even inside a comment block.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
SENTENCE_BREAK = r"[.!?] +|\n"
WORD = r"[\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return the best-matching ``license``, its ``dice`` score and a sorted list of all ``licenses`` per ``doc_id``.

    See `find_license_matches`. Ties are broken by ascending licence name. Documents without a match, including those
    with null or empty text, get nulls and an empty list. Rows with the same id are treated as one document, as are all
    rows with a null id.
    """
    defaults = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(NULL) AS license", "double(NULL) AS dice"
    )
    return (
        find_license_matches(docs, templates, percent)
        .select(defaults.columns)
        .union(defaults)
        .groupBy("doc_id")
        .agg(
            *_best_match_columns(),
            *named_columns(licenses="sort_array(collect_set(license))"),
        )
    )


def find_license_matches(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return the best ``license`` and its ``dice`` score for each distinct normalised ``passage`` of a ``doc_id``.

    Only passages that reach the ``percent`` threshold are returned. ``templates`` holds (licence, text) pairs, which
    are broadcast; their size is independent of the data. Matching ignores case, punctuation, the spelling "licence"
    versus "license", and copyright statements.
    """
    if not templates or not 0 < percent <= 100:
        raise ValueError("give at least one template, and a percentage from 1 to 100")
    values_sql = ", ".join(
        f"({literal(name)}, {literal(text)})" for name, text in templates
    )
    size_bounds_sql = f"int(ceil(size * {percent} / {200 - percent})), int(size * {200 - percent} DIV {percent})"
    templates_by_size = (
        docs.sparkSession.sql(f"VALUES {values_sql} AS templates(license, text)")
        .select(
            "license", *named_columns(template=_bigram_hashes(_normalise_text("text")))
        )
        .selectExpr("*", "size(template) AS size")
        .filter("size > 0")
        .selectExpr(
            "license", "template", f"explode(sequence({size_bounds_sql})) AS size"
        )
    )
    splits_sql = ", ".join(
        f"split(text, {literal(pattern)})"
        for pattern in (SENTENCE_BREAK, r"\n", PARAGRAPH_BREAK)
    )
    passages_sql = f"array_distinct(concat({splits_sql}, array(text)))"
    passages = (
        select_ids_and_texts(docs)
        .selectExpr(
            "doc_id",
            f"explode({sql_let('text', _normalise_text('text'), passages_sql)}) AS passage",
        )
        # Wrap the bigrams in a generator so they are computed once, not in every predicate that references them.
        .selectExpr("*", f"explode(array({_bigram_hashes('passage')})) AS bigrams")
        .selectExpr("*", "size(bigrams) AS size")
    )
    return (
        passages.join(broadcast(templates_by_size), "size")
        .selectExpr(
            "*",
            "size(array_intersect(bigrams, template)) AS shared",
            "size + size(template) AS sizes",
        )
        .filter(f"200 * shared >= {percent} * sizes")
        .selectExpr("doc_id", "passage", "license", "2 * shared / sizes AS dice")
        .groupBy("doc_id", "passage")
        .agg(*_best_match_columns())
    )


def _best_match_columns() -> list[Column]:
    return named_columns(
        license="min_by(license, struct(-dice, license)) FILTER (WHERE dice IS NOT NULL)",
        dice="max(dice)",
    )


def _normalise_text(text_sql: str) -> str:
    return f"regexp_replace(replace(lower({text_sql}), 'licenc', 'licens'), {literal(COPYRIGHT)}, '')"


def _bigram_hashes(text_sql: str) -> str:
    """Return a SQL expression for the distinct 64-bit hashes of a text's word bigrams."""
    hashes_sql = "transform(slice(words, 2, size(words)), (word, place) -> xxhash64(words[place], word))"
    return sql_let(
        "words",
        f"regexp_extract_all({text_sql}, {literal(WORD)}, 0)",
        f"array_distinct({hashes_sql})",
    )
