"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import (
    licenses,
    line_dedup,
    minhash,
    packing,
    passage_dedup,
    piece_codec,
    quality,
    token_counts,
    toxicity,
    vector_search,
)
from tillstream.llm.piece_model import tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and SHA-256 digests of the ids and decoded text."""
    return piece_codec.round_trip(
        documents(spark, sf_dir), tokenizer_path(PIECE_MODEL)
    ).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding self-matches."""
    vectors = vector_search.to_integer_vectors(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    )
    return vector_search.top_k(
        vector_search.build_approximation_index(vectors),
        vectors.filter("vec_id % 50 = 0"),
        k=5,
    )


EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each text and report how many lines were removed."""
    deduped_df = line_dedup.dedup_lines(
        documents(spark, sf_dir).select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
        "text",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base counts, filtering decision and quality probability."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.assess_quality(documents(spark, sf_dir))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


QUALITY_BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[first:first + 2] FOR first IN range(1, len(words) - 1)]) AS run
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the SentencePiece vocabulary."""
    return token_counts.count_tokens(
        documents(spark, sf_dir),
        token_counts.unigram_scores(tokenizer_path(PIECE_MODEL)),
    )


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return minhash.find_near_duplicates(
        documents(spark, sf_dir), shingle_words=3, percent=85
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document and report what was removed."""
    deduped_df = passage_dedup.dedup_passages(
        documents(spark, sf_dir).select("doc_id", "text")
    )
    source_ids_expr = "sort_array(array_distinct(passages.source_id)) AS source_doc_ids"
    return deduped_df.selectExpr(
        "doc_id", "removed_words", source_ids_expr, "passages", "text"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the texts and labels of a 20% holdout set from training."""
    docs = documents(spark, sf_dir)
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        f"NOT ({is_held_out})"
    )
    # Non-toxic labels are only used to estimate the class prior, not as training labels.
    (class_prior,) = labels.selectExpr("coalesce(avg(toxic), 0)").first()
    model = toxicity.train(
        docs.filter(f"NOT ({is_held_out})"), labels.filter("toxic = 1"), class_prior
    )
    return toxicity.score(docs, model).selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", "predicted"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences, returning each piece's position and a checksum of its ids."""
    pieces = packing.tokenize_and_split(
        documents(spark, sf_dir), tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )
