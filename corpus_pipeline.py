"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
checkpointed to shared storage, so losing an executor never requires recomputing more than one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, length, struct

from tillstream.llm import line_dedup, minhash, packing, passage_dedup, quality
from tillstream.llm.grouping import workspace
from tillstream.llm.piece_model import tokenizer_path
from tillstream.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER, documents
from tillstream.llm.texts import SPACE
from tillstream.scratch import materialize
from tillstream.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts.

    Rows with a null id are also dropped. Rows that share an id are kept only if all of them pass.
    """
    keep_flags = (
        quality.assess_quality(docs).groupBy("doc_id").agg(every("kept").alias("kept"))
    )
    return _filter_kept_documents(docs, keep_flags)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents with no words left."""
    return _apply_text_transform(docs, line_dedup.dedup_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of documents that share an id or 80% of their five-word shingles."""
    deduped = _filter_kept_documents(docs, minhash.find_near_duplicates(docs)).select(
        "doc_id", struct("*").alias("doc")
    )
    ranked = deduped.selectExpr(
        "doc",
        "row_number() OVER (PARTITION BY doc_id ORDER BY doc.text DESC) AS copy_no",
    )
    return ranked.filter("copy_no = 1").select("doc.*")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents with no words left."""
    return _apply_text_transform(docs, passage_dedup.dedup_passages)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, assigning each piece a position in a 4096-token sequence.

    See `packing.assemble_sequences`.
    """
    return packing.pack_pieces(
        packing.tokenize_and_split(
            docs, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
        )
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run_pipeline(build_session("corpus pipeline"), args.folder)
    ).write.parquet(args.output)


def _filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    kept_ids = keep_flags.filter("kept").select("doc_id").hint("shuffle_hash")
    return docs.join(kept_ids, docs["doc_id"] == kept_ids["doc_id"], "left_semi")


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and drop blank documents, preserving the schema and updating ``n_chars`` if present."""
    cleaned = transform(docs.select("doc_id", "text", struct("*").alias("original")))
    doc = col("original").withField("text", col("remaining"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length("remaining").cast(docs.schema["n_chars"].dataType)
        )
    # Filter inside a generator so that Catalyst does not evaluate the transform again for the predicate.
    non_blank_expr = (
        f"explode(filter(array(text), rest -> rest RLIKE r'[^{SPACE}]')) AS remaining"
    )
    return (
        cleaned.selectExpr("original", non_blank_expr)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


if __name__ == "__main__":
    main()
