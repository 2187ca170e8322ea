import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, replace_words, generate_text
from tests.rows import collect_sorted_tuples
from tillstream.scratch import materialize


def wrap_lines(text: str, width: int) -> str:
    """Wrap the text at ``width`` words per line so that line deduplication does not treat it as a duplicate."""
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def test_each_stage_removes_expected_content_and_preserves_schema(
    spark, word_tokenizer_path
):
    article = generate_text(1, 300)
    footer = generate_text(2, 12)
    passage = generate_text(3, 70)
    texts = {
        0: f"{article}.\n{footer}.",
        1: f"{generate_text(4, 90)} {passage} own.\n{footer}.",
        2: f"{article}.",
        3: wrap_lines(replace_words(article, 100), 40),
        4: f"{generate_text(5, 90)} mine {passage} end.",
        5: generate_text(6, 90).replace(" ", " | "),
        6: "Too short.",
        7: None,
        None: f"{generate_text(7, 90)}.",
    }
    docs = create_documents_df(
        spark, [*texts.values(), texts[4]], ids=[*texts, 4]
    ).selectExpr("*", "0L AS n_chars", "1 AS `a.b`")
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 4],
        [0, 1, 3, 4, 4],
        [0, 1, 4],
        [0, 1, 4],
    ]

    expected_texts = {
        0: texts[0],
        1: f"{generate_text(4, 90)} {passage} own.",
        4: f"{generate_text(5, 90)} mine end.",
    }
    assert collect_sorted_tuples(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    for doc_id, token_ids, sequence_id in collect_sorted_tuples(
        packing_stage(spark, docs, ""), "doc_id", "ids", "sequence_id"
    ):
        assert (np.frombuffer(token_ids, "<u4").tolist(), sequence_id) == (
            [*tokenizer.encode(expected_texts.pop(doc_id)).ids, 1],
            0,
        )
    assert not expected_texts


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()


def test_deduplicates_sample_corpus_and_retains_most_documents(
    spark, shop_folder, sample_texts
):
    kept_ids = [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run_pipeline(spark, shop_folder).filter("piece = 0"),
            "doc_id",
        )
    ]
    assert (
        len({sample_texts[doc_id] for doc_id in kept_ids})
        == len(kept_ids)
        > 0.65 * len(sample_texts)
    )
