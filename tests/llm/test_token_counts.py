import math
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.rows import collect_sorted_tuples
from tillstream.llm import queries, token_counts


def viterbi(
    text: str | None, scores: dict[str, float], unknown_score: float
) -> tuple[int, float]:
    """Return the best segmentation's token count and log probability, without pre-tokenization or a trie."""
    text = f" {text}".replace("▁", " ") if text else ""
    best = [(0, 0.0)]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 16, 0), end) if text[start:end] in scores
        ]
        paths = [
            (best[start][0] + 1, best[start][1] + scores[text[start:end]])
            for start in starts
        ]
        if text[end - 1] not in scores:
            paths.append(
                (best[-1][0] + len(text[end - 1].encode()), best[-1][1] + unknown_score)
            )
        best.append(max(paths, key=lambda path: path[1]))
    return best[-1]


@pytest.fixture(scope="module")
def scores(piece_model_path) -> dict[str, float]:
    return token_counts.unigram_scores(piece_model_path)


def assert_best_paths(result_df, texts: dict, scores: dict[str, float]) -> None:
    unknown_score = min(scores.values()) - token_counts.UNKNOWN_PENALTY
    expected = [
        (doc_id, *viterbi(text, scores, unknown_score))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_tokens", "log_probability")[
            : len(texts)
        ]
        == expected
    )


def test_counts_match_reference_viterbi(spark, scores):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 700,
        "a" * 5_000,
        generate_text(1, 500).replace(" ", ""),
        generate_text(2, 5_000),
    ]
    assert_best_paths(
        token_counts.count_tokens(create_documents_df(spark, texts), scores),
        dict(enumerate(texts)),
        scores,
    )


def test_counts_match_reference_viterbi_on_realistic_corpus(
    spark, scores, shop_folder, sample_texts
):
    assert_best_paths(
        queries.unigram_token_counts(spark, shop_folder),
        dict(list(sample_texts.items())[:100]),
        scores,
    )


def test_counts_match_sentencepiece_unigram_encoder(
    spark, scores, piece_model_path, sample_texts, tmp_path
):
    model_bytes = bytearray(Path(piece_model_path).read_bytes())
    offset = 0
    for piece, score in scores.items():
        # In the model file, each piece's score follows its text and this protobuf tag.
        score_prefix = piece.replace(" ", "▁").encode() + b"\x15"
        offset = model_bytes.index(score_prefix, offset) + len(score_prefix) + 4
        model_bytes[offset - 4 : offset] = struct.pack("<f", score)
    # The appended bytes set the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(model_bytes + b"\x12\x02\x18\x01")

    texts = sorted(
        {word for text in list(sample_texts.values())[:8] for word in text.split()}
    )
    result_df = token_counts.count_tokens(
        create_documents_df(spark, texts), token_counts.unigram_scores(str(path))
    )
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert collect_sorted_tuples(result_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, expected))
    )


def test_segmentation_ties_prefer_longer_last_piece(spark):
    tied_scores = {" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0}
    docs_df = create_documents_df(spark, ["ab ab", "ab ab", "é"], ids=[3, 3, None])
    assert collect_sorted_tuples(token_counts.count_tokens(docs_df, tied_scores)) == [
        (None, 1, 3, -13.0),
        *[(3, 2, 4, -6.0)] * 2,
    ]
    assert token_counts.count_tokens(
        create_documents_df(spark, []), tied_scores
    ).isEmpty()
    assert collect_sorted_tuples(
        token_counts.count_tokens(create_documents_df(spark, [None]), tied_scores)
    ) == [(0, 0, 0, 0.0)]


def test_trie_shares_nodes_for_common_prefixes():
    strings = ["tea", "to", "te", "ten", "inn"]
    trie = token_counts.build_trie(pa.array(strings))

    def get_prefix(node: int) -> str:
        return get_prefix(trie.parent[node]) + chr(trie.point[node]) if node else ""

    assert [get_prefix(node) for node in range(len(trie.parent))] == [
        "",
        "i",
        "t",
        "in",
        "te",
        "to",
        "inn",
        "tea",
        "ten",
    ]
    assert list(map(get_prefix, trie.terminals)) == strings


def test_ranks_convert_to_normalized_log_probabilities(scores):
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert scores[" the"] > scores[" theory"]
