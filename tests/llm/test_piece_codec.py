import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.rows import create_df, collect_sorted_tuples
from tillstream.llm import piece_codec, queries
from tillstream.llm.arrays import lengths_to_bounds
from tillstream.llm.chunks import to_list_array
from tillstream.llm.piece_model import read_model

LONG_TEXTS = [
    " " * 30_001,
    "a" * 50_001,
    "=-" * 9_000,
    generate_text(1, 5_000).replace(" ", ""),
    generate_text(2, 30_000),
]


@pytest.fixture(scope="module")
def library(piece_model_path):
    return sentencepiece.SentencePieceProcessor(
        model_file=piece_model_path, add_bos=True, add_eos=True
    )


def test_encode_and_decode_match_sentencepiece(spark, library, piece_model_path):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, *(" " * count + "a" for count in range(40))]
    encoded_df = piece_codec.encode(create_documents_df(spark, texts), piece_model_path)
    expected = [library.encode(text or "") for text in texts]
    assert collect_sorted_tuples(encoded_df) == list(enumerate(expected))
    assert collect_sorted_tuples(
        piece_codec.decode(encoded_df, piece_model_path)
    ) == list(enumerate(library.decode(expected)))


def test_encoder_matches_sentencepiece_on_arbitrary_text(library, piece_model_path):
    encoder = piece_codec.Encoder(read_model(piece_model_path))

    @settings(max_examples=300)
    @given(st.lists(st.text() | st.text("the r▁\n=-.", max_size=60), min_size=1))
    def check(texts):
        assert to_list_array(
            *encoder.encode(pa.array(texts), markers=True)
        ).to_pylist() == library.encode(texts)

    check()


def test_decoder_matches_sentencepiece_on_arbitrary_ids(library, piece_model_path):
    decoder = piece_codec.Decoder(read_model(piece_model_path))
    edge_case_ids = [
        0,
        1,
        2,
        *map(
            library.piece_to_id,
            ["▁", "▁▁", "▁the", "<0x20>", "<0xC3>", "<0xA9>", "<0xE2>", "<0x82>"],
        ),
    ]

    @settings(max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_case_ids) | st.integers(0, 31_999)),
            min_size=1,
        )
    )
    def check(sequences):
        flat_ids = np.array(sum(sequences, []), np.int64)
        bounds = lengths_to_bounds(np.array([len(ids) for ids in sequences]))
        assert decoder.decode(flat_ids, bounds).to_pylist() == [
            library.decode(ids) for ids in sequences
        ]

    check()


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, piece_model_path):
    docs_df = create_documents_df(spark, ["", "", None], ids=[7, 7, None])
    assert collect_sorted_tuples(piece_codec.encode(docs_df, piece_model_path)) == [
        (None, [1, 2]),
        (7, [1, 2]),
        (7, [1, 2]),
    ]
    assert (
        collect_sorted_tuples(
            piece_codec.encode(docs_df, piece_model_path, markers=False), "ids"
        )
        == [([],)] * 3
    )
    assert piece_codec.round_trip(
        create_documents_df(spark, []), piece_model_path
    ).isEmpty()


def test_invalid_utf8_becomes_replacement_character(spark, piece_model_path):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_tuples(
        piece_codec.round_trip(invalid_utf8_df, piece_model_path), "decoded"
    ) == [("a\ufffdb",)]


def test_invalid_token_ids_decode_as_unknown(spark, library, piece_model_path):
    encoded_df = create_df(
        spark,
        "doc_id INT, ids ARRAY<INT>",
        [{"doc_id": 0}, {"doc_id": 1, "ids": [None, -5, 32_000]}],
    )
    assert collect_sorted_tuples(piece_codec.decode(encoded_df, piece_model_path)) == [
        (0, ""),
        (1, library.decode([0, 0, 0])),
    ]


def test_rejects_model_with_text_normalization(piece_model_path, tmp_path):
    # Appending these bytes to the model file enables remove_extra_whitespaces.
    with open(piece_model_path, "rb") as model_file:
        (tmp_path / "other.model").write_bytes(model_file.read() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="does more to a text"):
        read_model(str(tmp_path / "other.model"))


def test_round_trip_digests_match_sentencepiece_on_realistic_corpus(
    spark, library, shop_folder, sample_texts
):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert (
        collect_sorted_tuples(queries.sentencepiece_round_trip(spark, shop_folder))
        == expected
    )
