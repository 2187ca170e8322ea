import pyarrow.parquet as pq
import pytest

from tillstream.llm.piece_model import tokenizer_path
from tillstream.llm.queries import PIECE_MODEL, WORD_TOKENIZER


@pytest.fixture(scope="session")
def piece_model_path() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer_path() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def sample_texts(shop_folder: str) -> dict[int, str]:
    """Return the sample dataset's document texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{shop_folder}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
