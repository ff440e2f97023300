"""Sample corpus fixtures."""

import pytest

from tests.llm.corpora import read_sample_rows


@pytest.fixture(scope="session")
def corpus(samples: str) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> dict[int, str]:
    return dict(
        sorted((row["doc_id"], row["text"] or "") for row in read_sample_rows(corpus))
    )
