"""Fixture for an edge-case corpus with nulls, duplicates and ties."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("awkward corpus")
    long_texts = [" ".join(generate_words(rng, 250)) for _ in range(12)]
    texts = (
        EDGE_CASE_TEXTS * 2
        + long_texts
        + long_texts[:3] * 4
        + [text.upper() for text in long_texts[:2]]
    )
    texts += [f"{text} and more" for text in long_texts[2:6]] + [
        "é" * 500,
        "é" * 500,
        "x" * 999,
    ] * 2
    ids = [50 * index for index in range(len(texts))]
    vectors = [
        [rng.choice([-0.5, -0.001, 0.0, 0.3]) for _ in range(5)] for _ in ids[4:]
    ]
    vectors += [None, [None] * 5, [float("nan")] * 5, [1, 1, 1, 1, float("inf")]]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": rng.choices(["en", None], k=len(ids)),
            "source": rng.choices(["web", None], k=len(ids)),
            "n_chars": [text and len(text) or None for text in texts],
        },
        "labels": {"doc_id": ids}
        | {
            name: rng.choices([0, 1, None], k=len(ids)) for name in ("quality", "toxic")
        },
        "benchmark": {
            "item_id": [9, 10, 11, 12],
            "text": [long_texts[0][:90], long_texts[0], "ONE!", None],
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "pages": {
            "page_id": ids,
            "url": rng.choices(
                [None, "", "http://example.com/a b\r\nc", "ü"], k=len(ids)
            ),
            "html": texts,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
