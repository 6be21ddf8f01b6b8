"""Test that every corpus pipeline stage takes effect. The toxic term is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kerbstone.llm.queries import load_default_tokenizer
from kerbstone.llm.tables import read_table
from kerbstone.toolkit.workspace import materialised
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_words, with_placeholder_columns


def test_filters_bad_documents_and_encodes_clean_documents(spark, tmp_path):
    rng = random.Random(1)

    def generate_lines(num_lines, words_per_line=25):
        return "\n".join(
            " ".join(generate_words(rng, words_per_line)) for _ in range(num_lines)
        )

    clean_texts = [generate_lines(4) for _ in range(150)] + [generate_lines(1, 300)]
    question = generate_lines(1, 14)
    unique_line = generate_lines(1)
    bad_texts = [f"{generate_lines(2)} grubwit {generate_lines(2)}" for _ in range(40)]
    bad_texts += [
        clean_texts[0],
        f"{clean_texts[-1]} extra",
        f"{generate_lines(2)} {question.replace('k', 'K')}?",
    ]
    texts = [*clean_texts, *bad_texts, f"{clean_texts[1]}\n{unique_line}"]
    labelled_ids = [*range(120), *range(151, 181)]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["en"] * len(texts),
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id > 150) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    decoded = encoded.withColumn("text", load_default_tokenizer(spark).decode("ids"))
    retained_docs = [*enumerate(clean_texts), (len(texts) - 1, unique_line)]
    expected = [(doc_id, text, len(text)) for doc_id, text in retained_docs]
    assert collect_sorted_rows(decoded, "doc_id", "text", "n_chars") == expected
    assert encoded.filter("NOT lossless OR n_tokens <> size(ids)").isEmpty()


def test_stages_preserve_schema_on_edge_case_and_empty_input(
    spark, small_dir, awkward_corpus
):
    docs = with_placeholder_columns(
        read_table(spark, awkward_corpus, "documents"), "score lines outcome"
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for df, expected_null_count in [(docs, 2), (docs.limit(0), 0)]:
        for _, stage in filters:
            df = materialised(stage(spark, df, small_dir))
            assert df.dtypes == docs.dtypes
        assert (
            tokenize(spark, df.filter("text IS NULL"), small_dir).count()
            == expected_null_count
        )
