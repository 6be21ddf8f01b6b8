"""Test the built-in corpus queries against reference SQL and held-out labels."""

import os
import zlib

import pandas as pd
import pytest

from kerbstone.llm import queries, queries_sql
from kerbstone.llm.__main__ import main
from tests.comparison import assert_matches_sql


def read_stored_table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_corpus"])
@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "near_duplicates", "nearest_vectors", "archived_pages"],
)
def test_query_matches_reference_sql(spark, request, name, folder):
    corpus_dir = request.getfixturevalue(folder)
    result = getattr(queries, name)(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifier_is_accurate_on_held_out_documents(spark, query, label, folds, fold):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = query(spark, corpus_dir).toPandas()
    assert len(scores) == len(read_stored_table(corpus_dir, "documents"))
    assert scores.score.between(0, 1).all()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    assert scores.held_out.tolist() == in_fold

    held_out = scores[scores.held_out].merge(read_stored_table(corpus_dir, "labels"))
    recall = (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    assert recall.min() > 0.85
    assert (held_out.predicted == held_out[label]).mean() > 0.98


def test_shards_report_sizes_and_checksums(spark, awkward_corpus):
    shards = (
        queries.document_shards(spark, awkward_corpus).toPandas().sort_values("doc_id")
    )
    texts = [
        (text or "").encode()
        for text in read_stored_table(awkward_corpus, "documents").text
    ]
    assert shards["size"].tolist() == [len(text) + 1 for text in texts]
    assert shards.text_crc32.tolist() == list(map(zlib.crc32, texts))
    counts = shards.groupby("shard").size()
    assert list(counts.index) == list(range(8)) and counts.max() - counts.min() <= 1


def test_cli_saves_query_result(spark, small_dir, tmp_path):
    main(["license_matches", small_dir, str(tmp_path)])
    result = read_stored_table(tmp_path, "license_matches").merge(
        read_stored_table(small_dir, "documents")
    )
    mentions_mit = result.text.str.contains("under the MIT License")
    assert mentions_mit.any()
    assert ["MIT" in licenses for licenses in result.licenses] == mentions_mit.tolist()
