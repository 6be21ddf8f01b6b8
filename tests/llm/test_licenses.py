"""Tests for license scanning on embedded notices, and for its algorithms against naive versions."""

import random
import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.alignment import align_in_band, winnow
from kerbstone.llm.license_templates import LicenseTemplate, standard_templates
from kerbstone.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_with_ids,
    generate_words,
    with_placeholder_columns,
)

LICENSE_TEXTS = {
    template.license: template.text
    for template in standard_templates()
    if template.form == "text"
}
WORD_IDS_STRATEGY = st.lists(st.integers(1, 3), min_size=1, max_size=14)


def collect_license_matches(spark, texts):
    return [
        row.matches
        for row in scan_licenses(documents(spark, texts)).sort("doc_id").collect()
    ]


@settings(deadline=None, database=None)
@given(
    pattern=WORD_IDS_STRATEGY,
    text=WORD_IDS_STRATEGY,
    low=st.integers(-14, 5),
    width=st.integers(0, 28),
)
def test_banded_alignment_score_matches_naive_implementation(pattern, text, low, width):
    scores = {}
    for i, word in enumerate(pattern):
        for j in range(max(i + low, 0), min(i + low + width + 1, len(text))):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if word == text[j] else -1
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(diagonal_score, gap_score, 0)
    alignment = align_in_band(np.array(pattern), np.array(text), low, low + width)
    assert alignment.score == max(scores.values(), default=0)
    if alignment.score:
        assert (
            alignment.score
            <= 2 * alignment.matched
            <= 2 * (alignment.end - alignment.start)
        )
        assert 0 <= alignment.start and alignment.end <= len(text)


def test_winnowing_keeps_the_minimum_of_every_window():
    hashes = np.random.default_rng(1).permutation(500)
    assert set(hashes[winnow(hashes, 5)]) == {
        hashes[i : i + 5].min() for i in range(496)
    }


def test_detects_correct_license_for_every_template(spark):
    rng = random.Random(2)
    templates = standard_templates()
    texts = [
        f"{' '.join(generate_words(rng, 30))} é.\n{tmpl.text}\nZzz"
        for tmpl in templates
    ]
    for template, text, (match,) in zip(
        templates, texts, collect_license_matches(spark, texts), strict=True
    ):
        assert (match.license, match.terms, match.coverage) == (*template[:2], 1.0)
        assert text[match.start : match.end] == template.text.strip("./ \n")


def test_detects_edited_comment_block_but_not_fragment(spark):
    edited = LICENSE_TEXTS["MIT"].replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD"
    )
    edited = edited.replace(
        "free of charge,", "free of charge and with our very best wishes,"
    )
    comment = textwrap.indent(textwrap.fill(edited, 60), " * ")
    (match,), fragment_matches = collect_license_matches(
        spark, [f"/*\n{comment}\n */ int x;", LICENSE_TEXTS["MIT"][:500]]
    )
    assert match.license == "MIT" and 0.95 < match.coverage < 1
    assert fragment_matches == []


def test_lists_all_notices_of_long_text_in_order(spark):
    filler = " ".join(generate_words(random.Random(3), 300_000))
    text = f"Licensed under CC BY-NC 4.0. {filler} " + "All rights reserved. " * 2
    (matches,) = collect_license_matches(spark, [text + LICENSE_TEXTS["GPL-2.0"]])
    expected = ["CC-BY-NC-4.0", "All-Rights-Reserved", "All-Rights-Reserved", "GPL-2.0"]
    assert [match.license for match in matches] == expected


def test_edge_case_texts_and_near_misses_have_no_matches(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved",
        "licensed under the Apache License, Version 1.1",
    ]
    assert collect_license_matches(spark, texts) == [[]] * len(texts)
    assert collect_license_matches(spark, []) == []


def test_handles_custom_templates_duplicate_rows_and_column_name_collisions(spark):
    df = documents_with_ids(spark, [(None, "For staff eyes only!")] * 2)
    docs = with_placeholder_columns(df, "matches license")
    custom_templates = [
        LicenseTemplate("Staff", "reserved", "notice", "for staff eyes only")
    ]
    actual = (
        scan_licenses(docs, custom_templates).select("license", "licenses").collect()
    )
    assert actual == [("mine", ["Staff"])] * 2
    assert scan_licenses(docs, []).first().matches == []
    with pytest.raises(ValueError, match="needs 3"):
        scan_licenses(
            docs, [LicenseTemplate("Short", "reserved", "notice", "too short")]
        )
