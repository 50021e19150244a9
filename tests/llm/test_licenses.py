import random
from collections import Counter

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    with_read_counter,
    alphanumeric_words,
    random_text,
    read_stored_rows,
)
from threatloom.llm import queries
from threatloom.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from threatloom.llm.licenses import scan_licenses

MIT_NOTICE = alphanumeric_words(
    next(notice.text for notice in NOTICES if notice.label == "mit")
)


def find_template_spans(text, templates):
    """Return (start, end, template index) for every exact word-level match of a template."""
    words = alphanumeric_words(text)
    phrases = [alphanumeric_words(template.text) for template in templates]
    return sorted(
        (start, start + len(phrase), template_index)
        for template_index, phrase in enumerate(phrases)
        for start in range(len(words))
        if phrase and words[start : start + len(phrase)] == phrase
    )


def assert_matches_reference(spark, rows, templates):
    actual = Counter(
        (
            doc_id,
            num_words,
            tuple((m["start"], m["end"], m["template"]) for m in matches),
        )
        for doc_id, num_words, matches in collect_tuples(
            scan_licenses(make_documents_df(spark, rows), templates)
        )
    )
    assert actual == Counter(
        (
            doc_id,
            len(alphanumeric_words(text)),
            tuple(find_template_spans(text, templates)),
        )
        for doc_id, text in rows
    )


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    result = collect_dicts(queries.license_mentions(spark, data_dir))
    assert len(result) == len(texts) and any(row["n_base"] for row in result)
    for row in result:
        base_spans = find_template_spans(texts[row["doc_id"]], FAMILY_NAMES)
        starts = [span[0] for span in base_spans]
        labels = {FAMILY_NAMES[span[2]].label for span in base_spans}
        assert row["n_words"] == len(alphanumeric_words(texts[row["doc_id"]]))
        assert row["n_base"] == len(base_spans)
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_finds_all_exact_matches_including_overlaps(spark):
    rng = random.Random(4)
    templates = [Template(f"t{n}", random_text(rng, n // 2, 2)) for n in range(18)]
    assert_matches_reference(
        spark, [(n, random_text(rng, 60, 2)) for n in range(40)], templates
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(random.Random(5), 150_000)} MIT\nlicense"
    rows = [(1, None), (2, ""), (None, "cc by cc-BY"), (None, "cc byé"), (4, long_text)]
    assert_matches_reference(spark, [*rows, *[(3, "Apache_License")] * 2], FAMILY_NAMES)
    assert_matches_reference(spark, [], FAMILY_NAMES)
    assert_matches_reference(spark, [(1, "cc by")], [])


def test_scan_reads_each_document_once(spark):
    docs_df, rows_read = with_read_counter(
        make_documents_df(spark, [(1, "MIT License"), (2, "none here"), (3, None)])
    )
    assert len(collect_tuples(scan_licenses(docs_df))) == rows_read.value == 3


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    edited_notice = [
        *MIT_NOTICE[:10],
        "and",
        "for",
        "ever",
        *MIT_NOTICE[10:25],
        *MIT_NOTICE[27:],
    ]
    texts = [
        ["intro"] * 7 + edited_notice + ["outro"] * 9,
        MIT_NOTICE * 2,
        MIT_NOTICE[:20],
        MIT_NOTICE[24:] + MIT_NOTICE[:24],
    ]
    result_df = scan_licenses(make_documents_df(spark, enumerate(map(" ".join, texts))))
    (match,), repeated_matches, fragment_matches, swapped_matches = (
        row[2] for row in sorted(collect_tuples(result_df))
    )
    assert (match["label"], match["start"], match["end"]) == (
        "mit",
        7,
        7 + len(edited_notice),
    )
    assert match["similarity"] == (len(MIT_NOTICE) - 2) / len(edited_notice)
    assert [(m["start"], m["similarity"]) for m in repeated_matches] == [
        (0, 1),
        (len(MIT_NOTICE), 1),
    ]
    assert fragment_matches == swapped_matches == []
