import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import get_query_plan, collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    with_read_counter,
    alphanumeric_words,
    random_text,
    uses_python_udf,
    read_stored_rows,
    table,
)
from threatloom.llm import queries
from threatloom.llm.decontamination import contamination_report, drop_contaminated


def items(spark, rows):
    return table(spark, "item_id long, text string", rows)


def brute_force(docs, benchmark, window=13):
    """Yield each document's ID, word count, matched positions and item IDs by exhaustive search."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def assert_matches_reference(spark, docs, benchmark, window=13):
    report = collect_dicts(
        contamination_report(
            make_documents_df(spark, docs), items(spark, benchmark), window
        )
    )
    actual = []
    for row in report:
        hit_positions = tuple(
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        )
        assert len(hit_positions) == row["n_hit"]
        assert all(
            a["end"] < b["start"] for a, b in zip(row["spans"], row["spans"][1:])
        )
        actual.append(
            (row["doc_id"], row["n_words"], hit_positions, tuple(row["item_ids"]))
        )
    assert Counter(actual) == Counter(brute_force(docs, benchmark, window))
    return report


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    benchmark = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *(doc_id, num_words, len(hit_positions), len(item_ids)),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions) and 20 * len(hit_positions) >= num_words,
        )
        for doc_id, num_words, hit_positions, item_ids in brute_force(docs, benchmark)
    ]
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert sorted(collect_tuples(result_df)) == sorted(expected)
    assert any(row[-1] for row in expected) and not uses_python_udf(result_df)


@pytest.mark.parametrize(("vocabulary", "shortest"), [(2, 9), (40, 1)])
def test_finds_all_spans_with_tied_ngrams_or_short_items(spark, vocabulary, shortest):
    rng = random.Random(vocabulary)
    benchmark = [(n, random_text(rng, n, vocabulary)) for n in range(shortest, 24)]
    docs = []
    for doc_id in range(150):
        quoted_words = rng.choice(benchmark)[1].split()[rng.randrange(3) :]
        prefix, suffix = (
            random_text(rng, rng.choice((0, 1, 30)), vocabulary) for _ in range(2)
        )
        docs.append((doc_id, f"{prefix} {', '.join(quoted_words).upper()} {suffix}"))
    assert (
        sum(
            row["n_hit"] > 0 for row in assert_matches_reference(spark, docs, benchmark)
        )
        > 50
    )


def test_handles_edge_case_rows_and_matches_across_segment_boundaries(spark):
    rng = random.Random(1)
    passage = random_text(rng, 13)
    benchmark = [
        (10, passage),
        (10, passage),
        (9, passage),
        (None, "Éa b"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (None, passage),
        (None, "ÉA, B"),
        (5, "éa b"),
        *[(6, passage)] * 2,
    ]
    docs += [(100 + n, f"{random_text(rng, 4076 + n)} {passage} x") for n in range(24)]
    docs.append((7, f"{random_text(rng, 150_000)} {passage}"))
    assert (
        sum(
            row["n_hit"] == 13
            for row in assert_matches_reference(spark, docs, benchmark)
        )
        == 28
    )


def test_drops_rows_at_five_percent_overlap_and_leaves_others_unchanged(spark):
    rng = random.Random(2)
    passage = random_text(rng, 13)
    rows = [
        (1, f"{passage} {random_text(rng, 247)}"),
        (2, f"{passage} {random_text(rng, 248)}"),
    ]
    docs_df = make_documents_df(spark, [*rows, *rows, (None, passage), (None, None)])
    clean_df = drop_contaminated(docs_df, items(spark, [(1, passage)]))
    assert Counter(collect_tuples(clean_df)) == Counter(
        collect_tuples(docs_df.filter("doc_id = 2 OR text IS NULL"))
    )
    assert clean_df.columns == docs_df.columns and not uses_python_udf(clean_df)


def test_matches_reference_when_benchmark_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("threatloom.operators.joins._size_in_bytes", lambda _: 1 << 40)
    rng = random.Random(3)
    benchmark = [(n, random_text(rng, 20)) for n in range(9)]
    docs = [
        (n, f"{random_text(rng, 40)} {benchmark[n % 3][1] * (n % 2)}")
        for n in range(30)
    ]
    docs += [(30, None), (31, "too short"), *[(None, "")] * 2]
    assert (
        sum(
            row["contaminated"]
            for row in assert_matches_reference(spark, docs, benchmark)
        )
        == 15
    )


def test_report_reads_each_document_once(spark):
    docs_df, rows_read = with_read_counter(
        make_documents_df(spark, [(1, "a b"), (2, "c d"), (3, None)])
    )
    assert (
        len(collect_tuples(contamination_report(docs_df, items(spark, [(1, "a b")]))))
        == rows_read.value
        == 3
    )


def test_winnowing_uses_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr("threatloom.llm.decontamination.spool", lambda df: df)
    report_df = contamination_report(
        make_documents_df(spark, [(1, "a b")]), items(spark, [(1, "a b")])
    )
    assert "regexp_extract_all" in get_query_plan(report_df) and not uses_python_udf(
        report_df
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert assert_matches_reference(spark, [], [(1, "a b")]) == []
    assert not assert_matches_reference(spark, [(1, "a b")], [])[0]["contaminated"]
