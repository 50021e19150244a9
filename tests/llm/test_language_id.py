import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import make_documents_df, read_stored_rows
from threatloom.llm import queries
from threatloom.llm.language_id import (
    NgramEncoder,
    fit_profiles,
    filter_identified,
    predict_language,
)

LABELLED_ROWS = [
    (1, "the cat and the dog are in the house", "en"),
    *[(2, "кошка и собака сидят в доме", "ru")] * 2,
    (None, "猫和狗都在房子里面", "zh"),
    (4, "no label here", None),
    (5, None, "xx"),
    (6, "12 34", "yy"),
]


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    result = collect_dicts(queries.language_predictions(spark, data_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(labels)
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    assert (
        np.mean(
            [r["lang_pred"] == labels[r["doc_id"]] for r in result if r["held_out"]]
        )
        > 0.97
    )


def test_bundle_equals_weighted_sum_of_trigram_vectors():
    encoder = NgramEncoder(dimensions=64)
    normalized_by_text = {
        "Banana, BANANA! 42 ñu": " banana banana ñu ",
        "a": " a ",
        "-- 1 --": "",
        "": "",
    }
    (bundles,), (sizes,) = encoder.bundle(list(normalized_by_text), np.arange(4))
    for bundle, size, normalized in zip(bundles, sizes, normalized_by_text.values()):
        expected_bundle, expected_size = np.zeros(64), 0
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            first, second, third = encoder.letter_vectors(trigram)
            expected_bundle += (
                math.ceil(count**0.5) * np.roll(first, 2) * np.roll(second, 1) * third
            )
            expected_size += math.ceil(count**0.5)
        assert (bundle.tolist(), size) == (expected_bundle.tolist(), expected_size)


def test_handles_edge_case_texts_and_multiple_scripts(spark):
    profiles = fit_profiles(make_documents_df(spark, LABELLED_ROWS))
    expected = {
        "THE DOG": "en",
        "собака": "ru",
        "狗都在房子": "zh",
        "1 " * 400_000 + "собака": "ru",
        "3.14 + 2 ́": "und",
        "": "und",
        None: "und",
    }
    docs_df = make_documents_df(spark, [(None, text) for text in expected] * 2)
    predictions = collect_tuples(docs_df.select("text", predict_language(profiles)))
    assert profiles.languages == ("en", "ru", "zh") and len(predictions) == 2 * len(
        expected
    )
    for text, prediction in predictions:
        assert prediction["lang_pred"] == expected[text]
        assert (prediction["score"] == 0) == (expected[text] == "und")

    identified_df = filter_identified(docs_df, profiles)
    assert identified_df.columns == docs_df.columns and identified_df.count() == 8


def test_drops_most_texts_in_unseen_script(spark):
    rng = random.Random(15)
    greek_rows = [
        (n, "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω ", k=60))) for n in range(100)
    ]
    identified_df = filter_identified(
        make_documents_df(spark, greek_rows),
        fit_profiles(make_documents_df(spark, LABELLED_ROWS)),
    )
    assert identified_df.count() < 20


def test_expected_score_is_calibrated_across_text_lengths(spark, data_dir):
    result = collect_dicts(queries.language_predictions(spark, data_dir))
    score_pairs = sorted((row["expected_score"], row["score"]) for row in result)
    for decile in np.array_split(np.array(score_pairs), 10):
        assert np.median(decile[:, 1] - decile[:, 0]) == pytest.approx(0, abs=0.05)


def test_drops_gibberish_in_known_script_but_keeps_short_and_multilingual_text(
    spark, data_dir
):
    rng = random.Random(16)
    texts = read_stored_rows(data_dir, "documents", "lang", "text")
    words_by_lang = {
        lang: text.split() for lang, text in texts if len(set(text.split())) > 500
    }
    short_texts = [
        " ".join(words[:n])
        for words in words_by_lang.values()
        for n in (5, 20, 100, 500)
    ]
    multilingual_text = " ".join(
        word for words in words_by_lang.values() for word in words[:300]
    )
    gibberish = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in (string.ascii_lowercase + " " * 5, string.hexdigits, "acgt")
        for length in (300, 3_000, 30_000)
    ]
    docs_df = make_documents_df(
        spark, enumerate([*short_texts, multilingual_text, *gibberish, "ha " * 2_000])
    )
    profiles = fit_profiles(queries.read_documents(spark, data_dir))
    identified_rows = collect_tuples(
        filter_identified(docs_df, profiles).select("doc_id")
    )
    assert sorted(doc_id for (doc_id,) in identified_rows) == list(
        range(len(short_texts) + 1)
    )
    assert filter_identified(docs_df, profiles, min_share=0).count() > len(
        identified_rows
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "sv"), (2, "same words", "da")]
    )
    for (prediction,) in collect_tuples(
        docs_df.select(predict_language(fit_profiles(docs_df)))
    ):
        assert prediction.pop("expected_score") == pytest.approx(0.5**0.5, abs=0.02)
        assert prediction == {"lang_pred": "da", "score": pytest.approx(1)}


def test_prototypes_do_not_depend_on_partitioning(spark):
    single_partition, multi_partition = (
        fit_profiles(make_documents_df(spark, LABELLED_ROWS, n)) for n in (1, 5)
    )
    assert np.array_equal(single_partition.prototypes, multi_partition.prototypes)


def test_drops_all_rows_when_training_set_is_empty(spark):
    profiles = fit_profiles(make_documents_df(spark, []))
    assert filter_identified(
        make_documents_df(spark, LABELLED_ROWS), profiles
    ).isEmpty()
    assert filter_identified(make_documents_df(spark, []), profiles).isEmpty()
