import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    whitespace_words,
    make_documents_df,
    random_text,
    read_stored_rows,
)
from threatloom.llm import queries
from threatloom.llm.language_model import END_TOKEN, Settings, fit_language_model
from threatloom.llm.log_bilinear import LogBilinear

SMALL_SETTINGS = Settings(word_classes=6, ending_classes=4, lexicon_words=9)


def tokens(text):
    return [*whitespace_words(text), END_TOKEN]


def unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), pytest.approx(log_prob)

    return counts, score


def random_network(num_symbols=7):
    rng = np.random.default_rng(0)
    network = LogBilinear.initial(
        rng.dirichlet([1] * num_symbols), context=2, dimensions=4, seed=0
    )
    return replace(network, parameters=rng.normal(0, 0.5, len(network.parameters))), rng


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts, score_unigram = unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    result = collect_dicts(queries.language_model_scores(spark, data_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    assert {row["train_tokens"] for row in result} == {counts.total()}
    for row in result:
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == score_unigram(
            texts[row["doc_id"]]
        )
        assert row["held_out"] == (row["doc_id"] in held_out_ids) and row["score"] < 0
    assert (
        np.mean([row["score"] > row["base_score"] for row in result if row["held_out"]])
        > 0.9
    )


def test_gradient_matches_finite_differences_of_contrastive_objective():
    network, rng = random_network()
    ngrams = rng.integers(7, size=(6, 3))
    noise = rng.integers(7, size=(2, 5))

    def objective(parameters):
        input_embeddings, context_weights, output_embeddings, bias = network._matrices(
            parameters
        )
        total = 0
        for row, (*context, target) in enumerate(ngrams):
            odds = (
                np.exp(
                    output_embeddings
                    @ (input_embeddings[context].ravel() @ context_weights)
                    + bias[:, 0]
                )
                / 5
            )
            total += (
                np.log(odds / (1 + odds))[target]
                - np.log(1 + odds)[noise[row // 3]].sum()
            )
        return total

    params = network.parameters
    numerical_gradient = [
        (objective(params + h) - objective(params - h)) / 2e-6
        for h in 1e-6 * np.eye(len(params))
    ]
    assert network.gradient(params, ngrams, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_token_probabilities_sum_to_one_and_match_score(spark):
    rng = random.Random(9)
    texts = [random_text(rng, 20, 40) for _ in range(60)]
    model = fit_language_model(
        make_documents_df(spark, enumerate(texts)), SMALL_SETTINGS
    )
    counts, _ = unigram_scorer(texts)

    def probability(context, token):
        ngram = model.lexicon.read(pa.array([" ".join([*context, token])])).ngrams[
            len(context)
        ]
        class_probability = math.exp(model.network.log_probabilities(ngram[None])[0])
        return class_probability * (counts[token] + 0.1) / model.class_masses[ngram[-1]]

    oov_tokens = [
        f"unseen{suffix}" for suffix in [*model.lexicon.endings.to_pylist(), "??"]
    ]
    for context in ([], ["w1", "w22", "new", "w3"]):
        assert sum(
            probability(context, token) for token in [*counts, *oov_tokens]
        ) == pytest.approx(1)

    doc_tokens = tokens(f"{texts[0]} unseen")
    expected = sum(
        math.log10(probability(doc_tokens[:i], token))
        for i, token in enumerate(doc_tokens)
    )
    (row,) = collect_dicts(
        model.score(make_documents_df(spark, [(1, " ".join(doc_tokens))]))
    )
    assert row["score"] == pytest.approx(expected)


def test_learns_word_order(spark):
    model = fit_language_model(
        make_documents_df(spark, [(n, "a b c d e " * 40) for n in range(100)])
    )
    scored_df = model.score(
        make_documents_df(spark, [(1, "a b c d e"), (2, "e d c b a")])
    )
    (*_, forward_score, forward_baseline), (*_, reversed_score, reversed_baseline) = (
        sorted(collect_tuples(scored_df))
    )
    assert (
        reversed_score < forward_baseline == pytest.approx(reversed_baseline)
        and forward_baseline < forward_score
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, " \v\r\n"), (None, " Éa\xa0B \x1c Tie tie ")]
    rows += [(None, "x" * 99_999)]
    rows += [*[(4, "a repeated row")] * 2, (5, random_text(random.Random(10), 700_000))]
    _, score_unigram = unigram_scorer(text for _, text in rows)
    model = fit_language_model(make_documents_df(spark, rows), SMALL_SETTINGS)
    rows.append((6, "never seen before"))
    scored_rows = collect_tuples(model.score(make_documents_df(spark, rows)))
    assert all(math.isfinite(score) and score < 0 for *_, score, _ in scored_rows)

    def sort_rows(results):
        return sorted(results, key=lambda row: (row[0] or 0, row[1]))

    expected = sort_rows((doc_id, *score_unigram(text)) for doc_id, text in rows)
    assert sort_rows((*row[:3], row[4]) for row in scored_rows) == expected


def test_handles_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_tuples(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        pytest.approx((1, 3, 0, 0, 0))
    ]
