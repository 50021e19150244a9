import random
from collections import Counter

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows, table
from threatloom.scratch import spool


def ids_after_each_stage(spark, data_dir, rows, benchmark_text="unused"):
    table(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs_df = source_df = make_documents_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = spool(stage(spark, docs_df, str(data_dir)))
        assert name == "packing" or docs_df.dtypes == source_df.dtypes
        yield Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(14)
    passage = random_text(rng, 30)
    original = random_text(rng, 50_000)
    clean_rows = [
        (1, original, "en"),
        (2, random_text(rng, 50), None),
        (None, random_text(rng, 50), "en"),
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        *[(3, None, "en"), (4, "", "en"), (5, "12 + 34", "en")],
        *[(6, original, "en"), (7, f"{original} tail", "en")],
        (8, f"{random_text(rng, 100)} {passage}", "en"),
        (9, f"{random_text(rng, 1000)} {passage}", "en"),
    ]
    identified, deduplicated, decontaminated, packed = ids_after_each_stage(
        spark, tmp_path, rows, passage
    )
    assert identified == Counter([1, 2, 2, None, 6, 7, 8, 9])
    assert deduplicated == Counter([1, 2, None, 8, 9])
    assert decontaminated == Counter([1, 2, None, 9])
    assert packed.keys() == decontaminated.keys()


def test_handles_empty_input(spark, tmp_path):
    assert not any(ids_after_each_stage(spark, tmp_path, []))


def test_run_retains_most_documents_and_removes_duplicates(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    retained_ids = {
        row[0] for row in collect_tuples(corpus_pipeline.run(spark, data_dir))
    }
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.8 * len(texts)
    )
