from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelfit.llm import jobs, jobs_sql
from reelfit.llm.vocabulary import WORD_VOCABULARY, vocabulary_path
from reelfit.runtime.scratch import shared_folder
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.store import Store
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import replace_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.find_exact_copies, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.find_near_copies, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_dedup_job_matches_reference_sql(spark, data_root, job, statement):
    data_dir = data_root / "sf0.01"
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_same_rows(job(spark, str(data_dir)), pa.table(conn.sql(statement)))


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 100) for seed in range(80)]
    dirty_texts = [
        None,
        "too short",
        "spam and " * 50,
        clean_texts[0].upper(),
        replace_words(clean_texts[1], 0, 2),
    ]
    sources = ["a"] * 20 + ["b"] * 20 + [None] * 45
    rows = [
        (n, text, None, sources[n], None)
        for n, text in enumerate(clean_texts + dirty_texts)
    ]
    docs = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows + rows[:3], SCHEMA), "kept", "size"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scratch_before = shared_folder(spark).children()

    tokenized_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    store = Store(spark, str(tmp_path / "out"))
    stage_outputs = {name: store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]}
    ids_by_stage = {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert all(df.dtypes == docs.dtypes for df in stage_outputs.values())
    assert ids_by_stage["quality_rules"] == sorted([*range(80), 0, 1, 2, 83, 84])
    assert ids_by_stage["exact_dedup"] == [*range(80), 84]
    assert ids_by_stage["near_dedup"] == list(range(80))
    assert sorted(row.doc_id for row in tokenized_rows) == ids_by_stage["mix_sources"]
    assert Counter(row.source for row in tokenized_rows) == {"a": 50, "b": 20, None: 10}
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    assert all(
        row.token_ids == tokenizer.encode(clean_texts[row.doc_id]).ids
        for row in tokenized_rows
    )
    assert shared_folder(spark).children() == scratch_before


@pytest.mark.parametrize(
    ("name", "rows_by_id"),
    [
        ("quality_rules", {1: 2, 2: 1, None: 1, 6: 1}),
        ("exact_dedup", {1: 1, None: 1, 4: 1, 6: 1}),
        ("near_dedup", {1: 2, 4: 1, 5: 1, 6: 1}),
        ("mix_sources", {1: 6, 2: 3, None: 3, 6: 1}),
        ("tokenize", {1: 2, 2: 1, None: 1, 4: 1, 5: 1, 6: 1}),
    ],
)
def test_stage_handles_edge_case_rows_normally_filtered_upstream(
    spark, tmp_path, name, rows_by_id
):
    text = generate_text("odd", 200)
    rows = [
        *[(1, text, "en", "a", len(text))] * 2,
        (2, text.upper(), None, "a", None),
        (None, replace_words(text, 0, 1), None, "a", None),
        (4, None, None, None, None),
        (5, "", "en", "a", 0),
        (6, generate_text("long", 50_000), "en", None, None),
    ]
    docs = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "kept", "size", "copies"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    stored = Store(spark, str(tmp_path)).write(name, result)
    assert Counter(row.doc_id for row in stored.collect()) == rows_by_id
    assert corpus.conflicting_columns_preserved(stored)
    assert name == "tokenize" or set(stored.collect()) <= set(docs.collect())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
