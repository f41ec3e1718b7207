"""Test the named queries and the pipeline on sample data, and every operator on edge-case and empty tables."""

from __future__ import annotations

import subprocess
import sys
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    tokenizer_path,
)
from tests.llm.test_quality_model import make_text
from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import queries
from tillroll.llm.chunking import remove_repeated_chunks
from tillroll.llm.decontamination import find_benchmark_overlaps
from tillroll.llm.jaccard import similar_text_components
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_model import grade_documents
from tillroll.llm.quality_rules import apply_rules
from tillroll.llm.sharding import assign_shards
from tillroll.llm.simhash import near_duplicate_components
from tillroll.llm.suffix_array import remove_repeated_passages
from tillroll.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONFLICTING_COLUMNS = (
    "doc version row copy fingerprint leader root shard SLOT order stretch count marks chunks start end "
    "removed_words kept verdict score n_words items window stream ids length offset set size pivot a.b`c"
).split()
LEAK = generate_text("benchmark item", 30)
PASSAGE = generate_text("shared passage", 80)


def run_concurrently(cases):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(case) for name, case in cases.items()}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a labelled corpus with test cases for each pipeline stage starting at doc_id 1000."""
    stage_cases = {
        1000: generate_text("clean", 200),
        1001: f"{generate_text('rude', 200)} {TOXIC_WORDS[0]} and {TOXIC_WORDS[1]}",
        1002: generate_text("copied", 3000),
        1003: generate_text("copied", 3000) + " Thanks",
        1004: f"{generate_text('first', 200)} <1 {PASSAGE} 1> {generate_text('first end', 99)}",
        1005: f"{generate_text('second', 200)} <2 {PASSAGE} 2> {generate_text('second end', 99)}",
        1006: f"{generate_text('leaky', 200)} {LEAK}",
        1007: PASSAGE,
        1008: None,
    }
    texts = {doc_id: make_text(doc_id) for doc_id in range(400)} | stage_cases
    tables = {
        "documents": (
            [(n, text, "en", None, text and len(text)) for n, text in texts.items()],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(n, int(n % 5 != 1), int(n % 5 == 0)) for n in range(400)],
            LABELS_SCHEMA,
        ),
        "benchmark": ([(1, LEAK)], "item_id long, text string"),
    }
    output_dir = tmp_path_factory.mktemp("planted")
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, planted_dir):
    docs, remaining = queries.read_table(spark, planted_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir), name)
        assert docs.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        remaining.append(
            {row.doc_id - 1000: row for row in docs.filter("doc_id >= 1000").collect()}
        )
    dropped = [
        set(before) - set(after)
        for before, after in zip([range(9), *remaining], remaining)
    ]
    assert dropped == [{1, 8}, {3}, {7}, {6}]
    assert (
        remaining[3][5].text
        == f"{generate_text('second', 200)} <2 2> {generate_text('second end', 99)}"
    )
    assert (
        remaining[3][5].n_chars == len(remaining[3][5].text)
        and remaining[3][4] == remaining[0][4]
    )
    assert collect_rows(corpus_pipeline.run(spark, planted_dir)) == collect_rows(
        pack_documents(docs, tokenizer_path())
    )


@pytest.fixture(scope="module")
def on_odd_tables(spark, planted_dir):
    """Run each operator and stage on edge-case rows, the same rows with conflicting columns, and empty input."""
    benchmark_df = queries.read_table(spark, planted_dir, "benchmark")
    quality_model = queries.labelled_quality_model(spark, planted_dir)
    language_model = train_language_model(
        queries.read_table(spark, planted_dir, "documents")
    )
    operators = {
        "components": near_duplicate_components,
        "similar": similar_text_components,
        "shards": lambda docs: assign_shards(docs, 3),
        "overlaps": lambda docs: find_benchmark_overlaps(docs, benchmark_df),
        "grades": lambda docs: grade_documents(docs, quality_model, queries.CLEAN),
        "suffixes": remove_repeated_passages,
        "chunks": remove_repeated_chunks,
        "rules": apply_rules,
        "languages": lambda docs: identify_languages(docs, language_model),
        **{
            name: lambda docs, f=stage: f(spark, docs, planted_dir)
            for name, stage in corpus_pipeline.STAGES
        },
    }
    base_df = materialize(
        documents(spark, [*EDGE_CASE_ROWS, (1, generate_text("very long", 250_000))]),
        "odd",
    )
    tables = {
        "plain": base_df,
        "clashing": base_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        ),
    }
    tables["empty"] = materialize(base_df.limit(0), "empty")
    return run_concurrently(
        {
            (name, table): lambda operator=operator, docs=docs: operator(docs).toArrow()
            for name, operator in operators.items()
            for table, docs in tables.items()
        }
    )


ROW_PRESERVING_CASES = (
    "components similar shards overlaps grades suffixes chunks rules languages".split()
)


@pytest.mark.parametrize(
    "name", ROW_PRESERVING_CASES + [name for name, _ in corpus_pipeline.STAGES]
)
def test_handles_edge_cases_conflicting_columns_and_empty_input(on_odd_tables, name):
    base, conflicting, empty = (
        on_odd_tables[name, table].result() for table in ("plain", "clashing", "empty")
    )
    assert len(empty) == 0 and empty.column_names == base.column_names
    assert (
        len(base) == len(EDGE_CASE_ROWS) + 1
        if name in ROW_PRESERVING_CASES
        else len(base) > 0
    )
    assert normalize_rows(
        conflicting.select(base.column_names).to_pylist()
    ) == normalize_rows(base.to_pylist())
    assert (
        len({column.lower() for column in conflicting.column_names})
        == conflicting.num_columns
    )
    if "text" in base.column_names:
        passthrough_columns = {
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in base.column_names
        }
        assert all(
            set(conflicting[column].to_pylist()) == {"mine"}
            for column in passthrough_columns
        )


@pytest.fixture(scope="module")
def on_the_sample(spark, larger_sample_dir):
    query_names = (
        "simhash_components document_shards benchmark_contamination packed_pieces quality_grades "
        "suffix_deduplicated_texts chunk_deduplicated_texts quality_rule_verdicts document_languages "
        "archived_pages jaccard_components"
    ).split()
    futures = run_concurrently(
        {
            name: lambda name=name: getattr(queries, name)(
                spark, larger_sample_dir
            ).collect()
            for name in query_names
        }
    )
    tables = {
        name: queries.read_table(spark, larger_sample_dir, name).collect()
        for name in ("documents", "labels", "pages")
    }
    return {name: future.result() for name, future in futures.items()} | tables


def test_every_query_returns_all_input_ids(on_the_sample):
    for name, rows in on_the_sample.items():
        input_rows = on_the_sample["pages" if "pages" in name else "documents"]
        assert name == "labels" or {row[0] for row in rows} == {
            row[0] for row in input_rows
        }, name


def test_sample_meets_accuracy_and_packing_efficiency_thresholds(on_the_sample):
    docs = {row.doc_id: row for row in on_the_sample["documents"]}
    held_out = [row for row in on_the_sample["document_languages"] if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in docs if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == docs[row.doc_id].lang for row in held_out
    ) >= 0.98 * len(held_out)

    model_predictions = {
        row.doc_id: row.kept for row in on_the_sample["quality_grades"]
    }
    rule_results = {row.doc_id: row for row in on_the_sample["quality_rule_verdicts"]}
    labels = on_the_sample["labels"]
    assert sum(
        model_predictions[n] == (quality and not toxic) for n, quality, toxic in labels
    ) >= 0.95 * len(labels)
    evaluated = [
        (rule_results[n].kept, quality)
        for n, quality, _ in labels
        if not rule_results[n].base_failed
    ]
    assert sum(predicted == quality for predicted, quality in evaluated) >= 0.98 * len(
        evaluated
    )

    pieces = on_the_sample["packed_pieces"]
    assert sum(piece.length for piece in pieces) >= 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_queries_import_without_spark_session():
    root = Path(corpus_pipeline.__file__).parent
    subprocess.run(
        [sys.executable, "-c", "import corpus_pipeline"],
        cwd=root,
        check=True,
        timeout=120,
    )
