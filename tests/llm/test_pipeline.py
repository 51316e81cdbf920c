"""Tests for the corpus pipeline stages on a sample corpus with injected test and edge-case rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from squadbook.llm import bpe, queries
from squadbook.llm.corpus import read_table
from squadbook.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, collect_by_id, read_column_by_id


@pytest.fixture(scope="module")
def planted_dir(small_dir, tmp_path_factory):
    """Copy the sample data and add rows with negative or null IDs. The email address is fake."""
    texts = read_column_by_id(small_dir, "documents", "text")
    benchmark_texts = list(read_column_by_id(small_dir, "benchmark", "text").values())
    high_quality = [
        texts[n]
        for n, label in read_column_by_id(small_dir, "labels", "quality").items()
        if label
    ]
    text_a, text_b, text_c, text_d = [
        " ".join(text.split()[::-1]) for text in high_quality if len(text) > 900
    ][:4]
    rows = [
        (-9, text_a),
        (-9, text_a),
        (-8, f"{text_a} again"),
        (-7, " ".join(f"{word.upper()}!!" for word in text_b.split()[:30] * 4)),
        (-6, f"{text_b} {benchmark_texts[0]}"),
        (-5, f"{text_c} ann@example.org"),
        (-4, None),
        (-3, ""),
        (-2, " ".join(word[::-1] for text in high_quality for word in text.split())),
        (None, text_d),
    ]
    folder = tmp_path_factory.mktemp("planted")
    injected_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    docs = pa.concat_tables([docs, injected_docs], promote_options="default")
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, folder / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (folder / name).write_bytes(Path(small_dir, name).read_bytes())
    return str(folder)


def test_each_stage_processes_the_previous_stage_output(spark, planted_dir):
    docs_df = original_df = read_table(spark, planted_dir, "documents")
    texts, dropped_ids = collect_by_id(docs_df, "text"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        previous_texts = texts
        assert docs_df.dtypes == original_df.dtypes
        texts = collect_by_id(docs_df, "text")
        dropped_ids[name] = (previous_texts.keys() - texts.keys()) & {
            None,
            *range(-9, -4),
        }
    assert list(dropped_ids.values()) == [{-7}, {-8}, {-6}, set()]
    assert docs_df.count() == len(texts) > 140
    assert texts[-5].endswith(" [EMAIL]") and collect_by_id(docs_df, "n_chars")[
        -5
    ] == len(texts[-5])

    tokens_df = corpus_pipeline.run(spark, planted_dir)
    assert tokens_df.filter("NOT lossless OR n_tokens != size(token_ids)").isEmpty()
    decoded = collect_by_id(bpe.decode(tokens_df, queries.vocabulary()), "decoded")
    assert decoded == {doc_id: (text or "").encode() for doc_id, text in texts.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_blank_texts(spark, planted_dir, name, stage):
    docs_df = read_table(spark, planted_dir, "documents")
    assert stage(spark, docs_df.limit(0), planted_dir).collect() == []
    if name != "quality":
        assert (
            len(
                stage(
                    spark, docs_df.filter("doc_id IN (-4, -3)"), planted_dir
                ).collect()
            )
            == 2
        )
