"""End-to-end tests for the corpus pipeline. The low-quality text and email address are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from careledger.checkpoints import materialize
from tests.llm.corpus import documents, make_edge_case_rows


def test_pipeline_cleans_injected_cases_and_retains_high_quality_documents(
    spark, samples, tmp_path, plain_tokenizer
):
    docs, labels = (
        pq.read_table(samples / "sf0.01" / f"{table}.parquet")
        for table in ("documents", "labels")
    )
    high_quality_ids = {
        row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1
    }
    words = [
        word
        for row in docs.to_pylist()
        if row["doc_id"] in high_quality_ids
        for word in row["text"].split()
        if word.isalpha()
    ]
    original_text = " ".join(words[:9000:3])
    other_text = " ".join(words[1:900:3])
    injected_texts = {
        -5: original_text,
        -4: original_text.replace(" ", "\n", 3),
        -3: f"{original_text} end",
        -2: f"{other_text} ann@example.org",
        -1: other_text.upper().replace(" ", "!! "),
    }
    injected_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()],
        docs.schema,
    )
    pq.write_table(
        pa.concat_tables([docs, injected_docs]), tmp_path / "documents.parquet"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    tokens_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    decoded_texts = {
        doc_id: plain_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
        if doc_id in injected_texts
    }
    assert decoded_texts == {-5: original_text, -2: f"{other_text} [EMAIL]"}
    assert len(high_quality_ids & set(tokens_by_doc)) > 0.85 * len(high_quality_ids)


def test_every_stage_handles_edge_case_rows(spark, samples):
    docs_df = documents(spark, make_edge_case_rows())
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        cleaned_df = materialize(stage(spark, docs_df, str(samples / "sf0.001")))
        assert cleaned_df.dtypes == docs_df.dtypes
        assert Counter(cleaned_df.select("doc_id", "text").collect()) <= Counter(
            make_edge_case_rows()
        )
    assert packing_stage(spark, docs_df, str(samples / "sf0.001")).filter(
        "start = 0"
    ).count() == len(make_edge_case_rows())


def test_every_stage_handles_empty_input(spark, samples):
    docs_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(samples / "sf0.001")))
        assert docs_df.isEmpty()
