"""End-to-end tests for the corpus pipeline. All test documents and their personal data are synthetic."""

import os
from contextlib import nullcontext

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hubbub.llm.subwords import DEFAULT_TOKENIZER
from hubbub.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, text
from tests.losses import losing_shuffle_output


def write_benchmark(spark, data_dir) -> str:
    make_df(spark, "item_id long, text string", [(0, text(9, 30))]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("conditions", [nullcontext, losing_shuffle_output])
def test_packed_tokens_reflect_every_stage(spark, tmp_path, conditions):
    clean_text = text(1, 3000)
    email_text = f"{text(2, 70)} kim@mail.example"
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} indeed",
        "too short",
        f"{text(3, 60)} {text(9, 30)}",
        email_text,
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with conditions(spark):
        pieces_df = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))

    ids_by_doc = {}
    for doc_id, _, ids in collect_sorted(pieces_df.select("doc_id", "start", "ids")):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    assert {n: tokenizer.decode(ids[:-1]) for n, ids in ids_by_doc.items()} == {
        0: clean_text,
        5: f"{text(2, 70)} [EMAIL]",
    }


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    data_dir = write_benchmark(spark, tmp_path)
    docs = materialize(make_edge_case_documents(spark, text(9, 60)))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    results = [
        materialize(stage(spark, docs, data_dir)) for _, stage in cleaning_stages
    ]
    assert [result.count() for result in results] == [5, 8, 7, 9]
    assert all(result.dtypes == docs.dtypes for result in results)
    assert pack(spark, docs, data_dir).filter("start = 0").count() == 9
    assert results[-1].filter("NOT n_chars <=> length(text)").isEmpty()
    empty_df = materialize(docs.limit(0))
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
