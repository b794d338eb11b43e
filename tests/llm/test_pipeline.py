"""Tests that every pipeline stage takes effect and leaves clean documents unchanged."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from railboard.llm import queries
from railboard.llm.vocabulary import get_tokenizer_path
from railboard.session import materialize_as_parquet
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_words, generate_prose


def write_tables(spark, data_dir, texts: dict, toxicity_labels: dict) -> str:
    docs_df = documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = make_df(spark, "doc_id bigint, toxic int", toxicity_labels.items())
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    # The insult, low-quality text and password are synthetic test data.
    clean = {n: generate_prose(rng, 150) for n in range(200)}
    toxic = {
        n: f"{generate_prose(rng, 150)} you rotten turnip" for n in range(200, 240)
    }
    low_quality = {300: "buy now " * 80, **dict(enumerate(EDGE_CASE_TEXTS, 301))}
    duplicates = {400: clean[0], 401: mutate_words(rng, clean[1], 1)}
    with_secrets = {500: f"{generate_prose(rng, 150)} password=hunter2hunter2"}
    texts = clean | toxic | low_quality | duplicates | with_secrets
    data_dir = write_tables(
        spark, tmp_path, texts, {n: int(n in toxic) for n in range(20, 230)}
    )

    docs_df = queries.read_table(spark, data_dir, "documents")
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_docs in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, {}]
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_docs
        }
        assert docs_df.dtypes == expected_dtypes
        assert collect_sorted(docs_df, "doc_id") == [(doc_id,) for doc_id in texts]
    texts[500] = texts[500].replace("password=hunter2hunter2", "[SECRET]")
    assert collect_sorted(docs_df, "doc_id", "n_chars") == [
        (n, len(text)) for n, text in texts.items()
    ]

    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    for doc_id, _, token_bytes in collect_sorted(pieces_df, "doc_id", "start", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_VOCABULARY))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == texts


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, {})).isEmpty()
