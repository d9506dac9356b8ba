from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

import corpus_pipeline
from stormledger.llm.packing import TOKEN_TYPE
from stormledger.sources.scratch import materialize
from tests.llm.corpus import (
    replace_words,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def ids_of(table) -> Counter:
    return Counter(row.doc_id for row in table.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, frame, tmp_path):
    clean = {n: generate_text(n, 100 + n) for n in range(300)}
    # Synthetic low-quality documents.
    low_quality = {
        n: generate_text(n, 80).upper().replace(" ", "!! ") for n in range(300, 360)
    }
    duplicates = {400: clean[1], 401: clean[1], 402: replace_words(clean[200], 0, 2)}
    texts = [
        *(clean | low_quality | duplicates).items(),
        (7, clean[7]),
        *build_edge_case_documents(),
    ]
    rows = [(i, text, f"s{i % 3}" if i and i < 9000 else None) for i, text in texts]
    labels = [(n, 1) for n in range(0, 300, 2)] + [(300, 0), (None, 1), (3, None)]
    frame("doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    stage_dfs = [with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(table.dtypes == stage_dfs[0].dtypes for table in stage_dfs[:-1])

    _, filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = map(
        ids_of, stage_dfs
    )
    assert (
        all(filtered_ids[n] == 1 for n in clean | duplicates)
        and not filtered_ids.keys() & low_quality
    )
    assert {1, 400} == (filtered_ids - exact_dedup_ids).keys() & (clean | duplicates)
    assert {402} == (exact_dedup_ids - near_dedup_ids).keys()
    assert mixed_ids.keys() < near_dedup_ids.keys() and {
        mixed_ids[n] for n in clean
    } >= {2}
    assert ids_of(stage_dfs[-1].where("piece = 0")) == mixed_ids


def test_cli_writes_token_ids_and_cleans_up_scratch_tables(
    spark, frame, library_ids, tmp_path, monkeypatch
):
    texts = {1: generate_text(1, 30), 2: None, 3: "left out"}
    scratch_files = []
    docs_df = frame(DOCUMENT_SCHEMA, [(*row, "web") for row in texts.items()])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def keep_first_two_docs(spark, docs, sf_dir):
        scratch_df = materialize(docs)
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in scratch_df.inputFiles()
        )
        return scratch_df.where("doc_id <= 2")

    stages = [("first_two", keep_first_two_docs), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "out")], spark
    )

    (sequence,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sequence.doc_ids == [1, 2]
    assert np.frombuffer(sequence.ids, TOKEN_TYPE).tolist() == [
        *library_ids(texts[1]),
        2,
        2,
    ]
    assert scratch_files and not any(map(Path.exists, scratch_files))


def test_empty_input_returns_no_rows(spark, frame, tmp_path):
    frame(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
