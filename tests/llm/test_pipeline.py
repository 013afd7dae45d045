from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from dropmill.llm import bpe, queries
from dropmill.llm.frames import materialize_any_columns
from dropmill.workspace import create_local_df
from tests.llm import corpus, plain


def run_stages(spark, documents_df, data_dir) -> dict[str, list]:
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize_any_columns(stage(spark, documents_df, data_dir))
        assert name == "bpe" or result_df.dtypes == documents_df.dtypes
        documents_df, outputs[name] = result_df, result_df.collect()
    outputs["decoded"] = bpe.decode(documents_df, queries.vocabulary()).collect()
    return outputs


def has_credential(text: str) -> bool:
    """Return whether the text contains a credential, ignoring long numbers that also match the hex pattern."""
    return any(
        not text[start:end].isdigit() for _, start, end in plain.find_base_secrets(text)
    )


def test_every_stage_takes_effect(spark, generated, generated_table):
    outputs = run_stages(spark, queries.table(spark, generated, "documents"), generated)
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in id_counts["toxicity"])
        for label in generated_table("labels")
    )
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, False] < 0.02 * outcomes[0, True]
    )

    class_ids = plain.near_copy_classes(
        *zip(*((row.doc_id, row.text) for row in outputs["toxicity"]))
    )
    assert (
        id_counts["near_duplicates"] == Counter(set(class_ids)) == id_counts["secrets"]
    )

    original_texts = {row.doc_id: row.text for row in outputs["near_duplicates"]}
    for row in outputs["secrets"]:
        assert (row.text != original_texts[row.doc_id]) == has_credential(
            original_texts[row.doc_id]
        )
        assert not has_credential(row.text) and row.n_chars == len(row.text)

    word_counts = {
        name: sum(len(plain.split_words(row.text)) for row in outputs[name])
        for name in ("secrets", "mixing")
    }
    assert (
        word_counts["mixing"] == pytest.approx(word_counts["secrets"], rel=0.02)
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    decoded = Counter((row.doc_id, row.decoded) for row in outputs["decoded"])
    assert decoded == Counter((row.doc_id, row.text) for row in outputs["mixing"])


@pytest.fixture
def labelled_folder(spark, tmp_path) -> str:
    labels_df = create_local_df(
        spark,
        [(1, 0), (3, None), (4, 0), (None, 1), (7, 1)],
        "doc_id bigint, toxic int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_edge_case_rows(spark, odd, labelled_folder):
    outputs = run_stages(spark, odd, labelled_folder)
    assert len(outputs["toxicity"]) == len(corpus.EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in outputs["secrets"]) == Counter(
        [0, 3, 4, 5, 7, 8, None]
    )
    assert len(outputs["bpe"]) == len(outputs["mixing"]) > 0


def test_empty_table(spark, empty, labelled_folder):
    empty.write.parquet(f"{labelled_folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, labelled_folder)
    assert (
        result_df.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
        and result_df.count() == 0
    )
