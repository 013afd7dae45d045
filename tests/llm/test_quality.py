from __future__ import annotations

from collections import Counter

from dropmill.llm import quality, queries
from dropmill.llm.quality import RULE_BITS, QualityPolicy
from tests.llm import corpus, plain
from tests.llm.corpus import generate_text

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = generate_text(1, 120)
# Maps each quality rule to a text designed to fail it.
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_windows": " ".join([generate_text(2, 30).replace("\n", " ")] * 2),
    "odd_word_length": " ".join(word * 6 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letter_words": " ".join(
        f"{word} {i}" for i, word in enumerate(CLEAN_TEXT.split())
    ),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": " buy ".join(generate_text(3, 400).split()[::3]),
    "repeated_lines": generate_text(4, 100) + f"\n{'longword' * 9}" * 9,
    "bullet_list": "- " + CLEAN_TEXT.replace("\n", "\n- "),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "...\n"),
}


def test_each_rule_sets_its_own_bit(spark):
    rows = (
        quality.evaluate_rules(
            corpus.make_documents(spark, [CLEAN_TEXT, *FAILING_TEXTS.values()])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failure_bits for row in rows] == [
        0,
        *(RULE_BITS[name] for name in FAILING_TEXTS),
    ]


def test_policies_and_ablations_need_only_the_ledger(spark, tmp_path):
    uppercase_with_symbols = FAILING_TEXTS["shouting"].replace(" ", "# ")
    truncated_bullets = FAILING_TEXTS["bullet_list"].replace("\n", "...\n")
    documents_df = corpus.make_documents(
        spark,
        [
            CLEAN_TEXT,
            *FAILING_TEXTS.values(),
            uppercase_with_symbols,
            truncated_bullets,
        ],
    )
    quality.write_ledger(documents_df, str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert "text" not in ledger_df.columns

    def get_kept_ids(policy: QualityPolicy) -> set[int]:
        return {
            row.doc_id
            for row in quality.apply_policy(ledger_df, policy).where("kept").collect()
        }

    current_policy = quality.CURRENT_POLICY
    assert get_kept_ids(current_policy) == {0, 9, 10} and get_kept_ids(
        quality.BASE_POLICY
    ) == set(range(13)) - {1, 2}
    ablations = {
        row.rule: row for row in quality.compute_ablations(ledger_df).collect()
    }
    for rule, row in ablations.items():
        remaining_rules = [
            tuple(name for name in names if name != rule)
            for names in (current_policy.required, current_policy.tolerated)
        ]
        assert row.n_regained == len(
            get_kept_ids(QualityPolicy(3, *remaining_rules, current_policy.tolerance))
            - get_kept_ids(current_policy)
        )
    shouting_row = ablations["shouting"]
    assert (shouting_row.n_failed, shouting_row.fails_with, shouting_row.implies) == (
        2,
        RULE_BITS["many_symbols"],
        0,
    )


def test_query_matches_reference_metrics_and_labels(spark, generated, generated_table):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_ledger(spark, generated).collect()
    }
    for document in generated_table("documents"):
        row = rows_by_id[document["doc_id"]]
        assert tuple(
            row[name] for name in BASE_METRIC_COLUMNS
        ) == plain.compute_base_metrics(document["text"])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in generated_table("labels")
    ]
    agreement = Counter(
        row.kept == bool(label) for row, label in labelled_rows if not row.base_failed
    )
    assert agreement[True] > 0.98 * agreement.total()


def test_edge_case_rows_and_empty_tables(spark, odd, empty):
    corpus.assert_preserves_input(
        quality.evaluate_rules(odd), odd, [*quality.METRICS, "failure_bits"]
    )
    edge_case_texts = [
        "a a a a",
        "a b c",
        "b c a b c",
        "x\n\n \n \nx\nx \nx\r\nx",
        "<|>&%$*#",
    ]
    for row in quality.evaluate_rules(
        corpus.make_edge_case_documents(spark).union(
            corpus.make_documents(spark, edge_case_texts)
        )
    ).collect():
        assert tuple(
            row[name] for name in BASE_METRIC_COLUMNS
        ) == plain.compute_base_metrics(row.text)
        assert row.n_words or row.failure_bits == RULE_BITS["too_few_words"]
    assert quality.compute_ablations(quality.write_ledger(empty)).count() == 0
