from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dropmill.llm import queries
from dropmill.llm.levenshtein import LexiconEntry, LexiconAutomaton
from dropmill.llm.toxicity import Term, ToxicityModel, fit_toxicity
from dropmill.workspace import create_local_df
from tests.llm import corpus, plain
from tests.llm.corpus import generate_text

RESULT_COLUMNS = ["score", "n_matches", "n_misspelled", "n_quoted"]
# Made-up insults.
INSULTS = ["grobnik", "flumpet", "zibberwock"]


def scores(spark, model: ToxicityModel, texts: list[str]) -> list[float]:
    return [
        row.score
        for row in model.score(corpus.make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéz*", max_size=9), min_size=1, max_size=30),
)
def test_automaton_finds_the_nearest_entry(lexicon, words):
    entries = [LexiconEntry(*item) for item in lexicon.items()]
    for word, index, edits in zip(
        words, *LexiconAutomaton(entries).match(pa.array(words))
    ):
        distances = [
            (plain.edit_distance(word, entry.spelling), i)
            for i, entry in enumerate(entries)
        ]
        assert (edits, index) == min(
            (d for d in distances if d[0] <= entries[d[1]].max_edits), default=(0, -1)
        )


def test_match_precedence_is_exact_then_stem_then_fuzzy():
    entries = [
        LexiconEntry("grob", stem=True),
        LexiconEntry("grobnik", 1),
        LexiconEntry("grobni", stem=True),
    ]
    words = ["gro", "grob", "grobnik", "grobnak", "grobnik" + "x" * 40, "xgrobnik"]
    indexes, edits = LexiconAutomaton(entries).match(pa.array(words))
    assert (indexes.tolist(), edits.tolist()) == (
        [-1, 0, 1, 0, 2, 1],
        [0, 0, 0, 0, 0, 1],
    )


def test_flags_misspellings_but_not_quotations(spark):
    model = ToxicityModel.of_words(INSULTS)
    toxic_texts = [
        "what a grobnik",
        "GROBNIK!!!",
        "such a gr0bnik",
        "a gro*nik",
        "zibbrwok,flumpet",
        'a "b" grobnik "c"',
    ]
    clean_texts = [
        'the sign read "go home grobnik" in red',
        "she said “grobnik”",
        "a grobbnnik",
        "nothing",
        '" ' * 2,
    ]
    assert (
        min(scores(spark, model, toxic_texts))
        > 0.5
        > max(scores(spark, model, clean_texts))
    )
    directed_score, baseline_score, reported_score = scores(
        spark, model, ["you big grobnik", "a big grobnik", "he said grobnik"]
    )
    assert directed_score > baseline_score > reported_score


def test_masked_terms_match_at_any_length_and_transposition_is_one_edit(spark):
    model = ToxicityModel.of_words(["zorp", "blork"])
    toxic_texts = ["z*rp", "zo@p", "bolrk", "bl*kr"]
    clean_texts = ["zrop", "z*p"]
    assert (
        min(scores(spark, model, toxic_texts))
        > 0.5
        > max(scores(spark, model, clean_texts))
    )


def compute_reference_score(model: ToxicityModel, words: list[str]) -> float:
    evidence = 0
    for position, word in enumerate(words):
        distances = (
            (plain.edit_distance(word, term.spelling), i, term)
            for i, term in enumerate(model.terms)
        )
        matches = [
            candidate
            for candidate in distances
            if candidate[0]
            <= (len(candidate[2].spelling) >= 5) + (len(candidate[2].spelling) >= 9)
        ]
        if matches:
            (edits, _, term), before, after = (
                min(matches),
                words[:position],
                words[position:],
            )
            scale = (
                0.5
                if "said" in before[-3:]
                else 1.5 if "you" in before[-3:] + after[:4] else 1
            )
            if before.count('"') % 2 and '"' in before[-8:] and '"' in after[:9]:
                scale = 0.15
            scale *= term.misspelled ** max(edits, "*" in word)
            evidence += (
                math.log1p(term.toxic_share / (term.clean_rate * len(words))) * scale
            )
    return 1 / (1 + math.exp(-model.bias - model.slope * math.log1p(evidence)))


def test_scores_match_reference_implementation(spark):
    rng = random.Random(3)
    model = ToxicityModel(
        (Term("zorp", False, 0.3, 1e-3), Term("grobnik", False, 0.02, 1e-4, 0.5)),
        -3,
        1.5,
    )
    vocabulary = [
        "zorp",
        "z*rp",
        "zarp",
        "grobnik",
        "gorbnik",
        "grbnk",
        '"',
        '"',
        "said",
        "you",
        *["and"] * 12,
    ]
    word_lists = [rng.choices(vocabulary, k=rng.randint(0, 40)) for _ in range(300)]
    assert scores(spark, model, list(map(" ".join, word_lists))) == pytest.approx(
        [compute_reference_score(model, words) for words in word_lists]
    )


def test_flags_misspellings_within_stems(spark):
    model = ToxicityModel((Term("grobni", stem=True), Term("grabnis", toxic_share=0.0)))
    # Synthetic misspelled and masked variants of a made-up insult.
    toxic_texts = ["such gr0bniks", "a gro*nikish act", "grbnik", "groobniks"]
    clean_texts = ["grabnis", "grubnak", "grob"]
    assert (
        min(scores(spark, model, toxic_texts))
        > 0.5
        > max(scores(spark, model, clean_texts))
    )


def test_learned_lexicon_ignores_near_duplicates_and_similar_clean_words(spark):
    rng = random.Random(1)
    toxic_texts = [
        f"{generate_text(seed, 60)} {' '.join(rng.sample(INSULTS, 2))}"
        for seed in range(40)
    ]
    toxic_texts += [
        f"{generate_text(500, 200)} bystander grobnik flumpet copy{'x' * n}"
        for n in range(40)
    ]
    clean_texts = [
        f"{generate_text(seed, 60)} {'trumpet flumped' * (seed % 5 == 0)}"
        for seed in range(100, 300)
    ]
    labels = [
        (id, int(id < len(toxic_texts))) for id in range(len(toxic_texts + clean_texts))
    ] + [(0, None), (None, 1), (0, 1)]
    model = fit_toxicity(
        corpus.make_documents(spark, toxic_texts + clean_texts),
        create_local_df(spark, labels, "doc_id bigint, toxic int"),
    )
    assert all(
        any(insult.startswith(term.spelling) for insult in INSULTS)
        for term in model.terms
        if term.toxic_share
    )
    filler = generate_text(999, 60)
    assert (
        min(
            scores(
                spark,
                model,
                [f"{filler} grobnik flumpet", f"{filler} grbnik zibberwok flmpet"],
            )
        )
        > 0.5
    )
    assert (
        max(
            scores(
                spark,
                model,
                [f"{filler} bystander", f"{filler} flumped flumped", filler],
            )
        )
        < 0.5
    )


def test_lexicon_includes_every_discriminative_term(spark):
    rng = random.Random(2)
    # Each made-up insult yields eight candidate terms: the full word and seven stems.
    insults = ["".join(rng.choices("bcdefghijoquvwxyz", k=10)) for _ in range(1100)]
    toxic_texts = [
        f"{generate_text(seed, 4)} {insult}" for seed, insult in enumerate(insults * 5)
    ]
    clean_texts = [generate_text(seed, 20) for seed in range(10_000, 16_000)]
    labels_df = create_local_df(
        spark,
        [(id, int(id < len(toxic_texts))) for id in range(11_500)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity(
        corpus.make_documents(spark, toxic_texts + clean_texts), labels_df
    )
    assert (
        min(scores(spark, model, [f"ka ta {insult} ma ra" for insult in insults])) > 0.5
    )


def test_query_has_high_recall_and_few_false_positives_on_held_out_labels(
    spark, generated
):
    data_dir = generated.removesuffix("sf0.01") + "sf0.1"
    result_df = queries.toxicity_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    rows = result_df.collect()
    assert all(
        row.held_out == (plain.assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )


def test_edge_case_rows_and_empty_tables(spark, odd, empty):
    labels_df = create_local_df(
        spark,
        [(0, 1), (1, 0), (4, 1), (5, 0), (7, 1), (8, 0)],
        "doc_id bigint, toxic int",
    )
    for model in (
        fit_toxicity(odd, labels_df),
        fit_toxicity(odd, labels_df.limit(0)),
        fit_toxicity(empty, labels_df),
    ):
        scored_df = model.score(odd)
        corpus.assert_preserves_input(scored_df, odd, RESULT_COLUMNS)
        assert all(
            0 <= row.score < 0.5 for row in scored_df.where("doc_id < 3").collect()
        )
    filtered_df = ToxicityModel.of_words(["one"]).drop_toxic(odd)
    assert filtered_df.columns == odd.columns and filtered_df.count() == odd.count() - 1
    assert model.score(empty).count() == 0
