"""Tests for the Levenshtein automaton, context detection and toxicity scoring on held-out data.

All insults and their misspellings are made up for these tests.
"""

from functools import cache

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from payeelink.llm.levenshtein import NO_TERM, FuzzyLexicon, allowed_edits
from payeelink.llm.queries import toxicity_scores
from payeelink.llm.toxicity import Term, ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows

WORDLIST_MODEL = ToxicityModel(
    tuple(map(Term, ["nitwit", "blockhead", "oaf", "dummköpf*"]))
)


@cache
def distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, distance(left[1:], right) + 1, distance(left, right[1:]) + 1
    )


def nearest(word, terms, exact_terms):
    max_edits = [0 if term in exact_terms else allowed_edits(term) for term in terms]
    candidates = [
        (
            (
                min(distance(word[:end], term[:-1]) for end in range(len(word) + 1)),
                True,
                term_id,
            )
            if term.endswith("*")
            else (distance(word, term), False, term_id)
        )
        for term_id, term in enumerate(terms)
    ]
    matches = (
        candidate for candidate in candidates if candidate[0] <= max_edits[candidate[2]]
    )
    edits, _, term_id = min(matches, default=(0, False, NO_TERM))
    return term_id, edits


@settings(deadline=None)
@given(
    st.lists(st.from_regex(r"[aé]{1,11}\*?", fullmatch=True), unique=True, max_size=8),
    st.lists(st.text("aaééz🙂", max_size=12), max_size=40),
)
def test_automaton_finds_nearest_term(terms, words):
    words += [
        term[:i] + "z" + term[i + 2 :] for term in terms for i in range(len(term))
    ]
    for exact_terms in ([], terms[::2]):
        term_ids, edits = FuzzyLexicon(terms, exact_terms).match(
            pa.array(words, pa.string())
        )
        assert list(zip(term_ids, edits)) == [
            nearest(word, terms, exact_terms) for word in words
        ]


def test_flags_misspelled_insults_but_not_quotations(spark):
    expected = {
        "You nitwit.": (True, [("nitwit", 0, 4, "addressed")]),
        "you N1TW1T": (True, [("nitwit", 0, 4, "addressed")]),
        "you blokhed, you nittwit": (
            True,
            [("blockhead", 2, 4, "addressed"), ("nitwit", 1, 17, "addressed")],
        ),
        "DUMMKÖPFE—oaf": (
            True,
            [("dummköpf*", 0, 0, "plain"), ("oaf", 0, 13, "plain")],
        ),
        "you dumköpfe": (True, [("dummköpf*", 1, 4, "addressed")]),
        "The sign read “you nitwit, don't park”.": (
            False,
            [("nitwit", 0, 21, "quoted")],
        ),
        "Bo wrote:\n> you blockhead\nThat was rude.": (
            False,
            [("blockhead", 0, 16, "quoted")],
        ),
        "The word nitwit is old.": (False, [("nitwit", 0, 9, "reported")]),
        '"Fine," you nitwit, "fine."': (True, [("nitwit", 0, 12, "addressed")]),
        "You bake a loaf of oats.": (False, []),
    }
    documents_df = create_documents_df(spark, list(enumerate(expected)), clashing=True)
    scored_df = score_toxicity(documents_df, WORDLIST_MODEL)
    actual = {
        text: (score >= 0.5, [hit[1:5] for hit in hits])
        for text, score, hits in collect_sorted_rows(scored_df, "text", "score", "hits")
    }
    assert actual == expected
    assert get_physical_plan(scored_df).count("find_abuse(") == 1
    clean_texts = [text for text, (is_toxic, _) in expected.items() if not is_toxic]
    clean_df = documents_df.where(col("text").isin(clean_texts))
    assert collect_sorted_rows(
        drop_toxic(documents_df, WORDLIST_MODEL)
    ) == collect_sorted_rows(clean_df)


def test_learns_lexicon_without_flagging_similar_benign_words(spark):
    insults = ["grobnik snarvel", "snarvel quozzle", "quozzle grobnik"]
    texts = [
        (n, f"{generate_text(n)} {insults[n % 3] if n < 30 else 'snarve'}")
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 30)) for n in range(200)], ["doc_id", "label"]
    )
    model = ToxicityModel.fit(
        create_documents_df(spark, texts), labels_df, seed_terms=["Oaf"]
    )
    assert {"grobnik", "snarvel", "quozzle", "oaf"} <= {
        term.text for term in model.terms
    }

    endings = ["Grobnick, qu0zzle, quozle!", "snarve snarve snarve", ""]
    test_docs = [
        (n, f"{generate_text(1000 + n)} {ending}") for n, ending in enumerate(endings)
    ]
    test_docs.append(
        (
            3,
            generate_text("long", 30_000)
            + " you grobnik, you snarvel, you quozzle" * 3,
        )
    )
    assert collect_sorted_rows(
        drop_toxic(create_documents_df(spark, test_docs), model), "doc_id"
    ) == [(1,), (2,)]


def test_lexicon_excludes_benign_words_from_duplicated_toxic_text(spark):
    duplicate_docs = [
        (n, f"{generate_text('copied', 400)} {n} grobnik snarvel") for n in range(60)
    ]
    unique_docs = [
        (n, generate_text(n) + " grobnik snarvel" * (n < 80)) for n in range(60, 200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 80)) for n in range(200)], ["doc_id", "label"]
    )
    model = ToxicityModel.fit(
        create_documents_df(spark, duplicate_docs + unique_docs), labels_df
    )
    assert {term.text for term in model.terms} == {"grobnik", "snarvel"}


def test_learns_insults_that_always_cooccur(spark):
    insults = ["grobnik", "snarvel", "quozzle", "twonk", "wuzzock"]

    def generate_toxic_text(n):
        return " ".join(
            f"{generate_text(f'{n} {insult}', 20)} {insult}" for insult in insults
        )

    texts = [
        (n, f"{generate_toxic_text(n) if n < 20 else ''} {generate_text(n)}")
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(200)], ["doc_id", "label"]
    )
    model = ToxicityModel.fit(create_documents_df(spark, texts), labels_df)
    assert {term.text for term in model.terms} == set(insults)


def test_learns_full_stems_and_ignores_spuriously_correlated_words(spark):
    toxic_docs = [
        (n, f"{generate_text(n)} grobnik{chr(97 + n)} grobnik{chr(109 + n)}")
        for n in range(12)
    ]
    mislabeled_docs = [(n, f"{generate_text(n)} teapot") for n in (12, 13)]
    clean_docs = [(n, generate_text(n)) for n in range(14, 200)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 14)) for n in range(200)], ["doc_id", "label"]
    )
    model = ToxicityModel.fit(
        create_documents_df(spark, toxic_docs + mislabeled_docs + clean_docs), labels_df
    )
    assert [term.text for term in model.terms] == ["grobnik*"]


def test_learned_stem_allows_fuzzy_matches_unless_similar_to_benign_words(spark):
    def inflect(stem, n):
        return f"{stem}{chr(97 + n % 12)} {stem}{chr(109 + n % 12)}"

    stems = ["grobnik"] * 12 + ["snarvel"] * 12 + ["snorvel"] * 100
    texts = [
        (n, f"{generate_text(n)} {inflect(stem, n)}") for n, stem in enumerate(stems)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 24)) for n, _ in texts], ["doc_id", "label"]
    )
    model = ToxicityModel.fit(create_documents_df(spark, texts), labels_df)
    assert {t.text: t.per_edit > 0 for t in model.terms} == {
        "grobnik*": True,
        "snarvel*": False,
    }

    endings = [
        "grubniks, gorbniks, grobbnikes, grobnk",
        "snorvelling snurvels snirvels snervels",
    ]
    test_docs = [
        (n, f"{generate_text(1000 + n)} {ending}") for n, ending in enumerate(endings)
    ]
    assert collect_sorted_rows(
        drop_toxic(create_documents_df(spark, test_docs), model), "doc_id"
    ) == [(1,)]


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, large_sample_data
):
    scores = toxicity_scores(spark, large_sample_data).where("held_out").toPandas()
    labeled_scores = scores.merge(
        pd.read_parquet(f"{large_sample_data}/labels.parquet")
    )
    flag_rate_by_label = labeled_scores.groupby("toxic")["predicted"].mean()
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.005


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    scores = toxicity_scores(spark, sample_data).toPandas()
    labeled_scores = scores.merge(pd.read_parquet(f"{sample_data}/labels.parquet"))
    flipped_labels = zip(
        labeled_scores["doc_id"],
        labeled_scores["quality"],
        labeled_scores["toxic"] ^ labeled_scores["held_out"].astype(int),
    )
    texts = read_table_rows(sample_data, "documents", "doc_id", "text")
    rescored_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    )
    pd.testing.assert_frame_equal(rescored_df.toPandas(), scores)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            *((n, None, n % 2) for n in range(-4, 5)),
            (50, 1, 1),
            (50, 1, 0),
            (None, 1, 1),
            (51,),
        ],
    ],
    ids=["none", "odd"],
)
def test_scores_all_edge_case_rows(spark, tmp_path, labels):
    scored_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS, labels=labels)
    )
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score < 0.5 for score in scores
    )


def test_handles_invalid_utf8(spark):
    malformed_df = spark.range(1).select(
        lit(b"you \xff\xe2 nitwit \xc2").cast("string").alias("text")
    )
    assert (
        score_toxicity(malformed_df, WORDLIST_MODEL).select("score").first().score > 0.5
    )
