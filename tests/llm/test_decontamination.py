"""Test that suffix arrays find exactly the same matches as a brute-force search."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payeelink.cluster import BROADCAST_BYTES
from payeelink.llm.decontamination import decontaminate, find_overlaps, longest_matches
from payeelink.llm.queries import benchmark_overlap
from payeelink.llm.queries_sql import BENCHMARK_OVERLAP
from payeelink.llm.suffix_array import NO_WORD, SuffixArray, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    create_documents_df,
    create_table_df,
    generate_text,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows, create_session


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def generate_two_word_vocab_texts(seed, count, word_limit):
    """Generate texts from a two-word vocabulary to produce many kinds of overlapping matches."""
    rng = random.Random(seed)
    return [
        (n, ", ".join(rng.choices("aB", k=rng.randrange(word_limit))))
        for n in range(count)
    ]


def brute_force_matches(text, item):
    """Return (start, common prefix length, item start, is left-maximal) for each suffix pair."""
    doc_words = tokenize_words(text)
    item_words = tokenize_words(item)
    return [
        (
            i,
            len(commonprefix([doc_words[i:], item_words[j:]])),
            j,
            not i * j or doc_words[i - 1] != item_words[j - 1],
        )
        for i in range(len(doc_words))
        for j in range(len(item_words))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


TOKEN_RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(1, 2), st.integers(1, 20)), max_size=6
)


@settings(deadline=None)
@given(TOKEN_RUNS_STRATEGY, TOKEN_RUNS_STRATEGY)
def test_finds_longest_match_per_suffix_with_long_overlaps(index_runs, query_runs):
    symbols, query = (
        [word for word, n in runs for _ in range(n)]
        for runs in (index_runs, query_runs)
    )
    symbols, query = [*symbols, 1, 2, 0], [*query, *symbols[3:], NO_WORD]
    index = SuffixArray(
        np.array(symbols), sort_suffixes(np.array(symbols)), np.array([0])
    )
    matches = index.longest_matches(np.array(query))
    for suffix, position, length in zip(
        matches.suffixes, matches.positions, matches.lengths
    ):
        prefix_lengths = [
            len(commonprefix([symbols[start:], query[suffix:]]))
            for start in range(len(symbols))
        ]
        assert length == prefix_lengths[position] == max(prefix_lengths)


@pytest.mark.parametrize(
    "broadcast_bytes", [2**26, 200], ids=["one_block", "several_blocks"]
)
def test_finds_all_maximal_matches(spark, broadcast_bytes):
    spark = create_session(spark, {BROADCAST_BYTES.setting: broadcast_bytes})
    texts = generate_two_word_vocab_texts(1, 30, 60)
    items = generate_two_word_vocab_texts(2, 8, 16)
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts),
        create_table_df(spark, "benchmark", items),
        6,
        300,
    )
    for doc_id, text, n_hit, matches in collect_sorted_rows(
        overlaps_df, "doc_id", "text", "n_hit", "matches"
    ):
        expected = sorted(
            (start, length, item_id, item_start)
            for item_id, item in items
            for start, length, item_start, is_left_maximal in brute_force_matches(
                text, item
            )
            if is_left_maximal and length >= min(6, len(tokenize_words(item)))
        )
        assert matches == expected, doc_id
        assert n_hit == len(
            {start + i for start, length, *_ in expected for i in range(length)}
        )


def test_finds_longest_match_per_suffix_across_shards(spark):
    texts = generate_two_word_vocab_texts(3, 30, 40)
    items = [*generate_two_word_vocab_texts(4, 5, 20), (9, "unheard of"), (10, None)]
    matches_df = longest_matches(
        create_documents_df(spark, texts),
        create_table_df(spark, "benchmark", items),
        200,
    )
    all_matches = {
        (item_id, item_start, length, doc_id, start)
        for item_id, item in items
        for doc_id, text in texts
        for start, length, item_start, _ in brute_force_matches(text, item)
        if length
    }
    rows = collect_sorted_rows(matches_df)
    assert set(rows) <= all_matches
    assert {row[:2]: row[2] for row in rows} == {
        row[:2]: row[2] for row in sorted(all_matches)
    }


def test_book_length_item_yields_single_match(spark):
    book = generate_text("book", 200_000)
    documents = create_documents_df(spark, [(1, f"Preface: {book}")])
    benchmark = create_table_df(spark, "benchmark", [(7, book)])
    assert collect_sorted_rows(find_overlaps(documents, benchmark), "matches") == [
        ([(1, 200_000, 7, 0)],)
    ]
    full_suffix_matches = longest_matches(documents, benchmark).filter(
        "item_start + length = 200000"
    )
    assert full_suffix_matches.count() == 200_000


def test_removes_only_documents_matching_a_full_window(spark):
    item = generate_text("item", 30)
    passage = item.encode().upper().decode().split()[5:15]
    texts = [
        (1, " -- ".join(passage)),
        (2, " ".join(passage[:9])),
        (3, passage[9]),
        (4, None),
    ]
    documents = create_documents_df(spark, texts, clashing=True)
    decontaminated_df = decontaminate(
        documents, create_table_df(spark, "benchmark", [(1, item)])
    )
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        documents.filter("doc_id > 1")
    )
    assert decontaminated_df.columns == documents.columns


EDGE_CASE_ITEMS = [
    *[(2, "two, words")] * 2,
    (10, "TWO"),
    (3, None),
    (4, "?!"),
    (5, "same " * 12),
    (None, "one"),
    (6, generate_text("very long", 40_000)[-300:]),
    (7, generate_text("repeated row")),
    (7, "École école"),
]


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "no_documents"]
)
@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []], ids=["odd", "no_items"])
def test_benchmark_overlap_matches_sql_on_edge_cases(spark, tmp_path, texts, items):
    data_dir = write_corpus(tmp_path, documents=texts, benchmark=items)
    actual = collect_sorted_rows(benchmark_overlap(spark, data_dir))
    assert Counter(actual) == Counter(run_corpus_sql(BENCHMARK_OVERLAP, data_dir))


def test_benchmark_overlap_matches_sql_in_single_pass_without_shuffle(
    spark, sample_data
):
    overlaps_df = benchmark_overlap(spark, sample_data)
    assert collect_sorted_rows(overlaps_df) == sorted(
        run_corpus_sql(BENCHMARK_OVERLAP, sample_data)
    )
    assert get_physical_plan(overlaps_df).count(
        "match_suffixes("
    ) == 1 and "Exchange" not in get_physical_plan(overlaps_df)
