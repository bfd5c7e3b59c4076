"""Test that token ids and decoded text match the ``tokenizers`` library for any lexicon."""

import hashlib
import os
import random
import unicodedata
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from payeelink.llm.bpe import BpeTokenizer, Codec, tokenizer_file
from payeelink.llm.merges import MergeTable
from payeelink.llm.queries import VOCABULARY, token_checksums
from payeelink.llm.transducer import Transducer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_table_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| 's 'LL ' The the ing 42 ! ... </w>".split(),
    *" \n\t\x1c\x85\xa0\u2003\u3000\u0301\u0338ΣİßǅÅ½中🙂",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    merges = MergeTable((TOKENIZER_DIR / VOCABULARY).read_bytes())
    words = [b"The", b"the", b"theing", b"!"]
    entries = zip(words, merges.encode_words(pa.array(words)).to_pylist())
    return Codec(merges, Transducer.compile(dict(entries)))


def assert_matches_reference_tokenizer(codec, reference, texts):
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected_ids
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == expected_texts


@settings(deadline=None)
@given(
    st.dictionaries(st.binary(max_size=4), st.lists(st.integers(0, 3), max_size=4)),
    st.lists(st.binary(max_size=5)),
)
def test_transducer_accepts_only_lexicon_words(tmp_path_factory, entries, extra_words):
    path = tmp_path_factory.mktemp("lexicon") / "words.fst"
    path.write_bytes(Transducer.compile(entries).to_bytes())
    words = [*entries, *extra_words, *(word[:-1] for word in entries)]
    in_lexicon, ids = Transducer.map_file(str(path)).look_up(
        pa.array(words, pa.binary())
    )
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries.get(word, []) for word in words]


def test_transducer_shares_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {a + b: [i, j] for a, i in stems.items() for b, j in suffixes.items()}
    # Expected states: start, one shared state per stem position, "i", "in", "e" and final.
    assert len(Transducer.compile(entries).final_outputs) == 9


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_arbitrary_text_matches_reference_tokenizer(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_all_bmp_characters_match_reference_tokenizer(codec, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    words = [f"A{c}\u0323b{unicodedata.normalize('NFD', c)}" for c in characters]
    assert_matches_reference_tokenizer(
        codec, library, [" ".join(words[i::100]) for i in range(100)]
    )


def test_long_words_match_reference_tokenizer(codec, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["th", "e", "in", "a", "é"], k=n))
        for n in (25, 35, 60, 20_000)
    ]
    assert_matches_reference_tokenizer(
        codec, library, [*texts, "a" * 47, "a" * 48, "a" * 49, "!" * 1001]
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        MergeTable((TOKENIZER_DIR / "byte_bpe_50k.json").read_bytes())


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_encodes_and_decodes_columns(spark, library, lexicon_words):
    documents = create_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    tokenizer = BpeTokenizer.for_corpus(
        documents, tokenizer_file(VOCABULARY), lexicon_words
    )
    rows = collect_sorted_rows(
        documents, "text", tokenizer.encode(), tokenizer.decode(tokenizer.encode())
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([-1, 320, None, 10**6],)], "ids array<int>"
    )
    encoded_invalid_utf8 = tokenizer.encode(lit(b"\xff").cast("string"))
    replacement_ids = library.encode("\ufffd").ids
    actual = collect_sorted_rows(
        invalid_ids_df, tokenizer.decode("ids"), encoded_invalid_utf8
    )
    assert actual == [("", replacement_ids), ("a</w>", replacement_ids)]


@pytest.mark.parametrize("odd", [False, True], ids=["sample", "odd"])
def test_token_checksums_match_reference_tokenizer(
    spark, library, sample_data, tmp_path, odd
):
    data_dir = (
        write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS) if odd else sample_data
    )
    expected = Counter()
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(part).hexdigest() for part in hash_inputs),
        ] += 1
    assert Counter(collect_sorted_rows(token_checksums(spark, data_dir))) == expected
