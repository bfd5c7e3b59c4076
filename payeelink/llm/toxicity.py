"""Toxicity scoring using fuzzy lexicon matching and context weighting.

Every word is matched against the lexicon with Levenshtein automata. A hit takes its term's weight,
discounted if the word is misspelled or repeated. Quotations and reported speech lower the weight,
while second-person address raises it. The score is a logistic function of the summed weights.
The lexicon and the coefficients are learned from labelled documents in any language with
space-delimited words. Null or empty text has no hits and therefore gets the lowest score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    collect_list,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from payeelink.cluster import checkpoint
from payeelink.llm.batches import (
    lists,
    to_matrix,
    offsets,
    map_text_chunks,
    cache_per_worker,
)
from payeelink.llm.labelled import (
    SAMPLE_PER_CLASS,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from payeelink.llm.levenshtein import STEM_WILDCARD, NO_TERM, FuzzyLexicon
from payeelink.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    build_translation_table,
)

MAX_TERMS = 2_000

# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_TRANSLATION_TABLE = _LEETSPEAK_TABLE.translate(
    build_translation_table(NOT_ALPHANUMERIC)
)
# UTF-8 sequences for Latin-1 symbols and general punctuation such as curly quotes and dashes.
_MULTIBYTE_PUNCTUATION = (
    (re.compile(rb"\xc2[\x80-\xbf]"), b"  "),
    (re.compile(rb"\xe2\x80."), b"   "),
)

_QUOTE_OPEN = re.compile(
    r"""(?<![\w.,!?=])["'“‘«„](?:[^"'“”’»]|(?<=\w)['’](?=\w))*\Z"""
)
_QUOTE_CLOSE = re.compile(r"""["'“”’»](?!\w)""")
_QUOTED_LINE = re.compile(r"(?:\A|\n)>.*\Z")
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|writes|called|calling|quoted|quoting|according to|"
    r"the (?:word|term|slur|insult))\b[^.!?\n]*\Z",
    re.IGNORECASE,
)
_SECOND_PERSON = re.compile(r"\b(?:you|your|yourself|ur)\b", re.IGNORECASE)

_STEM_LENGTHS = range(4, 9)
_CANDIDATES_PER_TERM = 10
_MIN_PRECISION = 0.6
_MIN_EXAMPLES = 3
_STRONG_TERM_WEIGHT = 1.5
_PROVEN_PRECISION = 0.9
_PROVEN_OWN_PASSAGES = 0.75
_PROVEN_CHANCE = 1e-7
_MISSPELLING_FACTOR = 0.8
_MAX_NEIGHBOURS = 7

_CANDIDATE_TYPE = pa.struct({"text": pa.string(), "passage": pa.int32()})
_HIT_TYPE = pa.struct(
    {
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "offset": pa.int64(),
        "context": pa.string(),
        "weight": pa.float64(),
    }
)
_TOXICITY_RESULT_TYPE = pa.struct(
    {"hits": pa.list_(_HIT_TYPE), "signals": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class Term:
    """A lowercase word or stem, its weight and a per-edit multiplier (0 disables fuzzy matching)."""

    text: str
    weight: float = 1.0
    per_edit: float = _MISSPELLING_FACTOR


@dataclass(frozen=True)
class ContextWindow:
    """The window size in bytes on each side of a hit, and a weight multiplier per context type."""

    reach: int = 80
    quoted: float = 0.1
    addressed: float = 2.0
    reported: float = 0.3

    def weigh(self, text: bytes, start: int, end: int) -> tuple[str, float]:
        """Return the context type and weight multiplier for a span of the text."""
        before = text[max(0, start - self.reach) : start].decode(errors="ignore")
        after = text[end : end + self.reach].decode(errors="ignore")
        if (
            _QUOTED_LINE.search(before)
            or _QUOTE_OPEN.search(before)
            and _QUOTE_CLOSE.search(after)
        ):
            return "quoted", self.quoted
        if _SECOND_PERSON.search(before) or _SECOND_PERSON.search(after):
            return "addressed", self.addressed
        return (
            ("reported", self.reported)
            if _REPORTED_SPEECH.search(before)
            else ("plain", 1.0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of benign fuzzy matches (``ordinary``) and a logistic scorer.

    The ``coefficients`` apply to the intercept, the log of the total hit weight, and the square root
    of that weight per hundred words. The defaults give a usable model from a term list alone.
    """

    terms: tuple[Term, ...]
    ordinary: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-4.0, 2.5, 1.5)
    window: ContextWindow = ContextWindow()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        seed_terms: Iterable[str] = (),
        max_per_class: int = SAMPLE_PER_CLASS,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityModel:
        """Train on at most ``max_per_class`` documents per ``label`` (1 is toxic, 0 is clean).

        Up to ``max_terms`` mined terms, selected from ten times as many candidates, are added to
        ``seed_terms``. Without seed terms or toxic examples, the model flags nothing as toxic.
        """
        examples = sample_labelled_texts(documents, labels, max_per_class)
        examples = checkpoint(
            examples.withColumn("example", monotonically_increasing_id())
        )
        seeds = {text.lower(): Term(text.lower()) for text in seed_terms if text}
        mined = {term.text: term for term in _mine_terms(examples, max_terms)}
        return (
            cls(tuple((mined | seeds).values()))
            ._sparing(examples)
            ._calibrated(examples)
        )

    def findings(self, spark: SparkSession) -> Column:
        """Return a struct of lexicon ``hits`` and model features (``signals``) for each ``text``."""
        exact_terms = {term.text for term in self.terms if not term.per_edit}
        get_lexicon = cache_per_worker(
            spark, partial(FuzzyLexicon, [t.text for t in self.terms], exact_terms)
        )

        def extract_hits_and_features(texts: list[bytes]) -> pa.Array:
            words, vocabulary = _read(texts)
            matches = list(self._hits(texts, words, vocabulary, get_lexicon()))
            doc_indices = np.array([doc_index for doc_index, _ in matches], np.int64)
            hits = pa.array([hit for _, hit in matches], _HIT_TYPE)
            total_weight = np.bincount(
                doc_indices, hits.field("weight").to_numpy(), len(texts)
            )
            density = np.sqrt(100 * total_weight / (words.per_text + 20))
            features = np.column_stack(
                [np.ones(len(texts)), np.log1p(total_weight), density]
            )
            columns = [
                lists(doc_indices, hits, len(texts)),
                pa.array(features.tolist()),
            ]
            return pa.StructArray.from_arrays(columns, type=_TOXICITY_RESULT_TYPE)

        return map_text_chunks(
            extract_hits_and_features,
            from_arrow_type(_TOXICITY_RESULT_TYPE),
            make_valid_utf8("text"),
        )

    def score(self, findings: Column) -> Column:
        """Compute a text's toxicity probability, from 0 to 1, given its findings."""
        features = findings["signals"]
        return sigmoid(
            sum(weight * features[i] for i, weight in enumerate(self.coefficients))
        )

    def _hits(
        self,
        texts: list[bytes],
        words: TokenizedTexts,
        vocabulary: pa.StringArray,
        lexicon: FuzzyLexicon,
    ) -> Iterator[tuple[int, tuple]]:
        term_ids, edits = lexicon.match(vocabulary)
        matched = np.flatnonzero((term_ids != NO_TERM)[words.codes])
        doc_indices = np.searchsorted(words.bounds, matched, side="right") - 1
        starts = (
            words.starts[matched]
            - offsets([len(text) + 1 for text in texts])[doc_indices]
        )
        spans = np.column_stack(
            [doc_indices, words.codes[matched], starts, words.lengths[matched]]
        )
        hit_counts = Counter()
        for doc_index, code, start, length in spans.tolist():
            word = vocabulary[code].as_py()
            term = self.terms[term_ids[code]]
            distance = int(edits[code])
            if word not in self.ordinary:
                context, factor = self.window.weigh(
                    texts[doc_index], start, start + length
                )
                hit_counts[doc_index, word, context] += 1
                weight = (
                    term.weight
                    * term.per_edit**distance
                    * factor
                    / hit_counts[doc_index, word, context]
                )
                yield doc_index, (word, term.text, distance, start, context, weight)

    def _sparing(self, examples: DataFrame) -> ToxicityModel:
        """Return a copy of the model with a learned allowlist of benign fuzzy matches.

        The more benign neighbours a term has, the less weight its other fuzzy matches receive.
        Terms with too many are restricted to exact matching.
        """
        hits = inline(self.findings(examples.sparkSession)["hits"])
        fuzzy_hits = examples.select("example", "label", hits).where(
            col("word") != col("term")
        )
        match_cols = "word", "term", "edits"
        grouped = (
            fuzzy_hits.select("example", "label", *match_cols)
            .distinct()
            .groupBy(*match_cols)
        )
        benign_matches = (
            grouped.agg(avg("label").alias("toxic")).where("toxic <= 0.5").collect()
        )
        neighbour_counts = Counter(row.term for row in benign_matches)
        exact_terms = {
            term for term, count in neighbour_counts.items() if count > _MAX_NEIGHBOURS
        }

        def adjust_edit_factor(term: Term) -> Term:
            per_edit = (
                0.0
                if term.text in exact_terms
                else term.per_edit / (1 + neighbour_counts[term.text])
            )
            return replace(term, per_edit=per_edit)

        allowlist = (
            row.word
            for row in benign_matches
            if not row.edits or row.term not in exact_terms
        )
        return replace(
            self,
            terms=tuple(map(adjust_edit_factor, self.terms)),
            ordinary=frozenset(allowlist),
        )

    def _calibrated(self, examples: DataFrame) -> ToxicityModel:
        table = examples.select(
            self.findings(examples.sparkSession)["signals"], "label"
        ).toArrow()
        prior = np.array(self.coefficients)
        fitted = fit_logistic(
            to_matrix(table[0], len(prior)), table[1].to_numpy(), prior, ridge=1.0
        )
        return replace(self, coefficients=tuple(fitted.tolist()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity ``score`` and the lexicon ``hits`` that contributed to it.

    Each hit contains the ``word``, matched ``term``, edit distance (``edits``), byte ``offset`` in
    the text, ``context`` (quoted, reported, addressed or plain) and ``weight``.
    """
    findings = model.findings(documents.sparkSession)
    return documents.withColumns(
        {"score": model.score(findings), "hits": findings["hits"]}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep documents that score below ``threshold``, preserving the input columns."""
    return documents.where(
        model.score(model.findings(documents.sparkSession)) < threshold
    )


def _read(texts: list[bytes]) -> tuple[TokenizedTexts, pa.StringArray]:
    """Tokenize valid UTF-8 texts and return the words and their Unicode-lowercased vocabulary."""
    for pattern, spaces in _MULTIBYTE_PUNCTUATION:
        texts = [pattern.sub(spaces, text) for text in texts]
    words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
    return words, pc.utf8_lower(words.distinct.cast(pa.string()))


def _candidate_terms(texts: list[bytes]) -> pa.Array:
    """Extract each text's distinct words and any stems shared by two or more of them.

    ``passage`` fingerprints the context of a word's first occurrence and is null for stems.
    """
    words, vocabulary = _read(texts)
    encoded_vocab = vocabulary.dictionary_encode()
    doc_word_keys = words.owners << 32 | encoded_vocab.indices.to_numpy()[words.codes]
    keys, first_positions = np.unique(doc_word_keys, return_index=True)
    doc_indices = keys >> 32
    forms = encoded_vocab.dictionary.take(keys & 0xFFFFFFFF)
    chunks = [
        (
            doc_indices,
            forms,
            pa.array(_fingerprint_passages(words, doc_indices, first_positions)),
        )
    ]
    word_lengths = pc.utf8_length(forms).to_numpy()
    for length in _STEM_LENGTHS:
        long_enough = word_lengths >= length
        stems = pc.utf8_slice_codeunits(
            forms.filter(long_enough), 0, length
        ).dictionary_encode()
        keys, counts = np.unique_counts(
            doc_indices[long_enough] << 32 | stems.indices.to_numpy()
        )
        shared_stems = stems.dictionary.take(keys[counts > 1] & 0xFFFFFFFF)
        shared_stems = pc.binary_join_element_wise(shared_stems, STEM_WILDCARD, "")
        chunks.append(
            (
                keys[counts > 1] >> 32,
                shared_stems,
                pa.nulls(len(shared_stems), pa.int32()),
            )
        )
    doc_indices, *fields = zip(*chunks)
    candidates = pa.StructArray.from_arrays(
        list(map(pa.concat_arrays, fields)), type=_CANDIDATE_TYPE
    )
    return lists(np.concatenate(doc_indices), candidates, len(texts))


def _fingerprint_passages(
    words: TokenizedTexts, doc_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Fingerprint passages for deduplication using the lengths of the two words on each side."""
    first = words.bounds[doc_indices]
    last = words.bounds[doc_indices + 1] - 1
    context_lengths = (
        words.lengths[np.clip(positions + offset, first, last)]
        for offset in (-2, -1, 1, 2)
    )
    return (
        np.column_stack([lengths.astype(np.uint8) for lengths in context_lengths])
        .view(np.int32)
        .ravel()
    )


def _rank_candidate_terms(examples: DataFrame, max_candidates: int) -> pa.Table:
    """Return the top ``max_candidates`` terms, ranked by a lower confidence bound on precision.

    The columns are text, weight, clean example count, toxic example ids and a significance flag.
    A high-precision word is significant if most of its toxic examples have distinct passages, so
    they are not duplicates, and there are too many of them to be toxic by chance.
    """
    return_type = from_arrow_type(pa.list_(_CANDIDATE_TYPE))
    candidates = map_text_chunks(_candidate_terms, return_type, make_valid_utf8("text"))
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    is_toxic = col("label") == 1
    toxic_count = array_size("toxic_examples")
    example_count = col("uses")
    passage_count = col("passages")
    precision = toxic_count / (example_count + 1)
    precision_lower_bound = precision - sqrt(
        precision * (1 - precision) / example_count
    )
    is_significant = (
        (precision >= _PROVEN_PRECISION)
        & (passage_count >= _PROVEN_OWN_PASSAGES * toxic_count)
        & (F.pow(base_rate, passage_count) < _PROVEN_CHANCE)
    )
    return (
        examples.select("example", "label", inline(candidates))
        .groupBy("text")
        .agg(
            F.count("*").alias("uses"),
            collect_list(when(is_toxic, struct("example", "passage"))).alias(
                "toxic_uses"
            ),
        )
        .withColumn("toxic_examples", col("toxic_uses.example"))
        .where((precision >= _MIN_PRECISION) & (toxic_count >= _MIN_EXAMPLES))
        .withColumn("passages", array_size(array_distinct("toxic_uses.passage")))
        .orderBy(precision_lower_bound.desc(), F.length("text").desc(), "text")
        .limit(max_candidates)
        .select(
            "text",
            precision**2,
            example_count - toxic_count,
            "toxic_examples",
            is_significant,
        )
        .toArrow()
    )


def _mine_terms(examples: DataFrame, max_terms: int) -> list[Term]:
    """Greedily select words and stems that predict toxicity, highest confidence first.

    Unless it is significant, a candidate must remain precise after excluding examples covered by
    higher-ranked terms. This filters out words that only co-occur with insults, even in heavily
    duplicated text. It must also cover several examples, since any two share some rare word by
    chance. A stem gets no credit for examples covered by a longer, more specific stem.
    """
    terms = []
    examples_by_stem = {}
    coverage = Counter()
    for candidate in zip(
        *_rank_candidate_terms(examples, _CANDIDATES_PER_TERM * max_terms).columns
    ):
        text, weight, clean_count, example_ids, is_significant = (
            value.as_py() for value in candidate
        )
        if text.startswith(tuple(examples_by_stem)):
            continue
        prefix, is_stem = text.removesuffix(STEM_WILDCARD), text.endswith(STEM_WILDCARD)
        longer_stem_examples = (
            ids
            for stem, ids in examples_by_stem.items()
            if is_stem and stem.startswith(prefix)
        )
        remaining_ids = set(example_ids).difference(*longer_stem_examples)
        uncovered_count = sum(
            coverage[example_id] < _STRONG_TERM_WEIGHT for example_id in remaining_ids
        )
        min_support = max(
            _MIN_EXAMPLES, _MIN_PRECISION * (uncovered_count + clean_count + 1)
        )
        if uncovered_count < min_support and not is_significant:
            continue
        terms.append(Term(text, weight))
        if is_stem:
            # Double the weight, since each of a stem's examples contains at least two of its forms.
            examples_by_stem[prefix], weight = example_ids, 2 * weight
        coverage.update(dict.fromkeys(example_ids, weight))
    return terms[:max_terms]
