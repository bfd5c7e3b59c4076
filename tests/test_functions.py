"""Tests for column expressions against hand-computed results. All names and replies are synthetic."""

from fractions import Fraction
from itertools import product
from string import ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from payeelink.config import DEFAULT, Bands, Cleaning, Rollup
from payeelink.functions import decisions, names, replies, similarity, sql_text
from payeelink.functions.text import has_phrase, normalize, normalize_phrase


@pytest.fixture
def check(spark):
    """Return a helper that checks expressions over columns a, b and c against {input: expected} cases."""

    def assert_cases(cases, *expressions, schema="a string"):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        results = spark.createDataFrame(rows, schema).select(*expressions).collect()
        assert (
            dict(zip(cases, (tuple(r) if len(r) > 1 else r[0] for r in results)))
            == cases
        )

    return assert_cases


def test_normalize_removes_characters_without_inserting_spaces(check):
    cases = {
        "#B7 Velmo, Inc.": "B7 VELMO INC",
        " Straße_1  Café\xa0Pay ": "STRASSE_1  CAFPAY",
        "\tVelmo\n": "\tVELMO\n",
        "Ромашка": "",
        None: None,
    }
    check(cases, normalize("a"))
    check(cases, normalize(normalize("a")))


def test_denoise_removes_one_leading_code_and_whole_noise_words(check):
    cleaned = names.denoise("a", Cleaning())
    cases = {
        "#B7 Velmo, Inc.": ("Velmo, .", "Velmo,"),
        "12 34 orbek": ("34 Orbek", "34"),
        " 12 Orbek": ("12 Orbek", "12"),
        "Velmo Payment Systems": ("Velmo  Systems", "Velmo"),
        "Velmo S.p.A.": ("Velmo .", "Velmo"),
        "VELMO\tLLC x": ("Velmo\t X", "Velmo"),
        "CAFÉPAY o'neil-pay": ("Cafépay O'neil-", "Cafépay"),
        "PAYMENTS LLC": ("", ""),
        None: (None, None),
    }
    check(cases, cleaned, names.keyword(cleaned))


def test_cleaning_respects_custom_config(check):
    cleaning = Cleaning(
        code_pattern=r"^REF-\d+ ", noise_words=("c/o",), min_name_length=4
    )
    cases = {"ref-7 Velmo LLC c/o": "Velmo Llc", "7 Vel": "7 Vel", "c/o Vel": None}
    check(cases, names.cleaned_key("a", cleaning))


def test_candidate_name_rejects_short_or_mostly_digit_names(check):
    cases = {
        "\xa0AB\t": ("AB", False),
        "A": (None, False),
        "1234567ABC": (None, False),
        "123456ABCD": ("123456ABCD", False),
        "1.2.3-4.5": ("1.2.3-4.5", True),
        "12\n": (None, False),
        None: (None, False),
    }
    check(cases, names.candidate_name("a", DEFAULT), names.looks_numeric("a"))


def test_parses_banded_replies_in_lenient_and_strict_modes(check):
    cases = {
        "MATCHED_NAME: **Velmo [Co]** \nEXPLANATION: a\nb": (
            "Velmo Co ",
            "a",
            "Velmo Co",
            "a",
        ),
        "MATCHED_NAME:\nEXPLANATION: y": ("EXPLANATION: y", "y", None, None),
        "matched_name: Velmo": ("", "", None, None),
        None: (None, None, None, None),
    }
    check(cases, *replies.parse_banded("a"), *replies.parse_banded_strict("a"))


def test_parse_tagged_reads_match_up_to_pipe_delimiter(check):
    cases = {
        '[MATCH]: Velmo\'s "Co" | [REASON]: a *b* \nc': ("Velmos Co", "a *b*"),
        "[MATCH]: Velmo\nmore": ("Velmo\nmore", ""),
        "no idea": ("", ""),
        None: (None, None),
    }
    check(cases, *replies.parse_tagged("a"))


def test_banded_outcome_at_threshold_boundaries(check):
    reply = "MATCHED_NAME: Velmo Co\nEXPLANATION: same brand"
    cases = {
        (95.0, reply): ("Velmo", "CHILD"),
        (94.99, reply): ("Velmo Co", "PARENT"),
        (75.0, "MATCHED_NAME: Invalid"): ("Invalid", "UNMATCHED"),
        (80.0, "no idea"): ("", "PARENT"),
        (80.0, None): (None, "UNMATCHED"),
        (74.99, reply): ("No Clear Match", "UNMATCHED"),
        (None, reply): (None, "UNMATCHED"),
    }
    band = decisions.confidence_band(col("a"), 75, 95)
    name, level, _ = decisions.banded_outcome(
        band, lit("Velmo"), col("b"), Bands()
    ).values()
    check(cases, name, level, schema="a double, b string")


def test_reply_takes_precedence_over_high_scoring_candidate(check):
    cases = {
        (99.0, "Orbek", "[MATCH]: Velmo | [REASON]: x"): "Velmo",
        (90.0, "Orbek", "[MATCH]: unmatched | [REASON]: x"): "Orbek",
        (90.0, "Orbek", "[MATCH]: X"): "Orbek",
        (89.99, "Orbek", None): "No Clear Match",
        (95.0, "1.2-3", None): "No Clear Match",
        (None, None, None): "No Clear Match",
    }
    name, _ = decisions.reply_first_outcome(*map(col, "abc"), DEFAULT).values()
    check(cases, name, schema="a double, b string, c string")


def test_audit_text_includes_configured_thresholds(check):
    rollup = Rollup(parent=80, child=90)
    cases = {
        90.0: "High Confidence S&P Match (>=90)",
        80.0: "Parent/Legal Entity Roll-up (80-89)",
        79.99: "Unmatched - Review required",
        None: "Unmatched - Review required",
    }
    text = decisions.audit_text(decisions.level_from_score(col("a"), rollup), rollup)
    check(cases, text, schema="a double")


def test_trigram_hashes_have_no_collisions(spark):
    alphabet = ascii_uppercase + digits + "_ \t\n\v\f\r"
    trigrams_df = spark.createDataFrame(
        [("".join(chars),) for chars in product(alphabet, repeat=3)]
    )
    assert (
        trigrams_df.select(F.hash(col("_1").cast("binary"))).distinct().count() == 43**3
    )


def test_score_rounding_matches_exact_arithmetic(check):
    factors = [
        Fraction(b, 10) * Fraction(w, 100) for b in (10, 12, 13, 14) for w in (100, 95)
    ]
    cases = {
        (overlap, total_size, float(factor)): int(
            20_000 * factor * overlap / total_size + Fraction(1, 2)
        )
        / 100
        for total_size in range(2, 130)
        for overlap in range(1, total_size // 2 + 1)
        for factor in factors
    }
    score = similarity.to_score(2 * col("a") / col("b") * col("c"))
    check(cases, score, schema="a int, b int, c double")


def test_invalid_vectors_become_null(check):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        (0.0, 0.0),
        (1.0, None),
        (1.0, nan),
        (1.0, infinity),
        (-infinity, 1.0),
    ]
    cases = {(0.0, -2.0): True} | dict.fromkeys(invalid_vectors, False)
    vector = array("a", "b")
    check(
        cases,
        similarity.valid_vector_or_null(vector, 2).isNotNull(),
        schema="a float, b float",
    )
    check(
        {(1.0, 1.0): None},
        similarity.valid_vector_or_null(vector, 3),
        schema="a float, b float",
    )


def test_code_fences_are_stripped_in_order(check):
    cases = {
        "```sql\nSELECT `a`\n```\xa0": "SELECT `a`",
        "```SQL SELECT 1```": "SQL SELECT 1",
        "```sql```": "",
        None: None,
    }
    check(cases, sql_text.strip_fences(col("a")))


def test_extracts_table_names_after_from_and_join(check):
    cases = {
        "select valid_from x FROM `Hub`.a.B join\n c": ["hub.a.b", "c"],
        "SELECT 1 FROM (SELECT 2)": [],
    }
    check(cases, sql_text.extract_table_names("a"))


def test_phrases_match_whole_words(check):
    cases = {"In PORT-Elm?": True, "Newport Elm": False, "port elmer": False}
    check(cases, has_phrase(normalize_phrase("a"), lit("port elm")))
