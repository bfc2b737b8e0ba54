import random

import pytest
from pyspark.sql.functions import length

from tallyloom.functions import text as rules
from tests.helpers import evaluate_column_function

ALPHABET = [
    *"aquoeQbZ'-_^]\\$",
    "qu",
    " of ",
    " the ",
    "ß",
    "ǆ",
    "İ",
    "Σ",
    "😀",
    *"\t\n\x85\xa0 ",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(12))) for _ in range(2000)]


def test_whitespace_chars_match_unicode_regex(spark):
    candidates = [chr(code_point) for code_point in range(0x3100)]
    matches = evaluate_column_function(
        spark, lambda text: text.rlike(r"(?U)\s"), candidates
    )
    assert (
        "".join(char for char, match in zip(candidates, matches) if match)
        == rules.WHITESPACE_CHARS
    )


def test_normalise_matches_python_strip_and_upper(spark, texts):
    assert evaluate_column_function(spark, rules.normalise, texts) == [
        text.strip().upper() for text in texts
    ]


def test_greeting_preserves_name(spark):
    greetings = evaluate_column_function(
        spark, rules.greeting, ["Jo", " 100%s", "", None]
    )
    assert greetings == ["Hello, Jo!", "Hello,  100%s!", "Hello, !", None]


def test_repeated_returns_empty_for_non_positive_count_and_null_above_limit(spark):
    counts = [3, 0, -(2**40), rules.MAX_REPEATS + 1, 2**40, None]
    assert evaluate_column_function(spark, rules.repeated, ["up,"] * 6, counts) == [
        "up,up,up,",
        "",
        "",
        *[None] * 3,
    ]


def test_title_case_examples(spark):
    cases = {
        "salt and stone": "Salt and Stone",
        "a way in": "A Way In",
        "The house OF The  year-BOOK ": "The House Of The Year-book",
        " \t": "",
        None: None,
    }
    assert evaluate_column_function(spark, rules.title_cased, list(cases)) == list(
        cases.values()
    )


def test_title_case_matches_python_reference(spark, texts):
    def to_title_case(text):
        words = text.split()
        inner_indices = range(1, len(words) - 1)
        return " ".join(
            (
                word
                if index in inner_indices and word in rules.MINOR_WORDS
                else word.capitalize()
            )
            for index, word in enumerate(words)
        )

    assert evaluate_column_function(spark, rules.title_cased, texts) == [
        to_title_case(text) for text in texts
    ]


def test_capitalised_matches_python_for_all_cased_letters(spark):
    letters = [
        chr(code_point)
        for code_point in range(0x10000)
        if chr(code_point).swapcase() != chr(code_point)
    ]
    words = [letter * 2 for letter in letters]
    assert evaluate_column_function(spark, rules.capitalised, words) == [
        word.capitalize() for word in words
    ]


@pytest.mark.parametrize("allowed", ["ao", "^]\\-$", "😀\n", ""])
def test_masking_with_literal_allowlist(spark, texts, allowed):
    expected = [
        "".join(char if char in allowed else "_" for char in text) for text in texts
    ]
    assert (
        evaluate_column_function(spark, lambda text: rules.masked(text, allowed), texts)
        == expected
    )


def test_masking_with_per_row_allowlist(spark, texts):
    allowlists = texts[::-1]
    expected = [
        "".join(c if c in allowed else "_" for c in text)
        for text, allowed in zip(texts, allowlists)
    ]
    masked = evaluate_column_function(
        spark, rules.masked, [*texts, None, "a"], [*allowlists, "a", None]
    )
    assert masked == [*expected, None, None]


def test_pig_latin_examples(spark):
    cases = {
        "otter plum": "otteray umplay",
        " quilt\n\nsquall ": "iltquay allsquay",
        "dry Oven": "dryay enOvay",
        "qu quu squ qusa": "quay uquay squay saquay",
        "\xa0": "",
        None: None,
    }
    assert evaluate_column_function(spark, rules.in_pig_latin, list(cases)) == list(
        cases.values()
    )


def test_pig_latin_splits_each_word_at_first_vowel(spark, texts):
    def to_pig_latin(word):
        masked_word = word.replace("qu", "qq")
        vowel_indices = (
            index for index, letter in enumerate(masked_word) if letter in "aeiou"
        )
        split_index = 2 if word.startswith("qu") else next(vowel_indices, 0)
        return f"{word[split_index:]}{word[:split_index]}ay"

    expected = [" ".join(map(to_pig_latin, text.split())) for text in texts]
    assert evaluate_column_function(spark, rules.in_pig_latin, texts) == expected


def test_handles_very_long_words_and_whitespace_runs(spark):
    text = "squ" * 200_000 + " " * 200_000 + "of a"
    assert evaluate_column_function(
        spark, lambda t: length(rules.in_pig_latin(t)), [text]
    ) == [600_011]
    assert evaluate_column_function(
        spark, lambda t: length(rules.title_cased(t)), [text]
    ) == [600_005]
