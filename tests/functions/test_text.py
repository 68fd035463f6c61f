import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, when

from tabulark.functions.delimited import field, is_valid_record
from tabulark.functions.text import (
    join_all_but_last,
    apply_rule,
    first_element,
    last_element,
    split_name,
    words,
)
from tests.support import evaluate_column_function

# Fictional names.
NAMES = [
    "Ann  B Cole",
    "Solo",
    "",
    " lead",
    "trail ",
    "a\tb\nc\x0bd\x0ce\rf",
    "no\xa0break",
]


def test_words_splits_on_single_spaces(spark):
    lines = ["hello world", "", " ", "a  b ", "tab\tstays"]
    assert evaluate_column_function(spark, words, "string", lines) == [
        line.split(" ") for line in lines
    ]


def test_extracts_name_parts(spark):
    def extract_parts(name):
        tokens = split_name(name)
        return array(
            first_element(tokens), last_element(tokens), join_all_but_last(tokens)
        )

    tokenized_names = [re.split(r"\s", name, flags=re.ASCII) for name in NAMES]
    expected = [
        [tokens[0], tokens[-1], " ".join(tokens[:-1])] for tokens in tokenized_names
    ]
    assert evaluate_column_function(spark, extract_parts, "string", NAMES) == expected


def test_array_helpers_handle_empty_and_null_arrays(spark):
    def extract_parts(tokens):
        return array(
            first_element(tokens), last_element(tokens), join_all_but_last(tokens)
        )

    assert evaluate_column_function(
        spark, extract_parts, "array<string>", [[], None]
    ) == [[None, None, ""], [None] * 3]


def test_apply_rule_passes_lists_and_skips_nulls(spark):
    def reverse_names(tokens):
        return apply_rule(lambda names: "-".join(names[::-1] + ["end"]), tokens)

    results = evaluate_column_function(
        spark, reverse_names, "array<string>", [["a", "b"], [], None]
    )
    assert results == ["b-a-end", "end", None]


def fields_by_hand(line):
    """Parse a semicolon-delimited line in pure Python, returning None if it is malformed."""
    fields, remaining = [], line + ";"
    while remaining:
        if remaining.startswith('"'):
            value, terminator, remaining = remaining[1:].partition('";')
        else:
            value, terminator, remaining = remaining.partition(";")
        if '"' in value or not terminator:
            return None
        fields.append(value)
    return fields


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('a;" \n', max_size=9), min_size=100, max_size=200))
def test_strict_field_parsing_matches_reference_parser(spark, lines):
    def parse_first_three_fields(line):
        return when(
            is_valid_record(line, ";"), array(*(field(line, ";", n) for n in range(3)))
        )

    expected = [
        fields and (fields + ["", ""])[:3] for fields in map(fields_by_hand, lines)
    ]
    assert (
        evaluate_column_function(spark, parse_first_three_fields, "string", lines)
        == expected
    )
