"""Tests for licence detection. All copyright holders named here are fictional."""

import textwrap
from importlib.resources import files

from tabulark.llm.licence_catalogue import iter_known_texts
from tabulark.llm.licences import scan_licences
from tabulark.sources.literal import from_rows
from tests.llm.brute_force import sha256
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PYTHON_NODES,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def scan(spark, texts, catalogue_df=None):
    return sorted(
        scan_licences(make_texts_df(spark, enumerate(texts)), catalogue_df).collect()
    )


def get_licence_text(licence):
    return next(
        text
        for name, _, text in iter_known_texts()
        if name == licence and text[0] == "\n"
    )


def test_each_known_text_matches_only_its_own_licence(spark):
    licences, terms, texts = zip(*iter_known_texts())
    actual = [
        (row.licences, row.terms, row.is_licence_text) for row in scan(spark, texts)
    ]
    assert actual == [
        ([licence], licence_terms, True)
        for licence, licence_terms in zip(licences, terms)
    ]


def test_matching_ignores_formatting_copyright_and_spelling_but_not_wording(spark):
    mit = get_licence_text("MIT")
    bsd = get_licence_text("BSD-3-Clause")
    mit_variants = [
        f"Copyright (c) 2019-2024 Jo Doe\n© Acme Ltd\n{mit}",
        textwrap.indent(textwrap.fill(mit, 31), " * ").upper(),
        mit.replace("sublicense", "sublicence").replace('"', "“").replace("\n", "\r\n"),
        mit.replace("HOLDERS", "OWNERS").replace(" and ", " & "),
    ]
    bulleted_bsd = bsd.replace("1.", "*").replace("2.", "(b)")
    modified_texts = [mit.replace("free of charge", "for a fee"), mit + " Do no evil."]
    titled_bsd = f"BSD 3-Clause Licence\n\nCopyright 2001 Acme\nAll rights reserved.\n{bulleted_bsd}"
    *mit_rows, bsd_row, reworded_row, extended_row = scan(
        spark, [*mit_variants, titled_bsd, *modified_texts]
    )
    assert {(*row[1:3], *row.licences) for row in mit_rows} == {
        (mit_rows[0][1], True, "MIT")
    }
    assert (bsd_row.is_licence_text, bsd_row.licences) == (True, ["BSD-3-Clause"])
    assert (
        reworded_row.is_licence_text,
        reworded_row.licences,
        extended_row.is_licence_text,
    ) == (False, [], False)


def test_detects_full_text_of_long_licences(spark):
    licences = """Apache-2.0 MPL-2.0 EPL-2.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only
    Zlib BSL-1.0 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0""".split()
    licence_dir = files("tabulark.llm") / "licence_texts"
    texts = [
        (licence_dir / f"{licence}.txt").read_text(encoding="utf-8")
        for licence in licences
    ]
    texts_with_copyright = [
        f"Copyright 2020 Jo Doe\n\n{textwrap.indent(text, '# ')}" for text in texts
    ]
    apache = texts[0].partition("APPENDIX")[0]
    *matched_rows, modified_row = scan(
        spark, [*texts_with_copyright, apache, apache.replace("no-charge", "paid")]
    )
    assert [row.licences for row in matched_rows] == [
        [name] for name in [*licences, "Apache-2.0"]
    ]
    assert (
        all(row.is_licence_text for row in matched_rows)
        and not modified_row.is_licence_text
    )


def test_detects_embedded_notices_and_headers(spark):
    header = textwrap.indent(get_licence_text("Apache-2.0"), "# ", lambda line: True)
    expected = {
        f"{header}\n\nimport os": (["Apache-2.0"], "permissive"),
        "a\nThis project is distributed under the terms of the GNU GPL v3.0.\nb": (
            ["GPL-3.0-only"],
            "copyleft",
        ),
        "Licensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
        ),
        "It was never released under the MIT License.": ([], None),
    }
    assert [row[-2:] for row in scan(spark, expected)] == list(expected.values())


def test_custom_catalogue_replaces_default(spark):
    entries = [
        ("House", "secret", "Keep it quiet!"),
        ("Blank", "secret", "..."),
        (None,) * 3,
    ]
    catalogue_df = from_rows(
        spark, entries, "licence string, terms string, text string"
    )
    rows = scan(spark, ["keep it\nquiet", "", get_licence_text("MIT")], catalogue_df)
    assert [row[-2:] for row in rows] == [(["House"], "secret"), ([], None), ([], None)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = scan_licences(
        with_conflicting_columns(
            make_texts_df(spark, EDGE_CASE_ROWS), "terms", "digest", "key"
        )
    )
    assert not any(node in get_query_plan(result_df) for node in PYTHON_NODES)
    rows = result_df.collect()
    assert len(rows) == len(set(EDGE_CASE_ROWS)) and not any(
        row.licences for row in rows
    )
    assert sum(row.canonical_sha256 == sha256("") for row in rows) == 4
