"""Tests for license detection. The notices in this file are synthetic test data and do not grant any license."""

from itertools import permutations

import pytest

from marketloom.llm.license_scan import LicenseScanner, scan_licenses
from marketloom.llm.license_templates import Template, standard_templates
from marketloom.llm.queries import license_notices, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    keeps_extra_columns,
)
from tests.support.compare import physical_plan


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(standard_templates())


def confirmed(scanner: LicenseScanner, text: str) -> list[str]:
    return [notice["license"] for notice in scanner.scan(text) if notice["confirmed"]]


@pytest.mark.parametrize(
    "setting",
    ["{}", "Before. {}. After.", "the of a " * 80 + "\n{}\n" + "under the a " * 80],
)
def test_identifies_each_template_regardless_of_surrounding_text(scanner, setting):
    templates = standard_templates()
    detected = [
        confirmed(scanner, setting.format(template.notice)) for template in templates
    ]
    assert detected == [[template.license] for template in templates]


def test_ignores_case_line_breaks_and_comment_markers(scanner):
    text = "/*\n * Copyright 2020 Nobody.\n *\n * LICENSED under the Apache\n * License, Version 2.0 (the 'License');\n"
    (notice,) = scanner.scan(text)
    assert (notice["license"], notice["confirmed"], notice["differences"]) == (
        "Apache-2.0",
        True,
        [],
    )
    assert (
        text[notice["start"] : notice["end"]]
        == "LICENSED under the Apache\n * License, Version 2.0"
    )
    assert notice["saved_bytes"] > 20


@pytest.mark.parametrize(
    ("text", "is_confirmed", "differences"),
    [
        ("Released under the MIT License.", True, [("licensed", "released")]),
        ("Licensed under the terms of the MIT License.", True, [("", "terms of the")]),
        ("This is not licensed under the MIT License.", False, [("", "not")]),
        ("Licensed under the Apache License, Version 1.1.", False, [("2", "1.1")]),
        ("Licensed under the modified MIT License.", False, [("", "modified")]),
    ],
)
def test_confirms_notice_only_when_differences_preserve_meaning(
    scanner, text, is_confirmed, differences
):
    (notice,) = scanner.scan(text)
    assert (notice["confirmed"], notice["differences"]) == (is_confirmed, differences)


def test_short_notice_outranks_partial_matches_of_longer_templates(scanner):
    dual_license_text = (
        "Licensed under the MIT License or the Apache License, Version 2.0"
    )
    assert confirmed(scanner, dual_license_text) == ["MIT", "Apache-2.0"]
    assert confirmed(
        scanner, "Content is available under CC BY-SA 4.0 unless noted."
    ) == ["CC-BY-SA-4.0"]


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            "Licensed under the MIT License and the GNU General Public License, version 3.",
            ["MIT", "GPL-3.0"],
        ),
        (
            "Licensed under the MIT License, the ISC License, or CC BY-NC 4.0.",
            ["MIT", "ISC", "CC-BY-NC-4.0"],
        ),
        (
            "Licensed under the Apache License, Version 2.0\n * and/or under the MIT License",
            ["Apache-2.0", "MIT"],
        ),
        (
            "Licensed under the MIT License, all rights reserved.",
            ["MIT", "All-Rights-Reserved"],
        ),
        ("Licensed under the MIT License and not the ISC License.", ["MIT"]),
        ("Licensed under the MIT License, or so. The ISC License is similar.", ["MIT"]),
        ("Licensed under the MIT License or", ["MIT"]),
        ("This is not licensed under the MIT License or the ISC License.", []),
    ],
)
def test_confirms_each_listed_license_unless_negated(scanner, text, licenses):
    assert confirmed(scanner, text) == licenses


def test_detects_any_license_pair_with_shared_prefix(scanner):
    prefix = "Licensed under "
    license_ids = {
        t.notice.removeprefix(prefix): t.license
        for t in standard_templates()
        if t.notice.startswith(prefix)
    }
    for first, second in permutations(license_ids, 2):
        assert confirmed(scanner, f"{prefix}{first} or {second}.") == [
            license_ids[first],
            license_ids[second],
        ], (first, second)


def test_ignores_license_keywords_in_unrelated_text(scanner):
    assert (
        list(
            scanner.scan(
                "She lost her driving license under the sofa. Permission to land is denied."
            )
        )
        == []
    )


def test_finds_all_notices_in_long_text_and_applies_strictest_terms(spark):
    long_text = (
        "Licensed under the MIT License\n"
        + "filler " * 200_000
        + "Licensed under CC BY-SA 4.0\nAll rights reserved"
    )
    *edge_case_rows, long_row = by_id(
        scan_licenses(corpus(spark, [*EDGE_CASE_TEXTS, long_text]))
    )
    assert (long_row.licenses, long_row.terms) == (
        ["All-Rights-Reserved", "CC-BY-SA-4.0", "MIT"],
        "restricted",
    )
    assert all(
        (row.notices, row.licenses, row.terms) == ([], [], None)
        for row in edge_case_rows
    )


def test_detects_exactly_the_licenses_named_in_sample_corpus(spark, sample_dir):
    license_ids = {
        "All rights reserved": "All-Rights-Reserved",
        "the Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the GNU General Public License, version 3": "GPL-3.0",
        "the MIT License": "MIT",
    }
    texts = [row.text for row in by_id(read_table(spark, sample_dir, "documents"))]
    expected = [
        [license_id for phrase, license_id in license_ids.items() if phrase in text]
        for text in texts
    ]
    assert [
        row.licenses for row in by_id(license_notices(spark, sample_dir))
    ] == expected


def test_custom_templates_with_edge_case_rows_and_empty_input(spark):
    custom_templates = [
        Template("House", "restricted", "Licensed for use in this house only")
    ]
    scanned_df = scan_licenses(
        edge_case_corpus(
            spark, "Licensed for use in this house only.", "terms", "notices"
        ),
        custom_templates,
    )
    rows = scanned_df.collect()
    assert [row.licenses for row in rows] == [["House"]] * 3 + [[], ["House"], []]
    assert keeps_extra_columns(rows)
    assert "Exchange" not in physical_plan(scanned_df)
    assert scan_licenses(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(
            corpus(spark, []), [Template("House", "restricted", "For this house only")]
        )
