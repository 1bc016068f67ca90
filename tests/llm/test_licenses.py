import pytest

from oddspend.llm.license_templates import TEMPLATES, Template
from oddspend.llm.licenses import scan_licenses
from tests.llm.corpus import awkward, documents, prose, drop_null_ids


def scan(spark, *texts, **options):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    )


def test_identifies_each_template_regardless_of_surrounding_text(spark):
    cases = [
        (template, prose(num_words, num_words) + " ")
        for template in TEMPLATES
        for num_words in (0, 7, 90, 400)
    ]
    actual = scan(
        spark, *(f"{padding}{template.text}\n{padding}" for template, padding in cases)
    )
    for (template, padding), row in zip(cases, actual):
        assert (row.licenses, row.category) == (
            [template.license],
            template.category,
        ), template
        assert [(finding.wording, finding.start) for finding in row.findings] == [
            ("exact", len(padding))
        ], template


def test_ignores_formatting_and_reports_strictest_category(spark):
    text = f"/* 😀 LICENSED UNDER THE APACHE\n * LICENSE, VERSION 2.0 */ {prose(1, 50_000)} All rights reserved."
    (row,) = scan(spark, text)
    assert (row.licenses, row.category) == (
        ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        "proprietary",
    )
    assert text[row.findings[1].start : row.findings[1].end] == "All rights reserved"


def test_reports_wording_differences_and_excludes_altered_licenses(spark):
    # These notices are deliberately corrupted for the test.
    reworded, negated, other_version = scan(
        spark,
        "Licensed under the GNU General Public Licence, version 3.",
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 9.0.",
    )
    (variant,) = reworded.findings
    assert (variant.wording, variant.missing_words, variant.added_words) == (
        "variant",
        ["license"],
        ["licence"],
    )
    assert reworded.licenses == ["GPL-3.0"]
    assert (
        negated.licenses,
        negated.findings[0].wording,
        negated.findings[0].added_words,
    ) == ([], "altered", ["not"])
    assert (other_version.licenses, other_version.findings[0].missing_words) == (
        [],
        ["2"],
    )


def test_finds_all_notices_across_block_boundaries(spark):
    notices = [
        "Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
    ] * 100
    (row,) = scan(spark, "\n".join(notices))
    assert [finding.license for finding in row.findings] == [
        "MIT",
        "CC-BY-NC-4.0",
        "CC-BY-4.0",
    ] * 100


def test_texts_without_a_notice_have_no_findings(spark):
    rows = awkward(
        ["My driving licence was released from the reserved drawer, with permission."]
    )
    actual = scan_licenses(documents(spark, rows)).collect()
    assert sorted(actual) == sorted(
        (doc_id, [], None, []) for doc_id, _ in drop_null_ids(rows)
    )
    assert scan(spark) == []


def test_custom_templates_require_a_cue_keyword(spark):
    templates = [
        Template(
            "LicenseRef-House",
            "restricted",
            "For use inside this company and by its staff alone.",
        )
    ]
    with pytest.raises(ValueError, match="needs a cue"):
        scan(spark, "", templates=templates)
    assert scan(spark, templates[0].text, templates=templates, cues="company")[
        0
    ].licenses == ["LicenseRef-House"]
