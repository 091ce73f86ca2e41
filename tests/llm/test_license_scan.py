"""Tests for license scanning. The notices are synthetic test data and do not grant any license."""

import textwrap

import pytest

from airstrata.llm.license_notices import Template, build_standard_templates
from airstrata.llm.license_scan import scan_licenses
from tests.llm.builders import (
    documents,
    edge_case_rows,
    random_text,
    sorted_rows,
    with_conflicting_columns,
)

MIT_GRANT = build_standard_templates()[0].wording


def collect_license_notices(spark, *texts, **options):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect(),
        key=lambda row: (row.doc_id, row.start),
    )


def test_identifies_each_template_inside_a_block_comment(spark):
    comments = [
        textwrap.indent(textwrap.fill(wording, 60), " * ")
        for _, wording in build_standard_templates()
    ]
    notices = collect_license_notices(
        spark,
        *[
            f"{random_text(1)}\n/*\n{comment}\n */\n{random_text(2)}"
            for comment in comments
        ],
    )
    expected = [
        (i, license_id, True, [])
        for i, (license_id, _) in enumerate(build_standard_templates())
    ]
    assert [
        (row.doc_id, row.license, row.confirmed, row.differences) for row in notices
    ] == expected
    assert min(row.saved_bytes for row in notices) > 0


def test_locates_multiple_notices_in_one_block(spark):
    text = "𝄞 All rights reserved.\nReleased under the MIT Licence.\nAll rights reserved. Licensed under CC BY-NC 4.0."
    assert [
        (row.license, text[row.start : row.end])
        for row in collect_license_notices(spark, text)
    ] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("MIT", "Released under the MIT Licence"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ]


def test_reports_each_notice_in_a_long_list_exactly_once(spark):
    templates = 2 * build_standard_templates()
    notices = collect_license_notices(
        spark,
        "\n\n".join(
            f"{random_text(i, 3)}: {wording}"
            for i, (_, wording) in enumerate(templates)
        ),
    )
    assert [row.license for row in notices] == [
        license_id for license_id, _ in templates
    ]


def test_confirms_notices_only_when_differences_are_benign(spark):
    notices = collect_license_notices(
        spark,
        MIT_GRANT.replace("any person", "any individual"),
        MIT_GRANT.replace("hereby granted", "hereby not granted"),
        "Licensed under the Apache License, Version 1.1",
        "This is not licensed under the MIT License",
        "She lost her driving license under the bridge.",
    )
    assert [
        (row.license, row.confirmed, list(map(tuple, row.differences)))
        for row in notices
    ] == [
        ("MIT", True, [("person", "individual")]),
        ("MIT", False, [("", "not")]),
        ("Apache-2.0", False, [("2", "1.1")]),
        ("MIT", False, []),
    ]


def test_short_statements_with_inserted_words_are_returned_unconfirmed(spark):
    statements = [
        ("MIT", "Distributed under the {} MIT License", "terms of the"),
        (
            "ISC",
            "Licensed under the {} ISC License",
            "terms and conditions of the very permissive",
        ),
        ("BSD-3-Clause", "Released under {} the BSD 3-Clause License", "the terms of"),
    ]
    expected = [
        (license_id, template.format(insertion), False, [("", insertion)])
        for license_id, template, insertion in statements
    ]
    expected.append(("MIT", "Licensed under the MIT License", True, []))
    text = ".\n".join(
        [random_text(1), *[wording for _, wording, _, _ in expected], random_text(2)]
    )
    assert [
        (
            row.license,
            text[row.start : row.end],
            row.confirmed,
            list(map(tuple, row.differences)),
        )
        for row in collect_license_notices(spark, text)
    ] == expected


def test_uses_custom_templates_and_rejects_undetectable_ones(spark):
    custom_template = Template(
        "House", "Use of this text needs a licence from the house of Bako"
    )
    assert [
        row.license
        for row in collect_license_notices(
            spark, custom_template.wording, MIT_GRANT, templates=[custom_template]
        )
    ] == ["House"]
    with pytest.raises(ValueError, match="could be found"):
        collect_license_notices(spark, templates=[Template("Mute", "Do as you please")])


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text}\nAll rights reserved.")
        for doc_id, text in edge_case_rows()
    ]
    notices_df = scan_licenses(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "end"
    )
    assert sorted_rows(notices_df.collect()) == sorted_rows(
        (doc_id, len(text) - 1) for doc_id, text in rows if text
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_license_notices(spark) == []
