import pytest

from cindergrid.llm.license_templates import MIT_GRANT, TEMPLATES, LicenseTemplate
from cindergrid.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)


def scan(spark, texts: list[str]) -> list[list]:
    rows = scan_licenses(make_documents(spark, list(enumerate(texts)))).collect()
    return [row.license_findings for row in sorted(rows)]


def test_each_template_embedded_in_text_matches_only_its_own_license(spark):
    cases = [
        (generate_text(n, n % 300), template)
        for n, template in enumerate(TEMPLATES * 8)
    ]
    texts = [
        f"{prefix}\n{template.wording}\n{prefix[::-1]}" for prefix, template in cases
    ]
    for (prefix, template), findings in zip(cases, scan(spark, texts)):
        assert [
            (finding.license, finding.start, finding.differences)
            for finding in findings
        ] == [(template.license, len(prefix) + 1, [])]


def test_matches_wording_variants_but_rejects_changed_meaning(spark):
    variant_findings, *other_findings = scan(
        spark,
        [
            "# "
            + MIT_GRANT.replace("any person", "anyone").replace("\n", "\n# ").upper(),
            MIT_GRANT.replace("is hereby", "is not hereby"),
            "This is not licensed under the MIT License.",
            "Licensed under the Apache License, Version 1.1.",
            "A driving license gives permission to drive in reserved lanes.",
        ],
    )
    assert [(finding.license, finding.differences) for finding in variant_findings] == [
        ("MIT", ["-any", "-person", "+anyone"])
    ]
    assert other_findings == [[]] * 4


def test_short_notices_tolerate_a_few_inserted_words(spark):
    cases = {
        "Licensed under the terms of the MIT License": [("MIT", ["+terms", "+of"])],
        "Licensed under the GNU GPL v3": [("GPL-3.0", ["+gnu"])],
        "Licensed under the terms of the GNU LGPL v2.1": [
            ("LGPL-2.1", ["+terms", "+of", "+gnu"])
        ],
        "Released under the terms of the GNU General Public License v. 2": [
            ("GPL-2.0", ["+terms", "+of"])
        ],
        "Published under a pen name. Licensed under the terms of the ISC License": [
            ("ISC", ["+terms", "+of"])
        ],
        "Not licensed under the terms of the MIT License": [],
        "Licensed under anything but the MIT License": [],
        "Licensed under the terms of the Acme License": [],
        "Licensed under the Apache License 1.1, section 2": [],
        "Licensed under a Creative Commons Attribution Non-Commercial 4.0": [],
        "We respect all rights. Seats are reserved.": [],
    }
    texts = [
        *cases,
        *(
            f"{generate_text(n, 50)}\n{text}\n{generate_text(n, 50)}"
            for n, text in enumerate(cases)
        ),
    ]
    findings = [
        [(finding.license, finding.differences) for finding in doc_findings]
        for doc_findings in scan(spark, texts)
    ]
    assert findings == [*cases.values()] * 2


def test_finds_all_notices_in_long_text(spark):
    text = (
        f"Released under the MIT licence. {generate_text(1, 9000)} "
        + "All rights reserved. " * 40
    )
    assert [finding.license for finding in scan(spark, [text])[0]] == ["MIT"] + [
        "LicenseRef-All-Rights-Reserved"
    ] * 40


def test_edge_case_rows_have_no_findings(spark):
    result = scan_licenses(make_documents(spark, EDGE_CASE_ROWS))
    assert [row.license_findings for row in result.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    ) and preserves_extra_columns(result)


def test_rejects_template_without_cue_word(spark):
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("X", "Do what you want.")]
        )
