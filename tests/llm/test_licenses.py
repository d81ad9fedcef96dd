import textwrap

import pytest

from tests.checks import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from turnout.llm import plans
from turnout.llm.license_templates import TEMPLATES, LicenseTemplate
from turnout.llm.licenses import KEYWORD_PATTERN, LicenseScanner, scan_licenses

SCANNER = LicenseScanner(TEMPLATES, KEYWORD_PATTERN)
NOTICES = dict(reversed(TEMPLATES))


@pytest.mark.parametrize("n_around", [0, 15, 3000])
def test_distinguishes_each_template_from_similar_licenses(n_around):
    for i, (license_id, notice) in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(notice, 40), " * ")
        text = f"{random_text(n_around, i)}\n{comment}\n{random_text(n_around, -i)}"
        [finding] = SCANNER.scan(text)
        assert (finding.license_id, finding.confirmed) == (license_id, True)
        assert text[finding.start : finding.end] in comment


def test_matching_template_ranks_first():
    words = NOTICES["ISC"].lower().replace(",", "").split()
    assert SCANNER.rank(words)[0][1] == "ISC"


def test_wording_differences_determine_confirmation():
    # The notices are altered on purpose.
    [benign_edit] = SCANNER.scan(NOTICES["MIT"].replace("any person", "any one"))
    assert benign_edit[4:] == (True, ["person"], ["one"])
    [negated_grant] = SCANNER.scan(
        NOTICES["MIT"].replace("and/or sell", "but not sell")
    )
    assert negated_grant[4:] == (False, ["and", "or"], ["but", "not"])
    for text in (
        "Not released under the MIT License.",
        "under the Apache License, Version 1.1",
    ):
        assert [finding.confirmed for finding in SCANNER.scan(text)] == [False]
    assert SCANNER.scan("A driving license is needed under the law.") == []


def test_edge_case_rows_and_multiple_notices(spark):
    multi_license = f"Licenced under CC BY-SA 4.0. All rights reserved. {random_text(20_000, 0)} {NOTICES['MIT']}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, multi_license),
        *[(1, "under the MIT license. " * 300)] * 2,
    ]
    actual = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "licenses", "size(findings)"
    )
    expected = [(doc_id, [], 0) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (1, ["MIT"], 300)
    ] * 2
    expected.append(
        (None, ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved", "MIT"], 3)
    )
    assert_same_rows(actual, expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_keyword(spark):
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("own", "Do as you please.")]
        )


def test_detects_licenses_in_recorded_documents(spark, corpus_dir):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = plans.read_table(spark, corpus_dir, "documents").collect()
    expected = [
        (row.doc_id, [key for key in phrases if phrases[key] in row.text])
        for row in docs
    ]
    assert_same_rows(
        plans.license_findings(spark, corpus_dir).drop("findings"), expected
    )
