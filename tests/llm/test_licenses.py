"""Tests for license notice detection, which ranks candidates by compression and verifies them with a word diff."""

import textwrap

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_by_id, documents, generate_prose
from tests.support import collect_sorted_rows
from tidemark.llm.license_templates import TEMPLATES, LicenseTemplate
from tidemark.llm.licenses import scan_licenses

MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def test_detects_every_template_in_embedded_comment(spark):
    comments = [
        textwrap.indent(textwrap.fill(" ".join(template.text.split()), 60), "# ")
        for template in TEMPLATES
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id)}\n{text}\n{generate_prose(0)}")
            for doc_id, text in enumerate(comments)
        ],
    )
    expected = {doc_id: [template.license] for doc_id, template in enumerate(TEMPLATES)}
    assert collect_by_id(scan_licenses(docs), "notices.license") == expected


@pytest.mark.parametrize(
    ("notice", "license"),
    [
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("Released under the MIT License.", "MIT"),
    ],
)
def test_detects_short_notices_at_start_and_middle_of_sample_texts(
    spark, data_root, notice, license
):
    # Inject the notice into each sample text.
    texts, end_offsets = [], []
    for text in filter(
        None,
        pq.read_table(data_root / "sf0.01" / "documents.parquet")["text"].to_pylist(),
    ):
        lines = text.split("\n")
        for line_index in (0, len(lines) // 2):
            prefix = "\n".join([*lines[:line_index], notice])
            texts.append("\n".join([prefix, *lines[line_index:]]))
            end_offsets.append(len(prefix) - 1)
    actual = collect_by_id(scan_licenses(documents(spark, enumerate(texts))), "notices")
    missed_ids = [
        doc_id
        for doc_id, end in enumerate(end_offsets)
        if (license, end) not in [(n.license, n.end) for n in actual[doc_id]]
    ]
    assert len(texts) > 1_000 and missed_ids == []


def test_word_diff_accepts_or_rejects_best_match(spark):
    expected = {
        MIT_GRANT.replace("any person", "any individual"): [
            ("MIT", ["-person", "+individual"])
        ],
        MIT_GRANT.replace("hereby granted", "hereby not granted"): [],
        "Released under the GNU General Public License, version 4.": [],
        "This is not under the MIT License.": [],
        "You need a driving licence and permission to park.": [],
        "Under the MIT licence, or under CC BY-SA 4.0.": [
            ("MIT", []),
            ("CC-BY-SA-4.0", []),
        ],
    }
    actual = collect_by_id(
        scan_licenses(documents(spark, enumerate(expected))), "notices"
    )
    for doc_id, expected_notices in enumerate(expected.values()):
        assert [
            (notice.license, notice.differences) for notice in actual[doc_id]
        ] == expected_notices


def test_supports_custom_templates(spark):
    custom_template = LicenseTemplate(
        "House-1.0", "For use within the lighthouse keepers' guild"
    )
    docs = documents(spark, [(1, "é, for use within the lighthouse keepers' guild!")])
    ((notice,),) = collect_by_id(
        scan_licenses(docs, [custom_template], cues="guild"), "notices"
    ).values()
    assert notice[:3] == ("House-1.0", 3, 47) and notice.reduction > 0.7


def test_handles_edge_case_rows(spark):
    notice = " All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(3, 100_000) + notice),
        (4, notice * 150),
        *[(None, notice)] * 2,
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "size(notices)"
    )
    assert actual == [(None, 1), (None, 1), (1, 0), (2, 0), (3, 1), (4, 150)]
    assert scan_licenses(documents(spark, [])).collect() == []
