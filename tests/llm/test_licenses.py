"""Tests for license scanning. All files and copyright holders are fictional."""

import math
import textwrap

import pytest

from tests.llm.support import (
    in_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillscope.llm.license_templates import PROPRIETARY, standard_templates
from tillscope.llm.licenses import UNRECOGNISED, TemplateMatcher, scan_licenses
from tillscope.workspace import create_inline_table

MATCHER = TemplateMatcher(standard_templates())
FULL_TEXTS = dict(reversed(standard_templates()))


def create_files_df(spark, rows):
    schema = {
        "doc_id": "bigint",
        "repository": "string",
        "path": "string",
        "text": "string",
    }
    return with_conflicting_columns(
        create_inline_table(spark, schema, rows).coalesce(2)
    )


def test_cosine_similarity_uses_tf_idf_weights():
    matcher = TemplateMatcher([("A", "free use"), ("B", "free")])
    common_idf, rare_idf = math.log(2), math.log(3)
    query_norm = math.hypot(
        common_idf, (1 + math.log(2)) * rare_idf, rare_idf, rare_idf
    )
    projection_a = (
        common_idf**2 + (1 + math.log(2)) * rare_idf**2 + rare_idf**2
    ) / math.hypot(common_idf, rare_idf, rare_idf)
    assert matcher.cosines("Use FREE use.") == pytest.approx(
        [projection_a / query_norm, common_idf / query_norm]
    )


@pytest.mark.parametrize("license_id", sorted(FULL_TEXTS))
def test_detects_rewrapped_header_in_comment(license_id):
    header = textwrap.indent(
        textwrap.fill(" ".join(FULL_TEXTS[license_id].split()), 60), "# "
    )
    text = f"# Copyright 2020 Jo Doe. All rights reserved.\n#\n{header}\n\nimport os\n"
    assert MATCHER.declared(text)[0] == license_id


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("Released under the MIT licence.", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        (
            "Licensed under the GNU Lesser General Public License, version 3.",
            "LGPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("Copyright 2020 Jo Doe. All rights reserved.", PROPRIETARY),
        ("Licensed under the Frobnitz Community License.", None),
        ("She lost her driving license at MIT.", None),
    ],
)
def test_detects_notice_embedded_in_long_text(notice, expected):
    result = MATCHER.declared(
        f"{generate_text(1, 20_000)}\n{notice}\n{generate_text(2, 50)}"
    )
    assert (result and result[0]) == expected


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    file_tree = {
        ("a", "LICENSE"): (FULL_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        ("a", "main.py"): ("", "MIT", "inherited", "LICENSE"),
        ("a", "src/deep/er/x.py"): ("", "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py"): ("", "MIT", "inherited", "LICENSE"),
        ("a", "src/own.py"): (
            "Licensed under the ISC License",
            "ISC",
            "notice",
            "src/own.py",
        ),
        ("a", "lib/COPYING"): (
            FULL_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "lib/COPYING",
        ),
        ("a", "lib/LICENSE.md"): (
            "See COPYING",
            UNRECOGNISED,
            "license_file",
            "lib/LICENSE.md",
        ),
        ("a", "./lib//sub/y.c"): ("", "GPL-3.0", "inherited", "lib/COPYING"),
        ("a", "library/z.c"): ("", "MIT", "inherited", "LICENSE"),
        ("a", "odd/LICENCE"): (None, UNRECOGNISED, "license_file", "odd/LICENCE"),
        ("a", "odd/w.c"): ("", UNRECOGNISED, "inherited", "odd/LICENCE"),
        ("a", None): ("", None, None, None),
        ("b", "lib/y.c"): ("", None, None, None),
        (None, "LICENSE"): ("MIT License", "MIT", "license_file", "LICENSE"),
        (None, "v.c"): ("", None, None, None),
    }
    rows = [
        (doc_id, *location, text)
        for doc_id, (location, (text, *_)) in enumerate(file_tree.items())
    ]
    result = scan_licenses(create_files_df(spark, rows))
    assert collect_sorted_rows(
        result, "doc_id", "license", "origin", "declared_in"
    ) == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(file_tree.values())
    ]


def test_returns_one_result_per_edge_case_row(spark):
    rows = [(doc_id, "a", "", text) for doc_id, text, *_ in make_edge_case_rows()]
    rows += [(50, "a", "LICENSE", "MIT License")] * 2
    result = collect_sorted_rows(
        scan_licenses(create_files_df(spark, rows)), "doc_id", "license"
    )
    assert result == in_order((row[0], "MIT") for row in rows)
    assert scan_licenses(create_files_df(spark, [])).isEmpty()
