from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest

from ringworthy.llm.licenses.scan import scan_licenses
from ringworthy.llm.licenses.templates import TEMPLATES
from tests.llm.corpus import sort_rows, generate_text, has_no_python_udfs, table

FILE_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
GPL = "Licensed under the GNU General Public Licence v3."


def test_cosine_similarity_matches_brute_force(spark):
    templates = {"a": ["license to copy and copy again"], "b": ["no license to sell"]}
    license_texts = [(name, text) for name, (text,) in templates.items()]
    license_texts += [(name, f"spdx license identifier {name}") for name in templates]

    def compute_tfidf_vector(text: str) -> dict[str, float]:
        weights = {}
        for term, count in Counter(re.findall("[a-z]+", text)).items():
            doc_freq = sum(
                term in license_text.split() for _, license_text in license_texts
            )
            weights[term] = (1 + math.log(count)) * (1 + math.log(5 / (1 + doc_freq)))
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            w * compute_tfidf_vector(right).get(term, 0)
            for term, w in compute_tfidf_vector(left).items()
        )

    texts = [
        "license to copy",
        "sell sell sell the license",
        "license b",
        "some license or other",
    ]
    rows = [(n, f"f{n}", text) for n, text in enumerate(texts)]
    for row in scan_licenses(
        table(spark, rows, FILE_SCHEMA), templates, min_cosine=0.01
    ).collect():
        max_similarity, name = max(
            (cosine_similarity(texts[row.doc_id], license_text), name)
            for name, license_text in license_texts
        )
        assert row.cosine == pytest.approx(max_similarity, abs=1e-6)
        assert row.license == (name if row.doc_id < 3 else "a")


def test_detects_every_template_in_embedded_block_comment(spark):
    license_texts = [
        (name, text) for name, texts in TEMPLATES.items() for text in texts
    ]

    def build_source_file(text: str) -> str:
        header = textwrap.indent(textwrap.fill(" ".join(text.split()), 76), " * ")
        return f"{generate_text(1, 30)}\n/* Copyright Someone. All rights reserved.\n{header}\n */\nx = 1"

    rows = [
        (n, f"{n}.c", build_source_file(text))
        for n, (_, text) in enumerate(license_texts)
    ]
    actual = sorted(scan_licenses(table(spark, rows, FILE_SCHEMA)).collect())
    assert [row.license for row in actual] == [name for name, _ in license_texts]
    assert all("LicenseRef-Proprietary" in row.mentioned for row in actual)


def test_inherits_license_from_nearest_licensed_directory(spark):
    files = {
        "p/LICENSE": (MIT, "MIT", "license_file", "p/LICENSE"),
        "p/a/b/deep.py": ("x = 1", "MIT", "inherited", "p/LICENSE"),
        "./p//odd.py": (
            "He lost his licence to drive.",
            "MIT",
            "inherited",
            "p/LICENSE",
        ),
        "p/license.py": ("x = 1", "MIT", "inherited", "p/LICENSE"),
        "p/own.py": ("# SPDX-License-Identifier: ISC", "ISC", "header", "p/own.py"),
        "p/lib/COPYING.txt": (GPL, "GPL-3.0", "license_file", "p/lib/COPYING.txt"),
        "p/lib/LICENSE": (GPL, "GPL-3.0", "license_file", "p/lib/LICENSE"),
        "p\\lib\\x\\y.c": ("", "GPL-3.0", "inherited", "p/lib/COPYING.txt"),
        "p/lib2/y.c": ("", "MIT", "inherited", "p/LICENSE"),
        "p/v/Licence.md": (
            "Ask first.",
            "NOASSERTION",
            "license_file",
            "p/v/Licence.md",
        ),
        "p/v/z.c": ("", "NOASSERTION", "inherited", "p/v/Licence.md"),
        "q/free.c": ("", None, None, None),
    }
    result_df = scan_licenses(
        table(spark, [(1, path, row[0]) for path, row in files.items()], FILE_SCHEMA)
    )
    assert has_no_python_udfs(result_df)
    actual = {
        row.path: (row.license, row.basis, row.license_path)
        for row in result_df.collect()
    }
    assert actual == {path: row[1:] for path, row in files.items()}


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(
        [*(generate_text(n, 10) for n in range(10_000)), GPL, generate_text(1, 10)]
    )
    rows = [
        *[(1, "LICENSE", MIT)] * 2,
        (None, "a/b", None),
        (2, "", ""),
        (3, None, "x"),
    ]
    result_df = scan_licenses(
        table(spark, [*rows, (4, None, long_text)], FILE_SCHEMA)
    ).select("doc_id", "license")
    assert sort_rows(result_df.collect()) == sort_rows(
        [(1, "MIT"), (1, "MIT"), (None, "MIT"), (2, "MIT"), (3, None), (4, "GPL-3.0")]
    )
    assert scan_licenses(table(spark, [], FILE_SCHEMA)).count() == 0
