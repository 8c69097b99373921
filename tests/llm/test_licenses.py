from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candor.llm import license_texts
from candor.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS
from candor.llm.licenses import scan_licenses
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text

CODE = "def main():\n    return compute(1, 2)\n"
PARAPHRASED_LICENSE = "Our code is released under the MIT licence"
BUNDLED_LICENSES = f"\n\n   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nBundled parts:\n\n{TEXTS['BSD-3-Clause']}"


def to_comment_block(text: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 70), "# ") + "\n"


# (path, text, expected license, file that declares it). The copyright holders are fictional.
SOURCE_TREE = [
    (
        "a/LICENSE",
        f"Copyright (c) 2020 Jo Example\n\n{TEXTS['MIT']}",
        "MIT",
        "a/LICENSE",
    ),
    ("a/main.py", CODE, "MIT", "a/LICENSE"),
    ("a/main.py", CODE, "MIT", "a/LICENSE"),
    ("a/deep/er/still.py", None, "MIT", "a/LICENSE"),
    (
        "a/own.py",
        to_comment_block(TEXTS["Apache-2.0"]) + CODE,
        "Apache-2.0",
        "a/own.py",
    ),
    ("a/old.py", to_comment_block(TEXTS["GPL-2.0"]) + CODE, "GPL-2.0", "a/old.py"),
    ("a/lib.py", to_comment_block(TEXTS["LGPL-3.0"]) + CODE, "LGPL-3.0", "a/lib.py"),
    ("a/tag.c", f"// SPDX-License-Identifier: MPL-2.0\n{CODE}", "MPL-2.0", "a/tag.c"),
    (
        "a/vendor/COPYING",
        f"All rights reserved.\n\n{TEXTS['BSD-3-Clause']}",
        "BSD-3-Clause",
        "a/vendor/COPYING",
    ),
    ("a/vendor/x/y.py", "", "BSD-3-Clause", "a/vendor/COPYING"),
    ("a/vendored.py", CODE, "MIT", "a/LICENSE"),
    ("a/closed/LICENSE", "Ask our lawyers first.", "NOASSERTION", "a/closed/LICENSE"),
    ("a/closed/z.py", CODE, "NOASSERTION", "a/closed/LICENSE"),
    ("ab/main.py", CODE, None, None),
    ("b/LICENSE.md", TEXTS["BSD-2-Clause"], "BSD-2-Clause", "b/LICENSE.md"),
    ("b/LICENSE", TEXTS["BSD-2-Clause"], "BSD-2-Clause", "b/LICENSE"),
    ("b/tie.py", CODE, "BSD-2-Clause", "b/LICENSE"),
    ("c/LICENSE", BUNDLED_LICENSES, "GPL-3.0", "c/LICENSE"),
    (
        "d/LICENSE",
        f"BSD License\n\n{TEXTS['BSD-2-Clause']}",
        "BSD-2-Clause",
        "d/LICENSE",
    ),
    (
        "e/LICENSE",
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{random_text(4, 300)}",
        "CC0-1.0",
        "e/LICENSE",
    ),
    (
        "older.c",
        f"// Licensed under the Mozilla Public License Version 1.1\n{CODE}",
        "MPL-1.1",
        "older.c",
    ),
    (
        "long.txt",
        f"{random_text(1, 60_000)}. Licensed under CC BY-NC 4.0. {random_text(2, 50)}",
        "CC-BY-NC-4.0",
        "long.txt",
    ),
    ("story.txt", "They lost their driving license under the bed.", None, None),
    (
        "page.txt",
        f"{random_text(3, 40)}\nAll rights reserved.",
        ALL_RIGHTS_RESERVED,
        "page.txt",
    ),
    ("reworded.txt", PARAPHRASED_LICENSE, "MIT", "reworded.txt"),
    (None, CODE, None, None),
]


def files(spark, rows):
    df = spark.createDataFrame(
        rows, "doc_id bigint, path string, text string"
    ).coalesce(2)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "license", "directory", "notice"]
        }
    )


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (index or None, path, text)
        for index, (path, text, *_) in enumerate(SOURCE_TREE)
    ]
    return scan_licenses(files(spark, rows)).sort("doc_id").collect()


def test_files_use_declared_license_or_inherit_nearest(scanned):
    assert [(row.path, row.license, row.stated_in) for row in scanned] == [
        (path, *expected) for path, _, *expected in SOURCE_TREE
    ]
    assert all(
        row.inherited == (row.license and row.stated_in != row.path) for row in scanned
    )


def test_similarity_matches_tf_idf_cosine(scanned):
    def count_terms(text):
        words = re.findall(
            r"[a-z]+|\d+(?:\.\d+)?", text.lower().replace("licenc", "licens")
        )
        return Counter([*words, *zip(words, words[1:])])

    templates = license_texts.get_license_templates()
    num_licenses = len(dict(templates))
    doc_freq = Counter(
        term
        for term, _ in {
            (term, name) for name, text in templates for term in count_terms(text)
        }
    )

    def to_unit_vector(text):
        idf = {
            term: math.log1p(num_licenses / (doc_freq[term] or num_licenses))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query_vector = to_unit_vector(PARAPHRASED_LICENSE)
    max_similarity = max(
        sum(
            query_vector.get(term, 0) * weight
            for term, weight in to_unit_vector(text).items()
        )
        for _, text in templates
    )
    assert max_similarity < 1 and next(
        row.similarity for row in scanned if row.path == "reworded.txt"
    ) == pytest.approx(max_similarity)


def test_supports_custom_templates_and_root_license_file(spark):
    rows = [
        (1, "LICENSE", "Share it with friends"),
        (2, "x/y/z.txt", "text"),
        (3, "top.txt", "text"),
    ]
    result = scan_licenses(
        files(spark, rows),
        [("Friendly", "share it with friends"), ("Mean", "keep out")],
    )
    assert [row.license for row in result.collect()] == ["Friendly"] * 3


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).count() == 0
