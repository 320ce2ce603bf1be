"""Test license matching against dense cosine similarity, and inheritance against a parent-directory walk.

All files and copyright holders are synthetic.
"""

import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from wardline.llm.license_matching import TemplateMatcher
from wardline.llm.license_templates import TEMPLATES
from wardline.llm.licenses import match_licenses, scan_licenses
from wardline.llm.queries import read_documents
from wardline.operators.frames import create_local_df

MATCHER = TemplateMatcher(TEMPLATES)
MIT = TEMPLATES["MIT"][0]
APACHE = TEMPLATES["Apache-2.0"][0]


def detect_licenses(*texts: str | None) -> list[str | None]:
    return list(MATCHER.match(pa.array(texts, pa.string()), 0.8)["license"])


def files(spark, rows):
    return create_local_df(spark, rows, "repository string, path string, text string")


def test_similarity_matches_tf_idf_cosine():
    templates = {
        "A": ["use it as you like it"],
        "B": ["do not use it"],
        "C": ["you may not copy"],
    }

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def vectorize(text: str) -> dict:
        doc_freq = {
            term: sum(
                term in count_terms(template) for (template,) in templates.values()
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    passage = "use it use it as you really like"
    expected = sum(
        weight * vectorize(templates["A"][0]).get(term, 0)
        for term, weight in vectorize(passage).items()
    )
    actual = TemplateMatcher(templates).match(pa.array([passage]), 0.1)
    assert (actual["license"][0], actual["similarity"][0].as_py()) == (
        "A",
        pytest.approx(expected),
    )


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_template_as_comment_anywhere_in_text(name):
    for template in TEMPLATES[name]:
        paragraphs = "\n\n".join(
            textwrap.fill(paragraph, 70, break_on_hyphens=False)
            for paragraph in template.split("\n\n")
        )
        header = textwrap.indent(
            f"Copyright 2020 Example Holder Ltd\n\n{paragraphs}\n",
            " * ",
            lambda line: True,
        )
        assert detect_licenses(
            header + generate_text(1, 50), f"{generate_text(2, 3000)}\n{header.upper()}"
        ) == [name, name]


def test_distinguishes_current_spdx_tags_and_older_license_versions():
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}": "GPL-2.0",
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": "GPL-3.0",
        "# SPDX-License-Identifier: LGPL-2.1+": "LGPL-2.1",
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989": "GPL-1.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "LGPL-2.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "CC-BY-ND-3.0",
        "Licensed under CC BY-NC 2.0.": "CC-BY-NC-2.0",
        "// Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    }
    assert dict(zip(expected, detect_licenses(*expected), strict=True)) == expected


def test_detects_license_despite_all_rights_reserved_or_custom_holder_name():
    bsd_with_holder = TEMPLATES["BSD-3-Clause"][0].replace(
        "the copyright holder", "Example Holder Ltd"
    )
    assert detect_licenses(
        f"All rights reserved.\n{bsd_with_holder}",
        "All rights reserved. Released under the MIT License.",
    ) == [
        "BSD-3-Clause",
        "MIT",
    ]


def test_edge_case_texts_and_incidental_mentions_do_not_match():
    mentions = [
        "The license of the work is not in this file.",
        "She studied at MIT.",
        "All of the rights",
    ]
    assert (
        set(detect_licenses(*EDGE_CASE_TEXTS, *mentions))
        == set(detect_licenses(None))
        == {None}
    )


def test_matches_exactly_the_sample_documents_with_license_notices(spark, medium_dir):
    rows = match_licenses(read_documents(spark, medium_dir)).collect()
    expected_ids = [
        row.doc_id
        for row in rows
        if re.search("(?i)(licensed|released) under|rights reserved", row.text)
    ]
    assert expected_ids and [row.doc_id for row in rows if row.license] == expected_ids


def test_files_inherit_from_nearest_license_file_in_same_repository(spark, as_if_huge):
    rng = random.Random(0)
    license_texts = {"MIT": MIT, "Apache-2.0": APACHE, "NOASSERTION": "Ask first."}

    def generate_dir() -> tuple:
        return rng.choice(["hot", "hot", "other", None]), *rng.choices(
            ["a", "ab", "b"], k=rng.randrange(5)
        )

    license_by_dir = {
        generate_dir(): rng.choice(list(license_texts)) for _ in range(25)
    }
    source_files = [(*generate_dir(), f"{number}.py") for number in range(400)]
    rows = [
        (key[0], "/".join([*key[1:], "LICENSE"]), license_texts[name])
        for key, name in license_by_dir.items()
    ]
    rows += [(key[0], "/".join(key[1:]), "pass") for key in source_files]
    actual = {
        (row.repository, *row.path.split("/")): row.license
        for row in scan_licenses(files(spark, rows)).collect()
    }
    for key in source_files:
        assert actual[key] == next(
            (
                license_by_dir[key[:end]]
                for end in range(len(key), 0, -1)
                if key[:end] in license_by_dir
            ),
            None,
        )


def test_handles_headers_ties_and_edge_case_paths(spark):
    rows = [
        ("r", "LICENSE-MIT", MIT, "MIT", "license_file", "LICENSE-MIT"),
        ("r", "COPYING.txt", APACHE, "Apache-2.0", "license_file", "COPYING.txt"),
        ("r", "license.py", None, "Apache-2.0", "inherited", "COPYING.txt"),
        (
            "r",
            "own.c",
            generate_text(1, 200_000) + "\n" + MIT,
            "MIT",
            "header",
            "own.c",
        ),
        (
            "r",
            "vendor/licence.md",
            "",
            "NOASSERTION",
            "license_file",
            "vendor/licence.md",
        ),
        *[("r", "/./vendor//x.c", "", "NOASSERTION", "inherited", "vendor/licence.md")]
        * 2,
        ("r", "", "", "Apache-2.0", "inherited", "COPYING.txt"),
        ("r", None, "", None, None, None),
        (None, None, MIT, "MIT", "header", None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(files(spark, [row[:3] for row in rows]))
    )
    actual = collect_sorted_rows(
        result_df.select("repository", "path", "license", "origin", "license_path")
    )
    assert Counter(actual) == Counter(row[:2] + row[3:] for row in rows)
    assert_other_columns_unchanged(result_df, "license", "origin")


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
