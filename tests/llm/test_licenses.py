"""Test license detection on synthetic files and against a brute-force comparison of passages and templates."""

from __future__ import annotations

import itertools
import random
import re
import textwrap

import pytest

from clinlake.llm.license_templates import template_texts
from clinlake.llm.licenses import find_license_passages, scan_licenses
from tests.compare import index_by_key
from tests.llm.samples import (
    make_documents_df,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.samples import make_df


def get_license_text(license_id):
    return max((text for name, text in template_texts() if name == license_id), key=len)


def test_detects_license_files_headers_and_notices(spark):
    header = "\n".join(
        f"# {line}" for line in get_license_text("Apache-2.0").splitlines()
    )
    cases = [
        (f"Copyright (c) 2021 Made Up Inc\n\n{get_license_text('MIT')}", ["MIT"]),
        (
            get_license_text("BSD-3-Clause").replace(
                "the copyright holder", "Made Up Inc"
            ),
            ["BSD-3-Clause"],
        ),
        (get_license_text("BSD-2-Clause").upper(), ["BSD-2-Clause"]),
        (f"{header}\n\n{generate_text(1, 500)}", ["Apache-2.0"]),
        (f"{generate_text(2, 60_000)}\nReleased under the MIT Licence.", ["MIT"]),
        (
            f"{generate_text(3, 30)}. Licensed under CC BY-NC 4.0. {generate_text(4, 30)}",
            ["CC-BY-NC-4.0"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            f"Copyright 1999 X. All rights reserved.\n\n{get_license_text('ISC')}",
            ["ISC", "LicenseRef-All-Rights-Reserved"],
        ),
        (
            "This project is licensed under the Unheard License. We discussed the MIT License over lunch.",
            [],
        ),
        ("word", []),
        ("", []),
        (None, []),
    ]
    scanned_df = scan_licenses(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    actual = index_by_key(scanned_df.drop("text"), "doc_id")
    assert [actual[doc_id]["licenses"] for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert (
        actual[0]["dice"],
        actual[7]["license"],
        actual[11]["license"],
        actual[11]["dice"],
    ) == (1.0, "ISC", None, None)
    assert not uses_python_workers(scanned_df)


def test_detects_licenses_spanning_lines_and_paragraphs_in_long_texts(spark):
    def separate_clauses(license_id):
        return re.sub(r"\n(?=\d\. )", "\n\n", get_license_text(license_id))

    def wrap_license(license_id, width=72):
        return textwrap.fill(
            get_license_text(license_id), width, break_long_words=False
        )

    cases = [
        (separate_clauses("BSD-2-Clause"), ["BSD-2-Clause"]),
        (separate_clauses("BSD-3-Clause"), ["BSD-3-Clause"]),
        (
            f"All rights reserved.\n{separate_clauses('BSD-3-Clause')}",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
        (
            f"{wrap_license('BSD-2-Clause')}\n{wrap_license('BSD-3-Clause')}",
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
        (wrap_license("MIT"), ["MIT"]),
        (wrap_license("MIT", 1), ["MIT"]),
        (
            "This work is licensed under the GNU\nGeneral Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "This work is licensed under the GNU General Public License,\nversion 3.",
            ["GPL-3.0"],
        ),
        ("Released under the\nMIT License.\n" * 500, ["MIT"]),
    ]
    filler = textwrap.fill(generate_text(1, 2_000), 72)
    texts = [
        f"{prefix}{text}\n{filler}"
        for text, _ in cases
        for prefix in ("", f"{filler}. ")
    ]
    actual = (
        scan_licenses(make_documents_df(spark, [*enumerate(texts)]))
        .select("doc_id", "licenses", "dice")
        .collect()
    )
    assert [row[1:] for row in sorted(actual)] == [
        (expected, 1.0) for _, expected in cases for _ in range(2)
    ]


def test_finds_best_scoring_line_span_at_any_offset(spark):
    rng = random.Random(3)
    template = [f"w{i}" for i in range(12)]
    template_bigrams = set(itertools.pairwise(template))
    texts = []
    best_scores = {}
    for doc_id in range(120):
        noisy_copy = [word if rng.random() < 0.93 else "other" for word in template]
        words = [
            *generate_text(doc_id, doc_id).split(),
            *noisy_copy,
            *generate_text(doc_id, doc_id % 7).split(),
        ]
        texts.append("".join(word + rng.choice(" \n ") for word in words))
        lines = texts[-1].splitlines()
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            bigrams = set(itertools.pairwise(" ".join(lines[start:end]).split()))
            if (
                dice := 2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams))
            ) >= 0.8:
                best_scores[doc_id] = max(
                    best_scores.get(doc_id, 0), len(bigrams & template_bigrams) * dice
                )
    templates_df = make_df(
        spark, "license string, text string", [("L", " ".join(template))]
    )
    passages = find_license_passages(
        make_documents_df(spark, [*enumerate(texts)]), templates_df, 0.8
    ).collect()
    assert sorted(
        (row.doc_id, row.shared_bigrams * row.dice) for row in passages
    ) == sorted(best_scores.items())


@pytest.mark.parametrize(("threshold", "max_broadcast"), [(0.5, 10**6), (0.8, 0)])
def test_size_pruning_preserves_all_matches(spark, threshold, max_broadcast):
    rng = random.Random(2)
    words = generate_text(5, 80).split()
    texts = [
        " ".join(words[rng.randint(0, 6) : rng.randint(2, 80)]) for _ in range(150)
    ]
    templates = [
        (f"L{size:02}", " ".join(words[:size])) for size in (2, 3, 5, 9, 20, 45, 80)
    ]

    def score_templates(text):
        bigrams = set(itertools.pairwise(text.split()))
        for name, template in templates:
            template_bigrams = set(itertools.pairwise(template.split()))
            yield -2 * len(bigrams & template_bigrams) / (
                len(bigrams) + len(template_bigrams)
            ), -len(bigrams & template_bigrams), name

    best_matches = {
        doc_id: min(score_templates(text)) for doc_id, text in enumerate(texts)
    }
    templates_df = make_df(
        spark,
        "license string, text string",
        [*templates, templates[0], (None, texts[0]), ("L", None)],
    )
    docs_df = make_documents_df(spark, [*enumerate(texts)])
    passages_df = find_license_passages(
        docs_df, templates_df, threshold, max_broadcast_bigrams=max_broadcast
    )
    assert {
        row.doc_id: (-row.dice, -row.shared_bigrams, row.license)
        for row in passages_df.collect()
    } == {
        doc_id: match
        for doc_id, match in best_matches.items()
        if -match[0] >= threshold
    }


def test_scans_rows_with_duplicate_or_null_ids_independently(spark):
    templates_df = make_df(
        spark,
        "license string, text string",
        [("B", "free to use"), ("A", "Free to use!")],
    )
    rows = [
        (1, "free to use"),
        (1, "free to use"),
        (1, "not so"),
        (None, "free to use"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "license")
    actual = (
        scan_licenses(docs_df, templates_df)
        .select("doc_id", "text", "license", "key")
        .collect()
    )
    expected = [
        (*row, "A" if row[1] == "free to use" else None, "mine") for row in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert scan_licenses(docs_df.limit(0), templates_df).isEmpty()
    assert scan_licenses(docs_df, templates_df.limit(0)).filter(
        "license IS NULL"
    ).count() == len(rows)
