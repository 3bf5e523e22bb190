"""Test license scanning against a brute-force containment calculation."""

import math
import random
import re

import pyarrow as pa
import pytest

from seriesmill.llm.license_notices import standard_templates, templates_from_folder
from seriesmill.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.support import (
    TEXT_SCHEMA,
    ascii_lower,
    conflicting_columns_preserved,
    random_words,
    add_conflicting_columns,
)
from tests.support import make_df, get_query_plan


def scan(texts, templates=None):
    return (
        LicenseIndex(templates or standard_templates(), 0.8, 1e-6)
        .scan(pa.array(texts))
        .to_pylist()
    )


def words_of(text):
    return re.findall(r"[^\0-/:-`{-\x7f]+", ascii_lower(text))


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


def brute_force(texts):
    """Yield the licenses in each text by trying every template at every word offset."""
    templates = [
        (name, words_of(text), re.findall("{{(.*?)}}", text))
        for name, text in standard_templates()
    ]
    templates = [(*template, shingles(template[1])) for template in templates]
    for words in map(words_of, texts):
        text_shingles, matches = shingles(words), []
        for name, template_words, phrases, template_shingles in templates:
            for start in range(
                len(words)
                if len(template_shingles & text_shingles)
                >= 0.8 * len(template_shingles)
                else 0
            ):
                window = words[start : start + math.ceil(1.25 * len(template_words))]
                overlap = template_shingles & shingles(window)
                has_phrases = all(
                    f" {' '.join(words_of(phrase))} " in f" {' '.join(window)} "
                    for phrase in phrases
                )
                if (
                    tuple(window[:3]) in template_shingles
                    and len(overlap) >= 0.8 * len(template_shingles)
                    and has_phrases
                ):
                    matches.append(
                        (
                            len(template_shingles) - 2 * len(overlap),
                            set(range(start, start + len(template_words))),
                            name,
                        )
                    )
        covered, names = set(), set()
        for _, positions, name in sorted(matches, key=lambda match: match[0]):
            if 2 * len(positions & covered) <= len(positions):
                covered = covered | positions
                names = names | {name}
        yield sorted(names)


def test_each_standard_template_matches_only_its_own_license():
    templates = standard_templates()
    texts = [
        " ".join([*random_words(offset, offset), text.upper(), *random_words(0, 9)])
        for offset, (_, text) in enumerate(templates)
    ]
    for (name, template), text, (match,) in zip(templates, texts, scan(texts)):
        assert (match["license"], match["containment"]) == (name, 1.0)
        assert re.findall(r"\w+", text[match["start"] : match["end"]]) == re.findall(
            r"\w+", template.upper()
        )


def test_edited_notice_matches_iff_containment_meets_threshold():
    rng = random.Random(0)
    notices = {
        f"L{size}": random_words(size, size) for size in (3, 7, 15, 28, 54, 105, 400)
    }
    texts, expected = [], []
    for name, notice in list(notices.items()) * 60:
        edited = list(notice)
        for _ in range(rng.randint(0, 1 + len(notice) // 8)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = ["other"]
        containment = len(shingles(edited) & shingles(notice)) / len(shingles(notice))
        texts.append(
            " ".join(
                random_words(1, rng.randint(0, 700))
                + edited
                + random_words(2, rng.randint(0, 700))
            )
        )
        expected.append([(name, containment)] if containment >= 0.8 else [])

    results = scan(texts, [(name, " ".join(words)) for name, words in notices.items()])
    assert [
        [(match["license"], match["containment"]) for match in matches]
        for matches in results
    ] == expected
    assert 100 < sum(map(len, expected)) < 350


def gnu_notice(name, version):
    return f"""This library is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
        Public License as published by the Free Software Foundation; either version {version}, or (at your option) any
        later version. """


def test_distinguishes_related_licenses_and_versions():
    cases = {
        gnu_notice("Lesser General", "2 of the License"): ["LGPL-2.0"],
        gnu_notice("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu_notice("Library General", "2 of the License"): ["LGPL-2.0"],
        gnu_notice("General", "1"): ["GPL-1.0"],
        gnu_notice("General", "2.0 of the License"): ["GPL-2.0"],
        gnu_notice("General", "2.1 of the License"): ["LicenseRef-GPL-unknown-version"],
        gnu_notice("Affero General", "4 of the License"): [
            "LicenseRef-AGPL-unknown-version"
        ],
        gnu_notice("Imaginary", "3 of the License"): [],
        gnu_notice("General", "2")
        + gnu_notice("Lesser General", "3"): ["GPL-2.0", "LGPL-3.0"],
        "under the terms of the GNU General Public License version 2 as published": [
            "GPL-2.0"
        ],
        "GNU Affero General Public License, version 1": ["AGPL-1.0"],
        "GNU Free Documentation License\n Version 1.3, 3 November 2008": ["GFDL-1.3"],
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n1. Definitions.": ["MPL-1.1"],
        "Mozilla Public License, version 2.5": ["LicenseRef-MPL-unknown-version"],
    }
    assert {
        text: [match["license"] for match in matches]
        for text, matches in zip(cases, scan(list(cases)))
    } == cases


def test_full_text_templates_from_folder_match_despite_edits(tmp_path):
    words_by_file = {
        "Made-Up-1.0": random_words(1, 3000),
        "Made-Up-2.0.txt": random_words(1, 2700) + random_words(2, 400),
    }
    for name, words in words_by_file.items():
        (tmp_path / name).write_text(" ".join(words), encoding="utf-8")
    texts = [
        " ".join(random_words(3, 900) + words[:1000] + ["changed"] + words[1040:])
        for words in words_by_file.values()
    ]
    results = scan(texts, templates_from_folder(str(tmp_path)))
    assert [[match["license"] for match in matches] for matches in results] == [
        ["Made-Up-1.0"],
        ["Made-Up-2.0"],
    ]


def test_matches_do_not_cross_document_boundaries():
    assert scan(["All rights", "reserved", "All", "rights reserved"]) == [[]] * 4


def test_handles_edge_case_rows(spark):
    long_text = (
        "word " * 600_000 + "Released under the MIT License. All rights reserved."
    )
    rows = [
        (1, None),
        (2, ""),
        *[(None, "© Licensed under CC BY-NC 4.0.")] * 2,
        (3, long_text),
    ]
    documents = add_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "license_matches"
    )
    assert "Exchange" not in get_query_plan(scanned := scan_licenses(documents))
    assert conflicting_columns_preserved(results := scanned.collect())
    assert [
        [(match.license, match.start) for match in row.license_matches]
        for row in results
    ] == [
        *[[]] * 2,
        *[[("CC-BY-NC-4.0", 17)]] * 2,
        [("MIT", 3_000_009), ("LicenseRef-All-Rights-Reserved", 3_000_032)],
    ]
    assert scan_licenses(documents.limit(0)).collect() == []


def test_breaks_ties_by_template_order_and_rejects_short_templates():
    assert [
        match["license"]
        for match in scan(["a b c"], [("Z", "a b c"), ("A", "A, b, c")])[0]
    ] == ["Z"]
    with pytest.raises(ValueError, match="3 words"):
        scan(["text"], [("Short", "two words")])
