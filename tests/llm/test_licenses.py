import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    column,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, rows
from varve.llm.__main__ import main
from varve.llm.license_notices import NOTICES
from varve.llm.licenses import LengthGroup, LicenseIndex, Template, find_licenses
from varve.llm.queries import license_findings, read_table


def names(index, texts) -> list[list[str]]:
    return [
        [match["license"] for match in matches]
        for matches in index(pa.array(texts)).to_pylist()
    ]


def plain_notices(text):
    """Match every template against every word window by brute force and return the best non-overlapping matches."""
    tokens = list(re.finditer(r"[^\W_]+", text.lower()))
    candidates = []
    for name, notice in NOTICES:
        template = re.findall(r"[^\W_]+", notice.lower())
        width, text_words = min(len(template), 3), [token[0] for token in tokens]
        template_shingles, text_shingles = (
            list(zip(*[seq[offset:] for offset in range(width)]))
            for seq in (template, text_words)
        )
        max_window, template_shingles = int(1.25 * len(template_shingles)), set(
            template_shingles
        )
        hits = [
            position
            for position, shingle in enumerate(text_shingles)
            if shingle in template_shingles
        ]
        for first, last in product(hits, hits):
            if 0.8 * len(template_shingles) - 1 <= last - first < max_window:
                window = text_shingles[first : last + 1]
                matched = len(template_shingles.intersection(window))
                unmatched = sum(shingle not in template_shingles for shingle in window)
                if matched / len(template_shingles) >= 0.8:
                    penalty = len(template_shingles) - 2 * matched + unmatched
                    candidates.append(
                        (
                            penalty,
                            last + width - first,
                            name,
                            first,
                            matched / len(template_shingles),
                        )
                    )
    selected = []
    for _, length, name, first, containment in sorted(candidates):
        if all(
            min(first + length, stop) - max(first, start) <= (name != other_name)
            for start, stop, other_name, _ in selected
        ):
            selected.append((first, first + length, name, containment))
    return [
        (name, tokens[first].start(), tokens[stop - 1].end(), containment)
        for first, stop, name, containment in sorted(selected)
    ]


@pytest.mark.parametrize("joint", [" or ", "\n"])
def test_adjacent_notices_match_both_licenses(joint):
    # Cover every long notice, every MIT variant, and a sample of the rest.
    sample = sorted(
        {
            *NOTICES[::9],
            *[
                (name, text)
                for name, text in NOTICES
                if len(text) > 99 or name == "MIT"
            ],
        }
    )
    pairs = list(product(sample, sample))
    actual = names(
        LicenseIndex(), [left + joint + right for (_, left), (_, right) in pairs]
    )
    assert actual == [[left, right] for (left, _), (right, _) in pairs]


def test_repeated_notices_are_matched_separately():
    assert names(LicenseIndex(), [f"{text}\n" * 3 for _, text in NOTICES]) == [
        [name] * 3 for name, _ in NOTICES
    ]


def test_matches_headings_and_breaks_ties_by_name():
    assert names(LicenseIndex(), ["MIT License", "License: MIT", "mit Lizenz"]) == [
        ["MIT"],
        ["MIT"],
        [],
    ]
    assert names(
        LicenseIndex([("B", "free for all"), ("A", "Free, for all!")]), ["free for all"]
    ) == [["A"]]


def test_query_matches_brute_force_on_multiple_noisy_notices(spark, tmp_path):
    rng, texts = random.Random(16), []
    for _ in range(60):
        notices = rng.choices(
            [text for _, text in NOTICES], [len(text) for _, text in NOTICES], k=4
        )
        noisy_words = [
            rng.choices([word, "", f"{word} smudge"], [70, 1, 1])[0]
            for word in " ".join(notices).split()
        ]
        texts.append(" ".join(noisy_words))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(
        license_findings(spark, str(tmp_path)), "doc_id", "best_containment", "spans"
    ) == [
        (
            doc_id,
            max(containment for *_, containment in matches),
            ",".join("{}:{}:{}".format(*notice) for notice in matches),
        )
        for doc_id, matches in enumerate(map(plain_notices, texts))
    ]


def test_distinguishes_similar_templates_at_varying_offsets():
    rng = random.Random(11)
    uppercased = [text.upper() for _, text in NOTICES]
    texts = [
        " ".join([*words(rng, offset), text, *words(rng, 9)])
        for offset, text in enumerate(uppercased)
    ]
    assert names(LicenseIndex(), texts) == [[name] for name, _ in NOTICES]


def test_noisy_notice_detection_matches_brute_force():
    def shingles(text):
        return set(zip(text, text[1:], text[2:]))

    rng, texts, expected = random.Random(12), [], []
    templates = {
        f"{length} words": words(rng, length) for length in (5, 12, 27, 53, 104, 400)
    }
    for name, template in 60 * list(templates.items()):
        noisy_words = [word if rng.random() < 0.93 else "smudge" for word in template]
        texts.append(
            " ".join(
                words(rng, rng.randrange(600))
                + noisy_words
                + words(rng, rng.randrange(600))
            )
        )
        expected.append(
            [name]
            * (
                len(shingles(noisy_words) & shingles(template))
                / len(shingles(template))
                >= 0.8
            )
        )
    assert (
        names(
            LicenseIndex([(name, " ".join(text)) for name, text in templates.items()]),
            texts,
        )
        == expected
    )
    assert 100 < expected.count([]) < 260


def test_lsh_bands_meet_recall_target_in_worst_case():
    rng = np.random.default_rng(13)
    hashes = rng.integers(2**63, size=(600, 100), dtype=np.uint64)
    templates = [
        Template(str(i), row_hashes[:30]) for i, row_hashes in enumerate(hashes)
    ]
    group = LengthGroup(64, templates, containment=0.8, miss_rate=0.05)
    windows = [
        np.concatenate([row_hashes[6:], row_hashes[:2] + 1]) for row_hashes in hashes
    ]
    assert len(windows[0]) == group.window
    assert 0.92 < np.mean([len(group.retrieve(window)) for window in windows]) < 1


def test_scans_null_empty_long_and_duplicate_rows(spark):
    long_text = "😀 plain words\n" * 150_000
    two_notices = "All rights reserved. Also under the\nMIT license."
    records = [
        (1, None),
        (2, ""),
        (3, "rights"),
        (4, long_text + "CC BY-SA 4.0"),
        (None, two_notices),
        (None, two_notices),
    ]
    notices = column(
        find_licenses(with_conflicting_columns(create_df(spark, DOCS_SCHEMA, records))),
        "notices",
    )
    assert list(map(len, notices)) == [0, 0, 0, 1, 2, 2]
    assert notices[3] == [
        {
            "license": "CC-BY-SA-4.0",
            "start": len(long_text),
            "end": len(long_text) + 12,
            "containment": 1.0,
        }
    ]
    assert rows(find_licenses(documents(spark, []))) == []


def test_cli_writes_report(spark, tmp_path):
    documents(spark, ["See the BSD 3-Clause License."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "license_findings",
            "--data-dir",
            str(tmp_path),
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (0, 1, "BSD-3-Clause", 1.0, "BSD-3-Clause:8:28")
    ]


def test_rejects_template_without_shingles():
    with pytest.raises(ValueError):
        LicenseIndex([("MIT", "MIT")])


def test_detects_licenses_mentioned_in_sample_documents(spark, sample_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-AllRightsReserved",
        "MIT License": "MIT",
    }
    texts = rows(
        read_table(spark, sample_dir, "documents").fillna(""), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            ",".join(
                name for phrase, name in license_by_phrase.items() if phrase in text
            ),
        )
        for doc_id, text in texts
    ]
    assert rows(license_findings(spark, sample_dir), "doc_id", "licenses") == expected
