"""All addresses and numbers in these tests are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCS_SCHEMA, column, documents, with_conflicting_columns
from tests.support import create_df, rows
from varve.llm.pii import (
    PiiTagger,
    find_pii,
    fit_tagger,
    match_patterns,
    passes_luhn,
    redact_pii,
)
from varve.llm.pii_examples import (
    EXAMPLES_SCHEMA,
    generate_labelled_sentence,
    generate_training_examples,
)
from varve.llm.queries import personal_data_findings, read_table

FRAGMENTS = [
    *"@.+-_ ()a1",
    "0",
    "255",
    "256",
    "1.2.3",
    "b.c",
    "4111 1111 1111 1111",
    "0" * 12,
    "+1 555",
    "é",
]


def reference_matches(text):
    """Return the (kind, start, end) PII matches found by naive reference regexes."""

    def extract_digits(value):
        return re.sub(r"\D", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_training_examples(spark))


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert [span[:3] for span in match_patterns(text)] == reference_matches(text)


def test_luhn_rejects_wrong_check_digit():
    assert [digit for digit in range(10) if passes_luhn(f"7992739871{digit}")] == [3]


def test_high_exact_match_f1_on_held_out_sentences(tagger):
    rng = random.Random(99)
    texts, labels = zip(*[generate_labelled_sentence(rng) for _ in range(1_000)])
    predicted, expected = (
        {(row, *span[:3]) for row, spans in enumerate(span_lists) for span in spans}
        for span_lists in (tagger.tag(texts), labels)
    )
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.95


# Hand-written sentences with PII annotated in braces.
HAND_LABELED_TEXT = """
    You can reach the front desk on {020 7946 0958} between nine and five.
    My mobile is {07911 123456}, but I rarely answer it.
    Send the signed form to {john at example dot com} before Friday.
    Questions? Ring {(212) 555-0187} and ask for the manager.
    Unser Büro erreichen Sie unter {030 9018204}.
    Appelez-nous au {01 99 00 12 34} pour réserver une table.
    She paid with {5500 0055 5555 5559}, which expires next spring.
    The toll-free line, {1-800-555-0199}, is closed on holidays.
    Bug reports go to {maintainers [at] project [dot] org}.
    Our gateway at {192.0.2.17} stopped responding overnight.
    Fax {617.555.0143} if the portal is down.
    Write to {zoë.müller@büro.example} for a press pass.
    Text {+44 7700 900123} to opt out.
    The receipt shows card {3782 822463 10005} and nothing else.
    Try {maria dot lopez at school dot edu} instead.
    Leave a message at {303-555-0164} and somebody will call back.
    Reception: {(02) 5550 1234}
    His old number was {555 0123}, I think.
    Mail {ann AT mail DOT net} for details.
    Revenue grew in each of 2019 2020 2021 2022 according to the table.
    The loop stops when arr[at].size reaches zero.
    See clause 1.2.3.4.5 of the agreement.
    Its object identifier is 1.3.6.1.4.1.343 in the registry.
    We met at noon and left at six on the dot.
    The invoice dated 2024-02-29 came to $12,480.50 including tax.
    Upgrade from 2.14.1 to 2.17.0 as soon as you can.
    The population rose from 1,204,000 to 1,387,500 between 1990-2010.
    Order 5829104736251843 shipped on 03/11/2021 at 14:05.
    The final score was 102-98 after two overtimes.
    Follow @citylibrary or visit www.library.example for news.
    The sequence begins 1 1 2 3 5 8 13 21 34.
    ISBN 978-0-00-000000-2 is out of print.
    Images are scaled to 1024 2048 4096 8192 pixels.
"""


def test_high_precision_and_recall_on_hand_written_sentences(tagger):
    annotated_lines = [line.strip() for line in HAND_LABELED_TEXT.strip().splitlines()]
    texts = [re.sub("[{}]", "", line) for line in annotated_lines]
    expected = {
        value for line in annotated_lines for value in re.findall("{(.*?)}", line)
    }
    predicted = {
        text[span.start : span.end]
        for text, spans in zip(texts, tagger.tag(texts))
        for span in spans
    }
    assert len(predicted & expected) >= 0.8 * max(len(predicted), len(expected))


def test_spans_are_independent_of_chunk_size(tagger, monkeypatch):
    rng = random.Random(17)
    line = " ".join(generate_labelled_sentence(rng)[0] for _ in range(60))
    texts = [
        line,
        "",
        line.replace(" ", ","),
        f"{'x' * 99} call (415) 555-0132\n{line}{'7' * 99}",
    ]
    monkeypatch.setattr("varve.llm.crf.BLOCK_TOKENS", 10**6)
    expected = tagger.tag(texts)
    for name, size in {
        "tokens.SLAB_CHARACTERS": 13,
        "crf.BLOCK_TOKENS": 3,
        "pii.BATCH_TOKENS": 7,
    }.items():
        monkeypatch.setattr(f"varve.llm.{name}", size)
    assert tagger.tag(texts) == expected and len(expected[0]) > 30


def test_sample_report_matches_reference_patterns(spark, sample_dir):
    kinds = "email", "ip", "card", "phone"
    texts = rows(
        read_table(spark, sample_dir, "documents").fillna(""), "doc_id", "text"
    )
    for (doc_id, text), (*report, spans) in zip(
        texts, rows(personal_data_findings(spark, sample_dir)), strict=True
    ):
        pattern_spans = [
            "{}:{}:{}".format(*match)
            for match in sorted(reference_matches(text), key=lambda match: match[1])
        ]
        counts = [
            sum(span.startswith(kind) for span in pattern_spans) for kind in kinds
        ]
        assert report == [
            doc_id,
            *counts,
            sha256(",".join(pattern_spans).encode()).hexdigest(),
        ] and {*pattern_spans} <= {*spans.split(",")}


def test_tagger_finds_pii_missed_by_patterns_without_false_positives(spark, tagger):
    values = {
        "phone": "(415) 555-0132",
        "email": "jo [at] site [dot] org",
        "card": "4111 1111 1111 1112",
    }
    text = "😀 Call {phone} or write to {email} about {card}, please.".format(**values)
    clean_text = "On 2023-03-31 at 12:30:05 version 3.11.2 cost $1,250.00, up +12 from 1998-2004."
    pii_spans, clean_spans = column(
        find_pii(documents(spark, [text, clean_text]), tagger), "spans"
    )
    assert {
        span["kind"]: text[span["start"] : span["end"]] for span in pii_spans
    } == values
    assert not any(span["by_pattern"] for span in pii_spans) and clean_spans == []


def test_card_detection_requires_valid_check_digit_or_context(tagger):
    cards = [
        "we have 4111111111111111 here",
        "my card 4111111111111112 broke",
        "card number: 4111111111111112",
    ]
    ids = [
        "we have 4111111111111112 here",
        "logged at 1680249909123457 by them",
        "it came with 9000123456789013.",
    ]
    assert [[span.kind for span in spans] for spans in tagger.tag(cards + ids)] == [
        ["card"]
    ] * 3 + [[]] * 3


def test_repeated_word_is_not_tagged_as_email(tagger):
    assert (
        tagger.tag(
            [f"So. {f'{word} ' * 200}on" for word in ("at", "At", "AT", "dot", "com")]
        )
        == [[]] * 5
    )


def test_tagger_save_load_round_trip(spark, tagger, tmp_path):
    tagger.save(spark, f"{tmp_path}/tagger")
    texts = [generate_labelled_sentence(random.Random(seed))[0] for seed in range(50)]
    assert PiiTagger.load(spark, f"{tmp_path}/tagger").tag(texts) == tagger.tag(texts)


def test_redacts_null_empty_long_and_duplicate_rows(spark, tagger):
    long_text = "plain words in a line\n" * 60_000 + "x" * 100_000 + "\n"
    records = [
        (1, None),
        (2, ""),
        (3, long_text + "a@b.co"),
        (None, "10.0.0.1 is up"),
        (None, "10.0.0.1 is up"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, records))
    assert column(redact_pii(docs, tagger), "text") == [
        None,
        "",
        long_text + "[PII]",
        *["[PII] is up"] * 2,
    ]
    assert list(map(len, column(find_pii(docs, tagger), "spans"))) == [0, 0, 1, 1, 1]
    assert rows(find_pii(documents(spark, []), tagger)) == []


def test_fit_tagger_handles_custom_kinds_and_empty_training_set(spark):
    examples = [
        (f"badge {number} seen {number} times", [("badge", 6, 9)])
        for number in range(100, 130)
    ]
    custom_tagger = fit_tagger(
        create_df(spark, EXAMPLES_SCHEMA, [*examples, (None, []), ("x", None)])
    )
    assert custom_tagger.tag(["badge 177 seen 150 times"]) == [[("badge", 6, 9, False)]]
    assert fit_tagger(create_df(spark, EXAMPLES_SCHEMA, [])).tag(["a@b.co", ""]) == [
        [],
        [],
    ]


def test_report_counts_and_hashes_only_pattern_matches(spark, tmp_path):
    documents(spark, [None, "é 1.2.3.4 a@b.co or 415-555-0132"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "ip:2:9,email:10:16"
    assert rows(personal_data_findings(spark, str(tmp_path))) == [
        (0, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
        (
            1,
            1,
            1,
            0,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + ",phone:20:32",
        ),
    ]
