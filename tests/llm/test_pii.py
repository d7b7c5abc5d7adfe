import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm.boosting import fit_boosted_trees
from reelfit.llm.jobs import report_personal_data
from reelfit.llm.pii import detect_pii, fit_span_model
from reelfit.llm.pii_candidates import CUES, PREFILTER_PATTERN, find_candidate_spans
from reelfit.llm.pii_cues import learn_cues
from reelfit.llm.pii_examples import (
    generate_corpus_examples,
    generate_synthetic_examples,
)
from reelfit.llm.tables import read_table
from tests.llm import corpus

# All addresses, numbers and credentials in this file are synthetic test data.
REDACTIONS = {
    "😀 write to jo.doe@mail.example.com.": "😀 write to [EMAIL].",
    "from 192.0.2.17 or +1 (202) 555-0143 today": "from [IP] or [PHONE] today",
    "pay with 4111 1111 1111 1111, thanks": "pay with [CARD], thanks",
    "or 3782 822463 10005 instead": "or [CARD] instead",
    "reach jo [at] example [dot] org soon": "reach [EMAIL] soon",
    "ring (202) 555-0143 after six": "ring [PHONE] after six",
    "my phone: 2025550143": "my phone: [PHONE]",
    "SSN 000-12-3456.": "SSN [SSN].",
    "send it to DE89 3704 0044 0532 0130 00 please": "send it to [IBAN] please",
    "seen at 2001:db8:85a3::8a2e:370:7334 twice": "seen at [IP] twice",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "your order 2025550143 has shipped",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "released on 2021-03-14 at 15:09:26 as version 2.0.",
    "ISBN 978-3-16-148410-0 costs 1 250 000",
    "Copyright (1999-2024)",
]
# Handwritten examples, independent of the generator. Braces mark PII spans.
ANNOTATED_EXAMPLES = """\
{2025550143} is my phone number
WhatsApp {9876543210}
If nobody opens, just dial {555-0188} and wait.
Her cell is {202 555 0171}, but she rarely picks up.
Questions about your order? Call {2025550190}.
Office {(303) 555-0114} | Room 12
Mein Handy: {0171 5550123}
Mon téléphone est le {06 55 50 12 34}, à demain.
Escríbeme al móvil {655 501 234} por la tarde.
You can reach Dana at {3035550167} on weekdays.
{415.555.0132} (landline)
The form lists his social security number as {000123456}.
{000 12 3456} is the SSN we have on file
Employee record {000-45-6789} was updated.
We charged {3714 496353 98431} last night.
Rent goes to {FR1420041010050500013002606} every month.
Bitte auf Konto {DE89 3704 0044 0532 0130 00} überweisen.
Complaints to {pat.lee (at) example (dot) net}, please.
The login came from {2001:db8:1f70::999:de8:7648:6e8} around noon.
export API_KEY={made_up_Zq81LmXw02PvTr56KdYs93Hb}
Authorization: Bearer {Tq7Lm2Xw9PvZr4KdYs8HbNc3Fg6Jw1Ue}
{4f9a1c7e2b8d40361a5f7c9e0b2d4a68} is my password
population 02 134 567 89
The video passed 2500000000 views in May.
Revenue rose to 845 300 120 euros.
Part 555-0188 replaces the older bracket.
Please call about invoice 3035550167 tomorrow.
Your tracking number is 940011189922.
The file is 4294967296 bytes long.
Logged with timestamp 1700000000123 by the scheduler.
The war lasted 1939-1945 and changed everything.
Doors open 14.03.2021 at 19:30:00 sharp.
Fixed in commit 4f9a1c7e2b8d40361a5f7c9e0b2d4a6871c3e5f9.
Request 3f2b8c1e-77aa-4c0d-9e11-5a6b7c8d9e0f timed out.
See docs/guides/2023/getting-started for more.
Pi is roughly 3.14159265 for our purposes.
The sun is 149 597 870 km away.
US patent 7654321 covers the hinge.
Paperback, ISBN 9780306406157, 320 pages.
The winning numbers were 12 19 23 31 40 44.
""".splitlines()

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_strict_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(character) for character in value if character.isdigit()][::-1]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def serialize_spans(spans) -> str:
    ordered = sorted(
        spans, key=lambda span: ([*STRICT_PATTERNS, "secret"].index(span[0]), span[1])
    )
    return ",".join(":".join(map(str, span)) for span in ordered)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


_TEXT_FRAGMENTS = [
    *"a@._+- (é09",
    "a@b.c",
    "@b.c",
    "1.2.",
    "255",
    "256",
    "0000",
    "4111 1111",
    "1111 1111",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert [
        span[:3] for span in find_candidate_spans(text) if span.certain
    ] == find_strict_spans(text)


_NON_DIGIT_FRAGMENTS = [
    *": .-/+",
    "::",
    "fdab:",
    "beef",
    "[at]",
    "(AT)",
    "[dot]",
    "DE",
    "x" * 20,
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(_NON_DIGIT_FRAGMENTS), max_size=12).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert re.search(PREFILTER_PATTERN, text) or not find_candidate_spans(text)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_boosted_trees(features[:3000], labels[:3000])
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_redacts_pii_and_preserves_non_pii(spark, model):
    unchanged = [*NON_PII_TEXTS, *corpus.EDGE_CASE_TEXTS, *NON_PII_TEXTS]
    result = detect_pii(
        corpus.create_documents_df(spark, [*REDACTIONS, *unchanged]), model
    )
    assert [row.redacted for row in corpus.collect_sorted(result)] == [
        *REDACTIONS.values(),
        *unchanged,
    ]


def test_accuracy_and_calibration_on_unseen_examples(spark, model):
    unseen = generate_synthetic_examples(spark, 3000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(unseen, model).collect()
    predictions = [
        (span, row.truth) for row in rows for span in row.spans if not span.certain
    ]
    true_positives = sum(span[:3] in truth for span, truth in predictions)
    assert true_positives > 0.97 * len(predictions)
    assert true_positives > 0.97 * sum(len(row.truth) for row in rows)
    assert sum(span.probability for span, _ in predictions) == pytest.approx(
        true_positives, rel=0.03
    )


def test_corpus_model_precision_and_recall_on_handwritten_examples(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    texts = [re.sub("[{}]", "", example) for example in ANNOTATED_EXAMPLES]
    corpus_model = fit_span_model(generate_corpus_examples(docs))
    result = detect_pii(corpus.create_documents_df(spark, texts), corpus_model)
    predicted = {
        (row.doc_id, row.text[s.start : s.end])
        for row in result.collect()
        for s in row.spans
    }
    expected = {
        (n, value)
        for n, text in enumerate(ANNOTATED_EXAMPLES)
        for value in re.findall("{(.*)}", text)
    }
    assert len(predicted & expected) >= 0.9 * len(expected), expected - predicted
    assert len(predicted & expected) >= 0.9 * len(predicted), predicted - expected


def test_cues_learned_from_strict_matches_resolve_ambiguous_spans(spark, model):
    def add_context(seed: int, phrase: str) -> str:
        return f"{corpus.generate_text(seed, 9)} ja {corpus.generate_text(-seed, 3)} ja {phrase} ja on se on"

    texts = [add_context(n, f"Puhelin +358 40 555 01{n:02d}") for n in range(1, 30)]
    texts += [add_context(0, "Toimisto +358 9 555 0100")] * 50 + corpus.EDGE_CASE_TEXTS
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts), "found", "word"
    )
    cues = learn_cues(docs)
    assert cues == {**CUES, "phone": (*CUES["phone"], "puhelin")}
    assert learn_cues(docs.limit(0)) == CUES
    ambiguous_docs = corpus.create_documents_df(spark, ["Puhelin 4055501234"])
    updated_model = replace(model, cues=cues)
    assert detect_pii(ambiguous_docs, model).first().redacted == "Puhelin 4055501234"
    assert (
        detect_pii(ambiguous_docs, updated_model).first().redacted == "Puhelin [PHONE]"
    )


def test_example_generation_handles_null_long_and_duplicate_texts(spark):
    card_text = "paid with 3782 822463 10005, not 3782 822463 10006"
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        f"{corpus.generate_text('long', 100_000)} {card_text}",
        "twice",
        "twice",
    ]
    docs = corpus.create_documents_df(spark, texts, [None] * len(texts))
    examples = generate_corpus_examples(
        corpus.with_conflicting_columns(docs, "ticket"), 1300
    )
    [real_example] = examples.where("kinds IS NOT NULL").collect()
    assert [
        real_example.text[span.start : span.end] for span in real_example.spans
    ] == ["3782 822463 10005"]
    assert (
        examples.count() == 1301 and examples.where("text LIKE '%twice%'").count() > 100
    )
    result = detect_pii(
        corpus.create_documents_df(spark, [card_text]), fit_span_model(examples)
    )
    assert result.first().redacted.startswith("paid with [CARD]")


def test_long_adversarial_texts_are_fully_scanned(spark, model):
    fillers = [
        "a" * 300_000,
        "1" * 300_000,
        "1." * 100_000,
        "a@" * 100_000,
        "+1 " * 100_000,
    ]
    docs = corpus.create_documents_df(
        spark, [f"{filler}; jo@example.com" for filler in fillers]
    )
    rows = detect_pii(docs, model).collect()
    assert all(row.redacted.endswith("; [EMAIL]") for row in rows)


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, ["a@b.test"], [None]), "spans"
    )
    result = detect_pii(docs, model)
    assert corpus.conflicting_columns_preserved(result)
    assert result.first().spans == [("email", 0, 8, True, 1.0)]
    assert detect_pii(docs.limit(0), model).collect() == []
    with pytest.raises(ValueError, match="both"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_job_reports_all_strict_spans_and_adds_no_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = corpus.collect_sorted(read_table(spark, data_dir, "documents"))
    for row, doc in zip(
        corpus.collect_sorted(report_personal_data(spark, data_dir)), docs, strict=True
    ):
        strict_spans = find_strict_spans(doc.text)
        secrets = [
            ("secret", *m.span(1))
            for m in re.finditer(r'(?i)token = "(\w+)"', doc.text)
        ]
        # The strict rule misses valid card numbers that are adjacent to other digits.
        card_matches = re.finditer(r"\b\d{16}\b", doc.text)
        cards = [
            ("card", *match.span())
            for match in card_matches
            if find_strict_spans(match[0])
        ]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in strict_spans) for kind in STRICT_PATTERNS
        )
        assert row.base_sha256 == corpus.sha256(serialize_spans(strict_spans))
        assert row.spans == serialize_spans({*strict_spans, *secrets, *cards})
