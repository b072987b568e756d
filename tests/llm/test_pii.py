"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.boosting import BoostedTrees
from farelake.llm.pii import default_pii_model, fit_pii_model, redact_documents
from farelake.llm.pii_examples import generate_synthetic_examples
from farelake.llm.pii_formats import RULE_BASED_KINDS, find_rule_based_spans
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"a@._+-() \né٣😀0",
    "255",
    "256",
    "1.2",
    "0001.",
    "x@y.z",
    "4111",
    " 1111" * 3,
    "+1",
)


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = (
        (kind, m)
        for kind in REFERENCE_PATTERNS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    (spans,) = default_pii_model().find(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_patterns_and_are_never_dropped(text):
    (spans,) = default_pii_model().find(pa.array([text]))
    assert [
        span for span in spans if span.kind in RULE_BASED_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("sentence", "kind", "value"),
    [
        ("Please call {} after noon.", "contact", "(415) 555-0134"),
        ("Her phone is {}, she said.", "contact", "4155550134"),
        ("Ask {} for a copy.", "contact", "jane [at] example [dot] org"),
        ("Ask {} for a copy.", "contact", "jane dot roe at example dot org"),
        ("Schreib an {} bitte.", "contact", "jürgen@müller.example"),
        ("It came from {} last night.", "host", "2001:db8:85a3::8a2e:370:7334"),
        ("Wire it to {} today.", "account", "DE89 3704 0044 0532 0130 00"),
        ("Card {} 12/27 was used.", "account", "4111 1111 1111 1111"),
        ("SSN: {}.", "identity", "219-09-9999"),
    ],
)
def test_model_detects_pii_missed_by_rules(sentence, kind, value):
    assert find_pii_matches(sentence.format(value)) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Your order 4155550134 has shipped.",
        "It ran on 2016-09-05 at 10:15:30 and cost 1 250 000 in 1998-2004.",
        "ISBN 978-3-16-148410-1, version 10.2.4410.318, see left@right at example.org.",
        "The serial 4111111111111112 fails its check, as std::abs does not.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_matches(text) == []


def test_high_precision_and_recall_on_held_out_examples():
    texts, labelled_spans = zip(*generate_synthetic_examples(2000, seed=1))
    true_positives = false_positives = false_negatives = 0
    for text, expected, spans in zip(
        texts, labelled_spans, default_pii_model().find(pa.array(texts))
    ):
        expected = {span[1:] for span in expected}
        model_spans = {
            span[1:] for span in set(spans) - set(find_rule_based_spans(text))
        }
        true_positives = true_positives + len(model_spans & expected)
        false_positives = false_positives + len(model_spans - expected)
        false_negatives += len(expected - {span[1:] for span in spans})
    assert true_positives / (true_positives + false_positives) > 0.95
    assert true_positives / (true_positives + false_negatives) > 0.95


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 20, (3000, 5))
    labels = (features[:, 1] > 6) ^ (features[:, 3] > 12)
    model = BoostedTrees.fit(
        features[:2000], labels[:2000], trees=10, depth=3, rate=0.5
    )
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).all()


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+", "f:", "a at ", "A1"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    assert ("email", "x@y.z") in find_pii_matches(
        unit * (40_000 // len(unit)) + " x@y.z"
    )


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_data(spark):
    expected_by_text = {
        "😀 zoë.roe@example.org, +1 415 555 0134!": "😀 <CONTACT>, <PHONE>!",
        "10.0.0.1": "<IP>",
    }
    expected_by_text |= {text: text for text in EDGE_CASE_TEXTS}
    docs = documents(
        spark, [(None, text, 0) for text in expected_by_text] * 2, ", n_chars long"
    )
    redacted = redact_documents(docs, default_pii_model())
    assert redacted.dtypes == docs.dtypes
    assert get_physical_plan(redacted).count("from_text(") == 1
    expected = [
        (new, 0 if new == old else len(new), "clash")
        for old, new in expected_by_text.items()
    ]
    assert_same_rows(
        redacted.select("text", "n_chars", "spans").collect(), expected * 2
    )
    assert redact_documents(docs.limit(0), default_pii_model()).collect() == []


@pytest.mark.parametrize("count", [0, 300])
def test_model_learns_from_provided_labels(spark, count):
    rows = [(f"member {10**6 + n} left", [("contact", 7, 14)]) for n in range(count)]
    rows += [(f"and {10**7 + n} more", []) for n in range(count)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled = spark.createDataFrame(rows, schema)
    predicted_spans = fit_pii_model(labelled, max_examples=400).find(
        pa.array(["a 7654321 b 87654321"])
    )
    assert predicted_spans == [[("contact", 2, 9)] if count else []]
