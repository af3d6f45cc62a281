"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import re
import string
import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap.llm import queries
from tallymap.llm.pii.boosting import fit_trees
from tallymap.llm.pii.candidates import generate_candidates
from tallymap.llm.pii.detector import fit_detector, redact, with_pii_spans
from tallymap.llm.pii.made_up import NUM_EXAMPLES, generate_synthetic_examples
from tallymap.llm.pii.patterns import find_base_spans
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    has_same_rows,
    write_corpus,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REDACTIONS = {
    "é write to ann.lee@mail.example.org, or call +1 (202) 555-0143.": "é write to [EMAIL], or call [PHONE].",
    "from 192.0.2.17 paid with 4111 1111 1111 1111 today": "from [IP] paid with [CARD] today",
    "reach ann [at] example [dot] org soon": "reach [EMAIL] soon",
    "ring us on (202) 555-0143 after six": "ring us on [PHONE] after six",
    "my phone: 2025550143 thanks": "my phone: [PHONE] thanks",
    "card 4111 1111 1111 1111 11/29 expired": "card [CARD] 11/29 expired",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "their ssn is 078-05-1120, sadly": "their ssn is [NATIONAL_ID], sadly",
    "set password=9f3b1c0de4a7755e21 and go": "set password=[SECRET] and go",
    "seen at 2001:db8::8a2e:7334 twice": "seen at [IP] twice",
    "dial +4111111111119 here": "dial [PHONE] here",
    "logged +1 (202) 555-0143 192.0.2.17 4111111111111111 in a row": "logged [PHONE] [IP] [CARD] in a row",
}
NON_PII_TEXTS = [
    "order 2025550143 shipped on 2021-03-14 at 10:15:30",
    "see commit 9f3b1c0de4a7755e219f3b1c0de4a7755e21aa01 in version 2.0.1",
    "host 300.1.2.3 is no address, and ISBN 978-3-161-48410-0 no card",
    "UNCHARACTERISTICALLY long_snake_case_names: https://example.org/page",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        passes_luhn = (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "email": True,
            "card": 12 <= len(digits) <= 19 and passes_luhn,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    kinds = [kind for kind in REFERENCE_PATTERNS if kind != "email" or "@" in text]
    matches = [
        (kind, match)
        for kind in kinds
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_é@.+- (0", "1.", "255", "256", "0007", "4111 1111", "b.c", "x@y.z"]
        ),
        max_size=30,
    )
)
def test_base_spans_match_reference_patterns(fragments):
    assert find_base_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_query_returns_all_base_spans(spark, tmp_path, sample_tables):
    texts = [
        text for _, text in make_edge_case_rows() + read_rows(sample_tables)
    ] + list(REDACTIONS)
    actual = queries.personal_data(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = reference_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_redaction_replaces_only_pii(spark, detector):
    clean_rows = make_edge_case_rows() + [(1, text) for text in NON_PII_TEXTS]
    docs = make_documents_df(
        spark, clean_rows + [(2, text) for text in REDACTIONS], clashing=True
    )
    redacted = redact(docs, detector)
    assert redacted.columns == docs.columns
    expected = clean_rows + [(2, text) for text in REDACTIONS.values()]
    assert {row.text for row in redacted.collect()} ^ {
        text for _, text in expected
    } == set()
    assert has_same_rows(
        redacted.select("doc_id", "text", "redacted"),
        [(*row, "mine") for row in expected],
    )


@pytest.mark.parametrize("lead", ["token=", "Authorization: Bearer "])
def test_long_credential_is_fully_redacted(spark, detector, lead):
    # Synthetic credentials made of random alphanumeric characters.
    alphabet = string.ascii_letters + string.digits
    tokens = [
        "".join(Random(length).choices(alphabet, k=length))
        for length in (258, 513, 600, 5000, 100_000)
    ]
    docs = make_documents_df(
        spark, [(len(token), f"send {lead}{token}. Then wait") for token in tokens]
    )
    expected = [(len(token), f"send {lead}[SECRET]. Then wait") for token in tokens]
    assert has_same_rows(redact(docs, detector), expected)


def test_full_credential_span_takes_precedence_over_partial_matches(detector):
    # A synthetic JWT-like token with three random segments.
    alphabet = string.ascii_letters + string.digits
    token = ".".join(
        "".join(Random(length).choices(alphabet, k=length)) for length in (75, 374, 149)
    )
    (spans,) = detector.find(pa.array([f"token={token} now"]))
    assert [span[:3] for span in spans] == [("secret", 6, 6 + len(token))]


def test_candidates_fully_cover_long_values_in_linear_time():
    texts = ["=" + "a1/" * 70_000 + ".", "=" * 200_000, "=====" + "." * 200_000]
    start_time = time.process_time()
    assert generate_candidates(pa.array(texts))[0] == [
        (0, ("secret", 1, 210_001)),
        (1, ("secret", 1, 200_000)),
    ]
    assert time.process_time() - start_time < 10


def test_n_chars_is_updated_only_for_redacted_rows(spark, detector):
    docs = spark.createDataFrame(
        [("é ann@example.org", 17), ("clean", None), (None, 4)],
        "text string, n_chars bigint",
    )
    assert redact(docs, detector).collect() == [
        ("é [EMAIL]", 9),
        ("clean", None),
        (None, 4),
    ]


def test_precision_and_recall_on_holdout_set(spark, detector):
    holdout = (
        generate_synthetic_examples(spark, NUM_EXAMPLES + 2000)
        .offset(NUM_EXAMPLES)
        .withColumnRenamed("spans", "truth")
    )
    rows = with_pii_spans(holdout, detector).collect()
    true_positives = sum(bool(row.truth and row.spans) for row in rows)
    assert true_positives / sum(bool(row.spans) for row in rows) > 0.95
    assert true_positives / sum(bool(row.truth) for row in rows) > 0.95


def test_long_repetitive_texts_are_scanned_in_linear_time(detector):
    texts = ["a" * 200_000 + " @", "1" * 200_000 + ".", "0" * 9000 + "1.1.1.1"]
    texts += ["+1" + " " * 200_000, "a." * 100_000 + "@"]
    start_time = time.process_time()
    assert list(map(len, detector.find(pa.array(texts)))) == [0, 0, 1, 0, 0]
    assert time.process_time() - start_time < 10


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:3000], labels[:3000]).margin(features[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.95
