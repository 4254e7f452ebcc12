"""All names, numbers, addresses and credentials here are made up for the tests."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm.pii import estimate_reliabilities, fit_pii
from cohortlab.llm.pii_patterns import find_base_spans
from tests.llm.corpus import documents, prose

PII_CASES = {
    "Write to jo.81@mail.example.com, é😀 10.0.0.255.": "Write to [EMAIL], é😀 [IP].",
    "Pay 4111 1111 1111 1111 or call +1 (555) 010-9999 now": "Pay [CARD] or call [PHONE] now",
    "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
    "phone: (555) 010-9999, fax 555.010.9998": "phone: [PHONE], fax [PHONE]",
    "+1 (555) 010-4081 190.137.223.204": "[PHONE] [IP]",
    "the client 2001:db8:85a3::8a2e:370:7334 left": "the client [IP] left",
    "ssn 219-09-9999, born 1984-03-09": "ssn [NATIONAL_ID], born [BIRTH_DATE]",
    "to account DE89 3704 0044 0532 0130 00 soon": "to account [IBAN] soon",
    'token = "04dbebab91ab85687d33eeaaf9ac699e"': 'token = "[SECRET]"',
    "ask Dr. Quillfeather or Maria Okonkwo": "ask Dr. [NAME] or [NAME]",
    "who lives at 12 Larch Street": "who lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "order 1234567812345678 left on 2021-03-04 at 12:30:45, version 1.2.3.400",
    "the key: understanding. Oneaea Oneaea Oneaea visited New York",
    "000-00-0000 is a placeholder",
]


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_card(value: str) -> bool:
        luhn_sum = sum(
            int(digit)
            for i, x in enumerate(reversed_digits(value))
            for digit in str(x * (1 + i % 2))
        )
        return 12 <= len(reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reversed_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(
        documents(
            spark,
            [
                *PII_CASES,
                *NON_PII_TEXTS,
                *NON_PII_TEXTS,
                None,
                "",
                *map(prose, range(20)),
            ],
        )
    )


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ (0٣é", "a@b.c", "1.2.", "255", "256", "0000", "4111", "+49"]
        ),
        max_size=40,
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_base_spans(text)] == reference_spans(text)


def test_redacts_pii_and_preserves_other_text(spark, model):
    long_text = prose(1, 80_000)
    cases = {
        **PII_CASES,
        **{text: text for text in [*NON_PII_TEXTS, None, ""]},
        f"{long_text} a@b.org": f"{long_text} [EMAIL]",
    }
    docs = documents(spark, [*cases, *[(None, "a@b.org")] * 2])
    redacted_df = model.redact(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *cases.values(),
        "[EMAIL]",
        "[EMAIL]",
    ]


def test_spans_report_code_point_offsets_and_learned_flag(spark, model):
    results = model.find(
        documents(spark, ["😀 1.2.3.4@x.org tel 555-010-9999", None])
    ).collect()
    spans = [
        [(span.kind, span.start, span.end, span.learned) for span in row.spans]
        for row in results
    ]
    assert spans == [
        [("email", 2, 15, False), ("ip", 2, 9, False), ("phone", 20, 32, True)],
        [],
    ]


def test_scans_long_repetitive_text_in_linear_time(spark, model):
    suffix = " ".join(PII_CASES)
    start_time = time.monotonic()
    texts = [
        fragment * 100_000 + f" {suffix}"
        for fragment in ("a", "7", "1 ", "+1", "a@", "f:")
    ]
    assert all(
        row.spans
        for row in model.find(documents(spark, texts)).select("spans").collect()
    )
    assert time.monotonic() - start_time < 60


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    expected = np.array([0.95, 0.6, 0.7, 0.9, 0.65, 0.8, 0.75])
    labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 7)) < expected, labels, -labels) * (
        rng.random((30_000, 7)) < 0.6
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(np.zeros(len(counts), int), patterns, counts)[
        0
    ] == pytest.approx(expected, abs=0.02)


def test_empty_corpus_yields_usable_model(spark):
    model = fit_pii(documents(spark, []))
    assert model.find(documents(spark, [])).collect() == []
    assert [
        row.text for row in model.redact(documents(spark, list(PII_CASES))).collect()
    ] == list(PII_CASES.values())
