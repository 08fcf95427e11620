"""All names, numbers, addresses and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from sitewarden.llm import queries
from sitewarden.llm.pii import train_personal_data_model
from sitewarden.llm.pii_rules import FINDERS
from sitewarden.llm.weak_supervision import estimate_reliabilities, soft_labels
from tests.llm.corpus import stored, collect_column
from tests.support import get_executed_plan, collect_sorted_rows


def is_card(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def certain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_personal_data_model(spark.read.parquet(f"{sample}/documents.parquet"))


def test_sample_document_spans_match_reference_rules(spark, sample):
    rows = stored(sample, "documents", "doc_id", "text")
    report_df = queries.find_personal_data(spark, sample)
    for (_, text), (_, *counts, digest, spans) in zip(
        rows, collect_sorted_rows(report_df), strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in certain_spans(text)]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert bool(spans) == bool(
            re.search(r"@|\d{16}|\d\.\d+\.\d|\+1 \(|token =", text, re.I)
        )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))


def test_certain_spans_match_reference_rules_on_fuzzed_text(documents, model):
    rng = random.Random(0)
    parts = [
        *"0129..--  +@()aZ_é🧯\n",
        "255",
        "256",
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3",
    ]
    parts += ["+1 202 555", "30569309025904"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    detected_spans = collect_column(documents(texts), model.spans("text"))
    actual = [
        [span[:3] for span in spans if span.is_certain] for spans in detected_spans
    ]
    assert actual == list(map(certain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(documents, model):
    runs = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "+1" + " " * 300_000]
    runs.append("Ab " * 90_000)
    texts = [*runs, "a@b" + ".c" * 100_000, "é a@b.c" * 20_000]
    assert collect_column(documents(texts), model.redact("text")) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


REDACTIONS = {
    "🧯 Mail ann@example.org now.": "🧯 Mail [EMAIL] now.",
    "a@b.org\ufeff10.0.0.1": "[EMAIL]\ufeff[IP]",
    "At +1 202 555 10.0.0.1 then": "At [PHONE] then",
    "write to ann [at] example [dot] org": "write to [EMAIL]",
    "card 1234 5678 9012 3456.": "card [CARD].",
    "Call (202) 555-0143 today": "Call [PHONE] today",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    "was born on 1980-02-03.": "was born on [BIRTH_DATE].",
    "lives at 12 Old Mill Road.": "lives at [ADDRESS].",
    "Contact Mary Smith or Dr. Quen Varlo.": "Contact [NAME] or Dr. [NAME].",
    'token = "0123456789abcdef0123456789"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    None,
    "",
    "order 1234567890123456",
    "commit 0123456789abcdef0123456789",
    "published 2020-02-03",
    "version 1.2.3.400",
    "See Thomas Street, the General Public License and Quen Varlo.",
]


def test_labelers_catch_pii_missed_by_rules_without_false_positives(documents):
    df = documents([*REDACTIONS, *NON_PII_TEXTS])
    redacted = collect_column(df, train_personal_data_model(df).redact("text"))
    assert redacted == [*REDACTIONS.values(), *NON_PII_TEXTS]


def test_model_trained_on_empty_input_handles_edge_case_rows(odd_documents):
    redacted_df = train_personal_data_model(odd_documents.limit(0)).redact_documents(
        odd_documents
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(odd_documents)


def test_redaction_updates_n_chars_only_for_changed_text_and_runs_finders_once(
    spark, model, out
):
    spark.sql(
        "FROM VALUES ('a@b.c', 5L), ('clean', 99L) AS t(text, n_chars)"
    ).write.parquet(out)
    redacted_df = model.redact_documents(spark.read.parquet(out))
    assert collect_sorted_rows(redacted_df) == [("[EMAIL]", 7), ("clean", 99)]
    assert get_executed_plan(redacted_df).count("regexp_extract_all") == len(FINDERS)


def test_reliabilities_are_recovered_without_labels_and_beat_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.65, 0.65, 0.65])
    true_labels = rng.choice([-1, 1], 50_000)
    shape = (50_000, 5)
    votes = true_labels[:, None] * np.where(rng.random(shape) < reliabilities, 1, -1)
    votes *= rng.random(shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts, np.full(5, 0.8))
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    weighted_vote = soft_labels(votes, estimated) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (weighted_vote == (true_labels > 0)).mean() > (
        majority_vote == (true_labels > 0)
    ).mean() + 0.03
