"""All addresses, numbers and accounts in this module are synthetic or published test values."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpus import collect_by_doc_id, with_conflicting_columns, documents
from tests.support import get_final_plan, values
from tillbook.llm.pii import find_personal_data, mask_personal_data
from tillbook.llm.queries import personal_data, read_table

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(match):
    doubled = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_matches_reference_rules(spark, folder):
    expected = {}
    for doc_id, text in collect_by_doc_id(
        read_table(spark, folder, "documents"), "text"
    ).items():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
        expected[doc_id] = (
            *counts,
            sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
        )
    columns = [f"n_{kind}" for kind in REFERENCE_RULES]
    assert (
        collect_by_doc_id(personal_data(spark, folder), *columns, "base_sha256")
        == expected
    )
    assert all(any(row[kind] for row in expected.values()) for kind in range(4))


def test_fuzzed_text_matches_reference_rules(spark, tmp_path):
    fragments = [
        *"@.+- _(1a\n🙂é",
        "b.c",
        "x@y.z",
        "256",
        "007.",
        "1.2.3.4",
        "9" * 12,
        CARD_NUMBER,
    ]
    fragments += [
        "+1 (555) 010-9999",
        "0000000000000000000001.1.1.1",
        "378282246310005",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "a@b.c_d@e.f"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_reference_rules(spark, str(tmp_path))


def test_real_corpus_matches_reference_rules_without_python_udfs_or_shuffles(
    spark, extract
):
    assert_matches_reference_rules(spark, extract)
    assert not re.search(
        "Python|Arrow|Exchange", get_final_plan(personal_data(spark, extract))
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        CARD_NUMBER: [("card", 0.7)],
        f"VISA {CARD_NUMBER}": [("card", 1.0)],
        f"serial {CARD_NUMBER}": [("card", 0.4)],
        f"visa{' ' * 50}{CARD_NUMBER}": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.3)],
        "GB82 WEST 1234 5698 7654 32 is it": [("iban", 0.8)],
        "bank: GB82WEST12345698765432": [("iban", 1.0)],
        "bank: GB83WEST12345698765432": [],
        "078-05-1120": [],
        "078-05-1120 is my SSN": [("ssn", 0.7)],
        "SSN 666-05-1120": [],
        "(212) 555-0100": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
        "call +1 (212) 555-0100": [("phone", 0.9)],
    }
    actual = values(find_personal_data(documents(spark, list(cases))), "text", "spans")
    assert {
        text: [(s["kind"], s["score"]) for s in spans] for text, spans in actual
    } == cases


def test_masking_changes_only_detected_spans(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing 12 here", "nothing 12 here"),
        ("🙂 a@b.cc, é 10.0.0.1", "🙂 [EMAIL], é [IP]"),
        ("🙂 a@b.cc, é 10.0.0.1", "🙂 [EMAIL], é [IP]"),
        ("to me@10.0.0.1.example now", "to [EMAIL] now"),
        (f"x@y.{CARD_NUMBER}!", "[EMAIL]!"),
        ("1.1.1.1+1 555 010 99999", "[IP][PHONE]"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in cases]), "spans", "x", "x_1"
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert collect_by_doc_id(masked_df, "text") == dict(
        enumerate(text for _, text in cases)
    )
    assert find_personal_data(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("unit", "masked"),
    [
        ("a" * 10, None),
        ("1 " * 5, None),
        ("+1", None),
        ("é a@b.cc 10.0.0.1", "é [EMAIL] [IP]"),
    ],
)
def test_masking_long_text_avoids_quadratic_time_and_stack_overflow(
    spark, unit, masked
):
    docs = documents(spark, [unit * 50_000 + " z@" + "y." * 50_000 + "x"])
    assert values(mask_personal_data(docs), "text") == [
        (masked or unit) * 50_000 + " [EMAIL]"
    ]
