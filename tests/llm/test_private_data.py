import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.private_data import find_spans, luhn, mask_spans, mod_97, with_masked_text, with_spans

# the patterns as they are defined, without the shortcuts of the library
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def by_definition(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


@settings(max_examples=600, deadline=None)
@given(st.text("aZ@.%-+ ()0123456789", max_size=60) | st.text(max_size=30))
def test_base_kinds_match_their_patterns(text):
    assert [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] != "iban"] == by_definition(text)


def test_checksums():
    # public test numbers, not real accounts
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB83WEST12345698765432")


def test_account_numbers_need_their_context():
    number = "GB82 WEST 1234 5698 7654 32"  # a published example
    kinds = lambda text: {s["kind"] for s in find_spans(text)}
    assert "iban" in kinds(f"Please transfer to account {number} today")
    assert "iban" not in kinds(f"sample: {number}")


@pytest.mark.parametrize("number", ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "ES9121000418450200051332", "GB82 WEST 1234 5698 7654 32"])
@pytest.mark.parametrize("after", ["", " BIC CAIXESBB", " 2024 0815", " SWIFTCODE", " AT61 1904 3002 3457 3201", ", BIC"])
@pytest.mark.parametrize("before", ["", "REF AB12 3456 7890 "])
def test_account_numbers_end_before_words_and_numbers_that_follow(before, number, after):
    # published examples, not real accounts; the words around them are made up
    found = [f"{before}{number}{after}"[s["start"] : s["end"]] for s in find_spans(f"{before}{number}{after}") if s["kind"] == "iban"]
    assert found == [number, *([after.strip()] if "AT61" in after else [])]


def test_long_runs_take_linear_time():
    text = "a" * 200_000 + " " + "1" * 200_000 + " " + "+" * 1000
    assert find_spans(text) == []


def test_spans_and_masks_on_odd_rows(spark):
    # made-up addresses and numbers
    rows = [(1, "é write to me@mail.example or +1 (555) 010-9999"), (2, None), (3, ""), (4, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as kind")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["private_spans"]] for r in with_spans(docs).collect()}
    assert spans == {1: [("email", 11, 26), ("phone", 30, 47)], 2: [], 3: [], 4: []}
    masked = {r["doc_id"]: r["text"] for r in with_masked_text(docs).collect()}
    assert masked == {1: "é write to [EMAIL] or [PHONE]", 2: None, 3: "", 4: "nothing here"}
    assert with_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["4111 1111 1111 1111", "call +4111111111111111 now"])
def test_overlapping_spans_leave_no_digit(text):
    assert not re.search("[0-9]{3}", mask_spans(text))
