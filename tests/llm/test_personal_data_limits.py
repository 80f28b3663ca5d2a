"""Patterns of personal data against their plain form, and texts that could take very long. All data is made up."""

import random
import re
import time
import tracemalloc

import pytest

from wedgeworks.llm.personal_data import added_spans, labelled_sentences, luhn, pattern_spans, train_chain


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def test_short_random_texts_equal_the_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@", ".", "..", "1", "25", "256", "0007", "-", "_", "+", " ", "é", "%", "(", "4111 1111 1111 1111", "+49 30 1234567"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def model():
    return train_chain(labelled_sentences(200))


@pytest.mark.parametrize("text", [
    "1.2.3." + "4" * 1_000_000, "7" * 1_000_000, "x" * 1_000_000 + " a@b", "a@" * 300_000, "1." * 500_000, "+1" + " " * 1_000_000,
    "12 " * 60_000, "a@b.example 12 " * 15_000,
], ids=["address", "digits", "letters", "signs", "dots", "spaces", "numbers", "known"])
def test_long_texts_take_seconds_and_bounded_memory(model, text):
    tracemalloc.start()
    begin = time.monotonic()
    spans = pattern_spans(text)
    added_spans([text] + ["12 34"] * 255, [spans] + [[]] * 255, model)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert time.monotonic() - begin < 60 and peak < 500e6
