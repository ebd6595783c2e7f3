"""Personal data by form against plain regular expressions, on texts made up for the test."""

import random
import re
import time

from romiflow.llm import pii

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    each = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in each) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def by_form(text):
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text) if valid(kind, m[0])]


def test_forms_equal_plain_expressions_in_short_and_long_texts(spark):
    rng = random.Random(8)
    pieces = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "1.2.3.4.5", "a.b@c.de", "a@b", "+49 (30) 123-4567", "+1", "7", " ", "-", ".", "é", "word", "word ", "\n", "\t", "@", "256.1.1.1", "x9"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([5, 40, 4000]))) for _ in range(250)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_personal_data(rows).collect():
        assert [tuple(s) for s in row["spans"] if s["kind"] != pii.CONTEXT] == by_form(texts[row["doc_id"]])


def test_learned_contexts_reach_over_the_parts_of_long_texts(spark):
    filler = "some plain words go here "
    text = "".join(filler * rng + "badge no. " + value for rng, value in [(3, "x@y.org "), (159, "10.0.0.1 "), (1, "x@z.org "), (161, "QX-77 "), (160, "Quorra ")])
    rows = spark.createDataFrame([(k, text) for k in range(4)], "doc_id long, text string")
    for row in pii.find_personal_data(rows).collect():
        assert [text[s["start"] : s["end"]] for s in row["spans"] if s["kind"] == pii.CONTEXT] == ["QX-77", "Quorra"]


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(n):
        text = "".join(f"{k} apples, 10.0.{k % 256}.7 and u{k}@example.org\n" for k in range(n))
        start = time.monotonic()
        rows = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
        assert len(rows.first()["spans"]) >= 2 * n
        return time.monotonic() - start

    seconds(100)
    assert seconds(16_000) < 8 * seconds(4_000)  # the square would be 16
