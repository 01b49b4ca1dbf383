"""Personal data: patterns against plain regular expressions, checksums and context words."""

import random
import re

from icucohort.llm.personal_data import find_personal_data, passes_luhn, passes_mod97, personal_spans

from .conftest import ODD_TEXTS

#: The always reported kinds as plain patterns; they may take quadratic time.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and passes_luhn(digits),
                    "phone": lambda: 10 <= len(digits) <= 15}[kind]()
            if good:
                yield m.start(), list(PLAIN).index(kind), m.end()


def found(text):
    return [(s, k, e) for k, s, e, _ in personal_spans(text)]


def test_sure_kinds_equal_plain_patterns():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice("ab.@-+_ 0123456789(é") for _ in range(rng.randrange(60)))
        text += rng.choice(["", "4111 1111 1111 1111", "a.b@c.d_e@f.g", "001.2.3.4.5", "+49 (30) 123456-7"])
        got = [(s, list(PLAIN).index(k), e) for s, k, e in found(text) if k in PLAIN]
        assert got == sorted(plain_spans(text)), text


def test_checksums():
    # Public test numbers.
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("DE89370400440532013000") and not passes_mod97("DE88370400440532013000")
    assert found("to GB29 NWBK 6016 1331 9268 19 NOW") == [(3, "iban", 30)]


def test_context_decides_on_weak_numbers():
    # Numbers made up for the test.
    assert found("Call me: (030) 555 0199!") == [(9, "local_phone", 23)]
    assert found("rows (030) 555 0199!") == []
    assert found("SSN 078-05-1120") == [(4, "social_security", 15)]
    assert found("tel +49 30 5550 0199") == [(4, "phone", 20)]
    told, plain = personal_spans("my visa 4111111111111111")[0], personal_spans("order 4111111111111111")[0]
    assert told[3] > plain[3] >= 0.5


def test_odd_and_very_long_texts(spark, odd_docs):
    long_texts = ["a" * 2_000_000, "1" * 2_000_000, "+1" + "(" * 2_000_000, "1.2." * 500_000, "@a-" * 700_000,
                  "é" * 1_000_000 + " x@y.zz"]
    more = spark.createDataFrame([(None, t) for t in long_texts], "doc_id long, text string")
    rows = find_personal_data(odd_docs.select("doc_id", "text").unionByName(more)).collect()
    assert len(rows) == len(ODD_TEXTS) + len(long_texts)
    assert [(s["kind"], s["start"]) for s in rows[-1]["spans"]] == [("email", 1_000_001)]
    assert find_personal_data(odd_docs.limit(0)).count() == 0
