"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Email and network addresses, payment cards and international phone numbers are always
reported. Bank accounts need a valid checksum. Numbers that many harmless texts hold, such as
local phone numbers, count only with a telling word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of spans in their order of report; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "social_security")

#: Score of a span before its context is looked at.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.7, "local_phone": 0.3, "social_security": 0.4}
#: Change of the score by a word that speaks for or against a kind, and the least score reported.
RAISE, LOWER, LEAST = 0.3, 0.1, 0.5
#: Characters before and after a span in which such words count.
BEFORE, AFTER = 60, 20

#: Words that speak for a kind, in English, German, French and Spanish.
TELLING = {
    "email": "e-?mail|contact|write|schreib|courriel|correo",
    "ip": "ip|address|host|server|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": "phone|call|tel|fax|mobile|telefon|handy|téléphone|teléfono|móvil",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "local_phone": "phone|call|tel|fax|mobile|telefon|handy|téléphone|teléfono|móvil",
    "social_security": "ssn|social security|sozialversicherung|sécurité sociale|seguridad social",
}
#: Words that speak against every kind: the number then names a thing.
OTHERWISE = "order|invoice|isbn|version|tracking|example|bestellung|rechnung|commande|facture|pedido|factura"

#: Characters of an account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24,
    "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27,
}

# Each pattern reads a text once: no run of characters is tried again from its middle.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_LOCAL_PHONE = re.compile(r"(?<![\w+(.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}(?:[ -]?[0-9]{2,4}){0,3}(?![\w-])")
_SOCIAL = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
_TELLING = {kind: re.compile(rf"(?<!\w)(?:{words})", re.IGNORECASE) for kind, words in TELLING.items()}
_OTHERWISE = re.compile(rf"(?<!\w)(?:{OTHERWISE})", re.IGNORECASE)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn checksum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an account number without spaces has its country's length and a valid checksum."""
    if len(account) != IBAN_LENGTHS.get(account[:2]):
        return False
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for match in _IBAN.finditer(text):
        left = IBAN_LENGTHS.get(match[0][:2], 0)
        for at, char in enumerate(match[0], 1):
            left -= char != " "
            if left == 0:
                if passes_mod97(match[0][:at].replace(" ", "")):
                    yield match.start(), match.start() + at
                break


def _sure(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their form and checksum prove well enough."""
    for start, end in _emails(text):
        yield "email", start, end
    for match in _IP.finditer(text):
        parts = (part.lstrip("0") for part in match[0].split("."))
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if match.end() - match.start() < 38 and 14 <= len(_digits(match[0])) <= 19 and passes_luhn(_digits(match[0])):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    for start, end in _accounts(text):
        yield "iban", start, end


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - BEFORE):start] + "\n" + text[end:end + AFTER]
    score = PRIOR[kind] + RAISE * bool(_TELLING[kind].search(near)) - LOWER * bool(_OTHERWISE.search(near))
    return round(min(score, 1.0), 2)


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by start and then by kind."""
    spans = list(_sure(text))
    taken = sorted((start, end) for _, start, end in spans)
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("social_security", _SOCIAL)):
        at = 0
        for match in pattern.finditer(text):
            while at < len(taken) and taken[at][1] <= match.start():
                at += 1
            if at == len(taken) or taken[at][0] >= match.end():
                spans.append((kind, *match.span()))
    scored = [(kind, start, end, _score(text, kind, start, end)) for kind, start, end in spans]
    return sorted((s for s in scored if s[3] >= LEAST), key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Returns for each
    row ``doc_id`` and ``spans``: kind, start and end (characters from 0, end excluded) and
    score from 0 to 1, by start and then in the order of ``KINDS``. Spans of one kind never
    overlap. Null and empty texts have none; repeated rows and null ids are kept; an empty
    table gives no rows.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in personal_spans(text.as_py() or "")]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPANS)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        found, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>")
