"""Identifying data (PII): anchors found by one automaton, expanded by small parsers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of spans, in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Words that announce an identifier.
CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_RUN = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_REST_OF_URL = re.compile(r"[^\s<>\"'()]*[^\s<>\"'().,;:!?]")
_IDENTIFIER = re.compile(r"(?:\s?(?:no\.?|number|nr\.?))?[\s:#=]{1,3}([A-Za-z]{0,4}[0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for text, kind in [("@", "email"), ("+", "phone"), ("://", "url"), *((str(d), "digit") for d in range(10))]:
        anchors.add_word(text, (kind, len(text)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            anchors.add_word(form, ("account", len(form)))
    anchors.make_automaton()
    return anchors


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """The spans (start, end, kind) of identifying data in a text, in code points.

    Spans of one kind don't overlap; spans of different kinds may. Each parser
    starts at an anchor that lies behind the last text it has used up, takes
    the longest fitting text, then drops it if its check fails: parts of an
    address over 255, a wrong digit count, a wrong check digit.
    """
    used = dict.fromkeys(KINDS, 0)
    run_end = 0
    for last, (kind, length) in _anchors().iter(text):
        at = last - length + 1
        if kind == "digit":
            if at >= run_end:
                run_end = _RUN.match(text, at).end()
                if at >= used["ip"] and (m := _IP.match(text, at)):
                    used["ip"] = m.end()
                    if all(len(part) <= 3 and int(part or "0") <= 255 for part in (g.lstrip("0") for g in m.groups())):
                        yield at, m.end(), "ip"
            if at >= used["card"] and (m := _CARD.match(text, at)):
                used["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                    yield at, m.end(), "card"
        elif kind == "phone":
            if at >= used["phone"] and (m := _PHONE.match(text, at)):
                used["phone"] = m.end()
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    yield at, m.end(), "phone"
        elif kind == "email":
            start = at
            while start > used["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                used["email"] = m.end()
                yield start, m.end(), "email"
        elif kind == "url":
            start = at
            while start > used["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _REST_OF_URL.match(text, last + 1)):
                used["url"] = m.end()
                yield start, m.end(), "url"
        elif at >= used["account"] and (at == 0 or not text[at - 1].isalnum()) and (m := _IDENTIFIER.match(text, last + 1)):
            used["account"] = m.end()
            yield m.start(1), m.end(1), "account"


def find_pii(documents: DataFrame) -> DataFrame:
    """Find identifying data in every whole text: (doc_id, spans), one row for each input row.

    ``spans`` is an array of (start, rank, end, kind) in order of start, then
    of kind (``rank`` is its place in ``KINDS``); start and end count code
    points, the end is exclusive. Null and empty texts have no spans. Other
    columns are ignored, whatever their names.
    """
    kinds = {k: i for i, k in enumerate(KINDS)}
    span = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())])

    def find(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                spans = [sorted((a, kinds[k], b, k) for a, b, k in find_spans(text.as_py() or "")) for text in part.column(1)]
                rows = [[dict(zip(("start", "rank", "end", "kind"), s, strict=True)) for s in of] for of in spans]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<start: long, rank: int, end: long, kind: string>>")
