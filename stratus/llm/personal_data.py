"""Personal data in texts: e-mail and network addresses, payment cards, phone numbers, accounts and logins.

An Aho-Corasick automaton finds anchors (at-signs, plus signs, schemes, digits
and words that announce an identifier) in one pass over the text. From each
anchor a small parser finds where the item begins and ends and checks it, so
text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_batches

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
#: Words that announce an identifier; they are also found with a capital and in capitals.
CUES = (
    "account", "acct", "passport", "social security", "ssn", "tax id", "customer id", "member id", "patient id",
    "konto", "kontonummer", "ausweis", "steuernummer", "kundennummer", "compte", "passeport", "cuenta", "pasaporte",
)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_RUN = re.compile(r"[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_BETWEEN = re.compile(r"(?: (?:number|no|nr|num|id|numéro|número))?[.:#=\x20]{1,3}", re.I)
_IDENTIFIER = re.compile(r"(?:[A-Z]{1,3}-?)?[0-9](?:[ -]?[0-9]){4,}+(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://([^\s/?#@:]++:[^\s/?#@]++)@")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign, kind in [*((d, "digit") for d in "0123456789"), ("@", "at"), ("+", "plus"), ("://", "scheme")]:
        found.add_word(sign, (kind, len(sign)))
    for cue in CUES:
        for word in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(word, ("cue", len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """End of the valid international bank account number that starts here, if there is one.

    A number written in groups may run into capital words; then the longest
    run of groups with right check digits counts.
    """
    found = _IBAN.match(text, start)
    end = found.end() if found else start
    while end - start >= 15:
        compact = text[start:end].replace(" ", "")
        if len(compact) >= 15 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return None


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data of a text, by start and kind.

    Items of one kind do not overlap: each begins after the one before, and a
    candidate that fails its check is passed over as a whole.

    * ``email``: a local part, an at-sign and a domain of two labels or more
    * ``ip``: four numbers up to 255 between dots
    * ``card``: 14 to 19 digits with right check digit; single blanks or hyphens may separate them
    * ``phone``: a plus sign and 10 to 15 digits with the usual separators
    * ``iban``: an international bank account number with right check digits
    * ``account``: a number of 5 digits or more behind a word that announces one
    * ``login``: user name and password in a web address
    """
    found = []
    email_end = ip_end = card_end = phone_end = digits_end = iban_at = account_end = 0
    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if kind == "digit":
            if at >= ip_end and at >= digits_end:
                match = _IP.match(text, at)
                if match:
                    ip_end = match.end()
                    if all(int(x.lstrip("0")[:4] or 0) <= 255 for x in match.groups()):
                        found.append((at, ip_end, "ip"))
            if at >= digits_end:
                digits_end = _RUN.match(text, at).end()
                if at >= iban_at and at >= 2 and text[at - 2 : at].isupper() and not text[at - 3 : at - 2].isalnum():
                    end = iban_end(text, at - 2)
                    if end:
                        found.append((at - 2, end, "iban"))
                        iban_at = end
            if at >= card_end:
                card_end = _DIGITS.match(text, at).end()
                if card_end - at >= 14:
                    digits = text[at:card_end].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        found.append((at, card_end, "card"))
        elif kind == "at":
            before = text[email_end:at]
            start = email_end + len(before.rstrip(_LOCAL))
            match = _DOMAIN.match(text, at + 1) if start < at else None
            email_end = at
            if match:
                email_end = match.end()
                found.append((start, email_end, "email"))
        elif kind == "plus":
            match = _PHONE.match(text, at) if at >= phone_end else None
            if match:
                phone_end = match.end()
                if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                    found.append((at, phone_end, "phone"))
        elif kind == "cue":
            match = _BETWEEN.match(text, last + 1) if at >= account_end and not text[at - 1 : at].isalnum() else None
            number = match and _IDENTIFIER.match(text, match.end())
            if number:
                account_end = number.end()
                found.append((*number.span(), "account"))
        else:
            match = _LOGIN.match(text, at)
            if match:
                found.append((*match.span(1), "login"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each run of overlapping spans replaced by the kind of its first, such as ``[EMAIL]``."""
    made, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            made += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*made, text[at:]])


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text, see :func:`personal_spans`.

    Returns one row for each input row, repeated ones included: ``id_col``,
    ``spans`` (``start`` and ``end`` in characters, end exclusive, and ``kind``)
    and ``masked``, the text with the items replaced, or null if it has none. A
    null text is read as an empty one. An empty table gives an empty result.
    Texts are read whole, and the time for a text grows with its length.
    """

    def scan(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found = list(map(personal_spans, texts))
        return {
            id_col: batch.column(0),
            "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found],
            "masked": [mask(t, spans) if spans else None for t, spans in zip(texts, found)],
        }

    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, spans array<struct<start:int,end:int,kind:string>>, masked string"
    return map_batches(docs.select(id_col, F.col(text_col).cast("string")), scan, schema)
