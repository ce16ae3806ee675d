"""Personal data in plain and in disguised spelling, located in the source text.

Plain identifiers are found in the text itself. Then transducers rewrite
look-alike characters, spelled-out digits and spelled-out "at" and "dot" to
plain ASCII, recording every edit; what is found in the rewritten text is
mapped back through the edits to the characters it came from."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicast.llm.common import map_rows
from civicast.llm.domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters that look like a Latin letter.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ι": "i", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I",
    "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
}
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")

# English names of the digits.
DIGIT_NAMES = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# White space around a word that stands for a sign; a page wide at most, so that no text takes long.
_GAP, _ANY = r"\s{1,500}+", r"\s{0,500}+"
_OPEN, _CLOSE = rf"{_ANY}[\[({{<]{_ANY}", rf"{_ANY}[\])}}>]{_ANY}"
_AT = rf"{_OPEN}(?:at|@){_CLOSE}|{_GAP}@{_ANY}|@{_GAP}"
_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}|{_GAP}dot{_GAP}"
_NAME = "(?:" + "|".join(DIGIT_NAMES) + ")"
# Digit names and figures in a row, such as "+44 seven nine four six 095 812" or "eight dot eight dot eight dot eight".
# Commas and ends of sentences part a name from a figure, but not two names.
_NUMBER = rf"(?:{_NAME}\b|[0-9]++)"
_JOINT = rf"(?:{_DOT}|[ ()-]{{1,3}}|\.|(?<=[a-z])[ ,.-]{{1,3}}(?=[a-z]))"
_SPELLED = re.compile(rf"(?:\+|\b(?:plus[ -]+)?){_NUMBER}(?:{_JOINT}{_NUMBER})++", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"(?P<plus>\+|plus[ -]+)|(?P<name>{_NAME})\b|(?P<figures>[0-9]+)|(?P<dot>{_DOT})|(?P<gap>[ ,.()-]+)",
                           re.IGNORECASE)

_PART = r"[A-Za-z0-9._%+-]++"
_USER = rf"(?<![A-Za-z0-9._%+-]){_PART}"
_HOST = r"[A-Za-z0-9-]{1,63}"
_TOP = "(?:" + "|".join(sorted(TOP_LEVEL, key=len, reverse=True)) + r")(?![A-Za-z0-9-])"
# A bare " at " is part of an address only if a bracketed dot, or a spelled-out one and a top-level domain follow:
# "sat at the dot of" is none. Nor is "look at the dot in the sky", where the domain is an everyday word.
_NOUN = (r"(?!(?:the|an?|this|that|each|every|one|his|her|its|my|your|our|their)\s{1,3}dot\s{1,3}"
         r"(?:am|as|at|be|by|do|in|is|it|me|my|no|so|to)\b)")
_BRACKETED_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}"
_HOSTS = rf"{_HOST}(?:(?:{_DOT}|\.){_HOST})*"
_DISGUISED = re.compile(
    rf"{_USER}(?:(?:{_DOT}){_PART}){{0,50}}"
    rf"(?:(?:{_AT}){_HOST}(?:(?:{_DOT}|\.){_HOST})+"
    rf"|(?:{_GAP}at{_GAP}{_NOUN}|@){_HOSTS}(?:{_BRACKETED_DOT}{_HOST}|{_GAP}dot{_GAP}{_TOP})"
    rf"|@{_HOST}(?:(?:{_DOT}){_HOST})+)"
    rf"|{_USER}(?:(?:{_DOT}){_PART}){{1,50}}@{_HOST}(?:\.{_HOST})+",
    re.IGNORECASE)
_DISGUISED_PART = re.compile(rf"(?P<at>{_AT}|{_GAP}at{_GAP})|(?P<dot>{_DOT})", re.IGNORECASE)
_BRACKETED = re.compile(rf"[\[({{<]{_ANY}(?:at|@|\.)")
_DOTTED_DIGITS = re.compile(rf"(?<![0-9])[0-9]++(?:(?:{_DOT}|\.)[0-9]++){{3,}}", re.IGNORECASE)
_DISGUISED_DOT = re.compile(_DOT, re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * 2 if place % 2 else digit
        total += doubled - 9 if doubled > 9 else doubled
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the plain identifiers, leftmost and non-overlapping within each kind."""
    found = []
    taken = tried = 0
    at = text.find("@")
    while at >= 0:
        if at >= taken and (host := _DOMAIN.match(text, at + 1)):
            user = text[max(taken, tried):at]
            start = at - len(user) + len(user.rstrip(_LOCAL))
            if start < at:
                found.append((start, 0, host.end()))
                taken = host.end()
        tried = at + 1
        at = text.find("@", tried)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if len(m[0]) >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return found


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


class Rewritten:
    """A text with pieces replaced, able to map its spans back to the source."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        """edits: (start, end, replacement) in order, not overlapping."""
        pieces, self.at, self.edits, read, length = [], [], [], 0, 0
        for start, end, new in edits:
            pieces += (source[read:start], new)
            length += start - read
            self.at.append(length)
            self.edits.append((length + len(new), start, end))
            length += len(new)
            read = end
        self.text = "".join([*pieces, source[read:]])

    def _source(self, place: int) -> tuple[int, int]:
        """The source characters that the character at `place` stands for."""
        k = bisect_right(self.at, place) - 1
        if k < 0:
            return place, place + 1
        new_end, start, end = self.edits[k]
        return (start, end) if place < new_end else (end + place - new_end, end + place - new_end + 1)

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self._source(start)[0], self._source(end - 1)[1]


@lru_cache(maxsize=1)
def _plain_characters() -> tuple[dict[int, str], frozenset[str]]:
    """What ASCII character each look-alike stands for, and the set of look-alikes.

    Besides the listed letters these are the characters whose compatibility
    form is one ASCII character, such as full-width ones."""
    table = {c: n for c in range(0xA0, 0x1FBFA) if len(n := unicodedata.normalize("NFKC", chr(c))) == 1 and n < "\x7f"}
    table |= {ord(c): n for c, n in LOOKALIKES.items()}
    return table, frozenset(map(chr, table))


def _look_alikes(text: str) -> str:
    if text.isascii():
        return text
    table, some = _plain_characters()
    return text if some.isdisjoint(text) else text.translate(table)


def _invisible(text: str) -> list[tuple[int, int, str]]:
    return [] if text.isascii() else [(m.start(), m.end(), "") for m in _INVISIBLE.finditer(text)]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in _SPELLED.finditer(text):
        parts = [(m.lastgroup, m.start(), m.end()) for m in _SPELLED_PART.finditer(text, run.start(), run.end())]
        kinds = [kind for kind, _, _ in parts]
        if "name" not in kinds or kinds.count("name") + len(_digits(run[0])) < 4:  # no number kind has fewer digits
            continue
        if kinds[-3:] == ["figures", "gap", "name"] and identifiers(text[run.start():parts[-3][2]]):
            # The number is whole without the last word, as in "+44 20 7946 0958 one more time".
            parts, kinds = parts[:-2], kinds[:-2]
        new = []
        for k, (kind, start, end) in enumerate(parts):
            if kind == "name":
                new.append(DIGIT_NAMES[text[start:end].lower()])
            elif kind == "gap" and kinds[k - 1] == kinds[k + 1] == "name":
                new.append("")
            else:
                new.append({"plus": "+", "dot": "."}.get(kind, text[start:end]))
        if "plus" not in kinds and "dot" not in kinds and (first := _phone_start(kinds, new)) is not None:
            new[first] = "+" + new[first]
        edits += [(start, end, n) for (_, start, end), n in zip(parts, new) if n != text[start:end]]
    return edits


def _phone_start(kinds: list[str], new: list[str]) -> int | None:
    """Where a phone number begins in a run without a plus: 9 to 15 digits, at least two of them in words.

    Names in a row that are enough by themselves go before the whole run."""
    stretches, first = [], None
    for k, kind in enumerate([*kinds, "end"]):
        if kind == "name" and first is None:
            first = k
        elif kind not in ("name", "gap") and first is not None:
            stretches.append((first, k))
            first = None
    if kinds.count("name") > 1:
        stretches.append((0, len(kinds)))
    return next((a for a, b in stretches if 9 <= len(_digits("".join(new[a:b]))) <= 15), None)


def _disguised_addresses(text: str) -> list[tuple[int, int, str]]:
    lower = text.lower()
    if "@" not in text and "dot" not in lower and not _BRACKETED.search(lower):
        return []
    return [(part.start(), part.end(), "@" if part["at"] else ".")
            for found in _DISGUISED.finditer(text)
            for part in _DISGUISED_PART.finditer(text, found.start(), found.end())]


def _disguised_dots(text: str) -> list[tuple[int, int, str]]:
    """Dots between four or more groups of digits."""
    return [(dot.start(), dot.end(), ".")
            for found in _DOTTED_DIGITS.finditer(text)
            for dot in _DISGUISED_DOT.finditer(text, found.start(), found.end())]


def _rewritten_identifiers(text: str, spelled: bool) -> tuple[list[tuple[int, int, int]], bool]:
    """Identifiers that only the rewritten text shows, and whether digit names were rewritten for them."""
    plain, layers, used = _look_alikes(text), [], False
    for transducer in (_invisible, _spelled_digits, _disguised_addresses, _disguised_dots):
        if (spelled or transducer is not _spelled_digits) and (edits := transducer(plain)):
            layers.append(Rewritten(plain, edits))
            plain = layers[-1].text
            used |= transducer is _spelled_digits
    if plain == text:
        return [], used
    found = []
    for start, kind, end in identifiers(plain):
        first, last = start, end
        for layer in reversed(layers):
            first, last = layer.span(first, last)
        if text[first:last] != plain[start:end]:
            found.append((first, kind, last))
    return found, used


def disguised_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in `text` of identifiers that only the rewritten text shows.

    Digit names beside a number may belong to it or not, so the text is also
    read without them; of two readings of a place, the longer one stays."""
    found, used = _rewritten_identifiers(text, True)
    if used:
        both = {*found, *_rewritten_identifiers(text, False)[0]}
        found, reached = [], {}
        for start, kind, end in sorted(both, key=lambda s: (s[0], -s[2])):
            if end > reached.get(kind, 0):
                found.append((start, kind, end))
                reached[kind] = end
    return found


def personal_spans(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain identifiers, and disguised ones that no plain one of their kind covers; both sorted.

    A look-alike can cut a plain identifier short; the whole one then stands beside it."""
    if not text:
        return [], []
    plain = sorted(identifiers(text))
    added = [(s, k, e) for s, k, e in disguised_identifiers(text)
             if not any(kind == k and start <= s and e <= end for start, kind, end in plain)]
    return plain, sorted(added)


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Locate e-mail addresses, IP addresses, card and phone numbers in whole texts.

    One row per document: its id and `spans`, an array of (kind, start, end,
    disguised) in code points, end exclusive, ordered by start and then by
    `KINDS`. A null or empty text has an empty array."""

    def located(row_id, value):
        plain, added = personal_spans(value)
        spans = sorted([(*s, False) for s in plain] + [(*s, True) for s in added])
        return row_id, [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in spans]

    kind = documents.schema[doc_id].dataType.simpleString()
    return map_rows(documents.select(doc_id, text), located,
                    f"`{doc_id}` {kind}, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>")


def joined_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
