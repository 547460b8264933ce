"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found first.
Then the text is normalised step by step: look-alike letters and foreign digits
become ASCII, spelled digits become digits, and ``at`` and ``dot`` become signs.
Every replaced piece remembers its place in the source, so what is found in the
normalised text is reported at its source characters.

* null text counts as empty; every row is searched by itself;
* of a plain and a disguised finding at the same place only the plain one stays;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .spans import Span, count_kind, find_spans, written

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters drawn like Latin ones.
_LOOKS_LIKE = dict(zip("аеорсухіјѕԁԛԝАВЕКМНОРСТУХІЈЅοανρτικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdqwABEKMHOPCTYXIJSoavptikABEZHIKMNOPTYX"))
_LOOKS_LIKE |= {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}  # full-width forms
_ODD = re.compile("[" + "".join(map(re.escape, _LOOKS_LIKE)) + r"]|(?![0-9])\d")

_DIGITS = dict(zip("zero oh one two three four five six seven eight nine".split(), "00123456789"))
_DIGIT = "|".join(_DIGITS)
_SPELLED = re.compile(rf"\b(?:plus[\s-]+(?=[0-9][0-9 ().-]*(?:{_DIGIT})\b)"
                      rf"|(?:plus[\s-]+)?(?:{_DIGIT})(?:[\s-]+(?:{_DIGIT}))*\b)", re.I)
# A number word between a number and another word, as in "555 0100 one day", belongs to the words.
_COUNTS = re.compile(rf"[ ().-]+(?:{_DIGIT})", re.I)
_WORD_NEXT = re.compile(r"\s+[^\W\d_]")
_SIGN = re.compile(
    r"(?<!\s)\s*[\[({<]\s*(at|dot)\s*[\])}>]\s*"
    r"|(?<=[A-Za-z0-9])\s+(at)\s+(?=[A-Za-z0-9-]+\s+dot\s+(?!(?:dot|at)\b)[A-Za-z])"
    r"|(?<=[A-Za-z0-9])\s+(dot)\s+(?=(?!(?:dot|at)\b)[A-Za-z0-9])", re.I)
_BRACKETED_AT = re.compile(r"[\[({<]\s*at\s*[\])}>]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_data(text: str) -> list[Span]:
    """Spans by kind, then start."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


class Traced:
    """A text under replacement that knows the source characters of each of its parts."""

    def __init__(self, text: str):
        self.text = text
        self.parts = [(0, 0, len(text), True)]  # start here, source start, source end, unchanged

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Source span of the characters from ``start`` to ``end``."""
        def part(place: int) -> tuple[int, int, int, bool]:
            return self.parts[bisect_right(self.parts, place, key=lambda p: p[0]) - 1]

        here, low, _, same = part(start)
        first = low + start - here if same else low
        here, low, high, same = part(end - 1)
        return first, low + end - here if same else high

    def replace(self, pattern: re.Pattern, value) -> None:
        """Put ``value(match)`` in place of every match."""
        pieces: list[str] = []
        parts = []
        size = done = 0
        for match in pattern.finditer(self.text):
            for low, high, new in ((done, match.start(), None), (*match.span(), value(match))):
                if high > low:
                    if new is None:
                        parts += self._between(low, high, size)
                    elif new:
                        parts.append((size, *self.source(low, high), False))
                    pieces.append(self.text[low:high] if new is None else new)
                    size += len(pieces[-1])
            done = match.end()
        if done:
            if done < len(self.text):
                parts += self._between(done, len(self.text), size)
                pieces.append(self.text[done:])
            self.text, self.parts = "".join(pieces), parts

    def _between(self, low: int, high: int, at: int) -> list[tuple[int, int, int, bool]]:
        """Parts of the unreplaced characters ``low`` to ``high``, moved to ``at``."""
        first = bisect_right(self.parts, low, key=lambda p: p[0]) - 1
        moved = []
        for i in range(first, len(self.parts)):
            here, start, end, same = self.parts[i]
            if here >= high:
                break
            until = self.parts[i + 1][0] if i + 1 < len(self.parts) else len(self.text)
            a, b = max(here, low), min(until, high)
            moved.append((at + a - low, start + a - here, start + b - here, True) if same
                         else (at + a - low, start, end, False))
        return moved


def _spelled(match: re.Match) -> str:
    words = re.split(r"[\s-]+", match[0].casefold())
    return "".join("+" if word == "plus" else _DIGITS[word] for word in words if word)


def _plain_letter(match: re.Match) -> str:
    return _LOOKS_LIKE.get(match[0]) or str(unicodedata.digit(match[0]))


def _adds_nothing(new: Span, known: Span, text: str) -> bool:
    """Whether ``new`` lies inside ``known`` or only takes along a number word of the sentence."""
    if new[0] != known[0] or new[1] < known[1]:
        return False
    return new[2] <= known[2] or (new[1] == known[1] and _WORD_NEXT.match(text, new[2]) is not None
                                  and _COUNTS.fullmatch(text, known[2], new[2]) is not None)


def _covered(span: Span, known: list[Span], text: str) -> bool:
    """Whether ``span`` adds nothing to its neighbour in ``known``, whose spans are in order."""
    at = bisect_right(known, span[1], key=lambda s: s[1]) - 1
    return at >= 0 and _adds_nothing(span, known[at], text)


def all_data(text: str, plain: list[Span] | None = None) -> list[Span]:
    """Plain and disguised findings, by kind, then start."""
    found = plain_data(text) if plain is None else plain
    known = {kind: [s for s in found if s[0] == kind] for kind in KINDS}
    new: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    traced = Traced(text)

    def search(before: str) -> None:
        if traced.text == before:
            return
        more: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        for kind, start, end in plain_data(traced.text):
            span = (kind, *traced.source(start, end))
            if not any(_covered(span, spans[kind], text) for spans in (known, new, more)):
                more[kind].append(span)
        for kind, spans in more.items():
            left = [s for s in new[kind] if not _covered(s, spans, text)]
            new[kind] = sorted([*left, *spans], key=lambda s: s[1])

    if not text.isascii():
        traced.replace(_ODD, _plain_letter)
    small = traced.text.casefold()
    if "dot" in small or _BRACKETED_AT.search(small):
        traced.replace(_SIGN, lambda m: "@" if (m[1] or m[2] or m[3]).lower() == "at" else ".")
    search(text)
    if any(word in small for word in _DIGITS):
        before = traced.text
        traced.replace(_SPELLED, _spelled)
        search(before)
    return [span for kind in KINDS for span in sorted([*known[kind], *new[kind]], key=lambda s: s[1])]


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``plain`` spans and ``spans``, which adds the disguised ones."""
    return find_spans(docs, {"plain": plain_data, "spans": all_data}, id_column, text_column)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number of plain findings by kind in every document, their digest, and all spans."""
    found = personal_data(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", *(count_kind("plain", kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(written("plain"), 256).alias("base_sha256"), written("spans").alias("spans"))
