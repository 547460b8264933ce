"""Secrets in source code, settings and prose.

Three plain shapes are found first: values after words such as ``password``,
cloud access keys and long hexadecimal strings.  Then the text is read as
assignments.  What stands after a name is read token by token: quoted strings of
every kind, joined or side by side, make one literal; names and attribute paths
are references; calls are neither.  A name that takes its value from another name,
before or after that one is set, passes its own on to the literal, so the literal is
judged by every name it ends up under.

* null text counts as empty; every row is searched by itself;
* a literal inside a plain finding is not reported again;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .spans import Span, count_kind, find_spans, written

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")

# A type between a name and its value: "pwd: str | None = ...", "pwd: &'static str = ..." or "pwd string = ...".
_TYPE = r"""(?:&(?:'[a-z]++[ \t]++)?)?+\*?[A-Za-z_][A-Za-z_.]*+(?:[\[<][\w\[\]<>., \t|?]*+)?+[?!]?+"""
_ANNOTATION = (rf"""(?:[ \t]*+:[ \t]*+{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+[ \t]*+(?=(?<=[ \t\]>])=(?![=>])|=["'])"""
               r"""|[ \t]++\*?string(?=[ \t]*+=))?""")
# A name, then = : := or =>; what follows is read by _VALUE, from there on.
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'`]?{_ANNOTATION}[ \t]*+(?::=|=>|[:=](?![=:]))[ \t]*+""", re.ASCII)
_VALUE = re.compile(
    r"""(?:[rbfu]{0,2}(?:\"{3}(?P<long>(?:[^"]|"(?!""))*+)\"{3}|'{3}(?P<long_single>(?:[^']|'(?!''))*+)'{3}"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')|`(?P<back>[^`]*+)`)"""
    r"""|(?P<bare>[\w+/.=-]++)(?![\w(\[])""", re.ASCII | re.I)
_JOIN = re.compile(r"[ \t]*+(?:[+.\\][ \t]*+\n?|\n(?=[ \t]*+[+.]?[ \t]*+[\"'`]))?[ \t]*+[+.]?[ \t]*+(?=[rbfuRBFU]{0,2}[\"'`])")
_OPENED = re.compile(r"(?:\([ \t]*+\n?[ \t]*+)?+")
_REFERENCE = re.compile(r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*", re.ASCII)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# How strongly a word of a name tells that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "pass": 3, "passphrase": 3, "secret": 3, "token": 3, "credential": 3,
             "credentials": 3, "apikey": 3, "private": 1, "api": 1, "access": 1, "auth": 1, "client": 1, "key": 2,
             "encryption": 1, "decryption": 1, "signing": 1}
LEAST = 3
SHORTEST = 8


def plain_secrets(text: str) -> list[Span]:
    """Spans by start, then kind."""
    found: list[Span] = []
    small = text.lower()
    if any(word in small for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in _PARTS.findall(name))


def _looks_random(value: str) -> bool:
    """Long enough, in one piece, and with letters as well as digits or signs."""
    return (len(value) >= SHORTEST and not re.search(r"\s", value) and re.search("[A-Za-z]", value) is not None
            and re.search("[^A-Za-z]", value) is not None)


def _value(text: str, at: int) -> tuple[int, int, str] | str | None:
    """What is assigned at ``at``: place and content of a literal, the name of a reference, or nothing."""
    opened = _OPENED.match(text, at).end()
    match = _VALUE.match(text, opened)
    if not match:
        return None
    if match["bare"] is not None:
        bare = match["bare"]
        # An unquoted word is a name; only settings hold bare values, which have digits.
        if _REFERENCE.fullmatch(bare) and ("." in bare or not re.search("[0-9]", bare) or _name_score(bare)):
            return bare
        return *match.span("bare"), bare
    start, end = match.span(match.lastgroup)
    parts = [match[match.lastgroup]]
    while (join := _JOIN.match(text, match.end())) and (match := _VALUE.match(text, join.end())):
        parts.append(match[match.lastgroup])
        end = match.end(match.lastgroup)
    return start, end, "".join(parts)


def assigned_secrets(text: str) -> list[Span]:
    """Literals whose names, directly or through other names, tell that they are secret."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, list[tuple[int, int, str]]] = defaultdict(list)
    sources: dict[str, set[str]] = defaultdict(set)
    for match in _ASSIGNMENT.finditer(text):
        value = _value(text, match.end())
        if isinstance(value, str):
            sources[match[1]].add(value)
        elif value:
            literals[match[1]].append(value)
            if _REFERENCE.fullmatch(value[2]):  # a bare word with digits may be a name, too
                sources[match[1]].add(value[2])
    secret = [name for name in {*literals, *sources} if _name_score(name) >= LEAST]
    reached = set(secret)
    while secret:
        for name in sources.get(secret.pop(), ()):
            if name not in reached:
                reached.add(name)
                secret.append(name)
    return sorted({("literal", start, end) for name in reached for start, end, value in literals.get(name, ())
                   if _looks_random(value) and value not in literals and value not in sources}, key=lambda s: s[1])


def all_secrets(text: str) -> list[Span]:
    """Plain findings and judged literals by start, then kind."""
    found = plain_secrets(text)
    starts = [s[1] for s in found]
    reach = list(accumulate((s[2] for s in found), max))  # how far the findings up to each one go
    new = [s for s in assigned_secrets(text) if not (at := bisect_right(starts, s[1])) or reach[at - 1] < s[2]]
    return sorted([*found, *new], key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``plain`` spans and ``spans``, which adds literals judged by their names."""
    return find_spans(docs, {"plain": plain_secrets, "spans": all_secrets}, id_column, text_column)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of plain findings by kind in every document, their digest, and all spans."""
    found = secret_spans(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", *(count_kind("plain", kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(written("plain"), 256).alias("base_sha256"), written("spans").alias("spans"))
