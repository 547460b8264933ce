"""Licence notices in documents.

Texts and templates are read as shingles of five words, without case or marks.

1. The text is cut into overlapping windows, twice as long as a template and half
   a template apart, so that a notice lies whole in one of them.
2. Under each of ``BANDS`` hash permutations a window and a template have a smallest
   shingle, which makes a band.  A template is looked at where a window agrees with
   it in a band.  A window that holds ``CONTAINED`` of a template agrees in a band
   with probability 0.8 / 2.2 or more, so 32 bands miss one notice in two million.
   As the two can only agree where a template's smallest shingle stands, minima
   are worked out around such places alone.
3. The template counts if ``CONTAINED`` of its shingles stand within one and a half
   times its length, and among them one that holds each of its version numbers whole
   and one that tells it from each similar notice of another licence.

Names too short for a shingle are read as they stand: SPDX lines, ``BSD 3-Clause`` and
``under the GPL v3``.

* null and empty texts have no notices;
* every row is searched by itself; a notice found twice is listed once;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import table_path
from .shingles import blocks, mix, word_hashes

WIDTH = 5
CONTAINED = 0.8
BANDS = 32


def _gnu(name: str, version: str, title_date: str, short: bool = True) -> list[str]:
    """The usual headers of a GNU licence and the title of its full text."""
    terms, by = "redistribute it and/or modify it under the terms of", "as published by the Free Software Foundation"
    return [
        f"{terms} the GNU {name} {by}, either version {version} of the License, or (at your option) any later version",
        f"{terms} the GNU {name} {by}, version {version} of the License",
        f"{terms} the GNU {name} version {version} {by}",
        f"{terms} version {version} of the GNU {name} {by}",
        *([f"licensed under the GNU {name}, version {version}"] if short else []),
        *([f"GNU {name} Version {version}, {title_date}"] if title_date else [])]


def _creative_commons() -> dict[str, list[str]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{kind}-{version}": [
        f"Licensed under CC {kind} {version}",
        f"Creative Commons {name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version} {scope}"]
        for kind, name in kinds.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))}


# Public notices that name or open a licence, by SPDX identifier.  "BSD" stands for the words all BSD licences share.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Distributed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-1.0": _gnu("General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    # Many headers call version 2 "Lesser", though its title says "Library".
    "LGPL-2.0": [*_gnu("Library General Public License", "2", "June 1991"),
                 *_gnu("Lesser General Public License", "2", "", short=False)],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    **{f"GFDL-{version}": ["modify this document under the terms of the GNU Free Documentation License, "
                           f"Version {version}", f"GNU Free Documentation License Version {version}, {date}"]
       for version, date in (("1.1", "March 2000"), ("1.2", "November 2002"), ("1.3", "3 November 2008"))},
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1 1. Definitions"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0 1. Definitions"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0",
                "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v2.0",
                "made available under the terms of the Eclipse Public License v. 2.0",
                "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0",
                "Boost Software License - Version 1.0 - August 17th, 2003"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal",
                "dedicated all copyright and related and neighboring rights to this software to the public domain"],
    **_creative_commons(),
}

_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SHORT = re.compile(rb"SPDX-License-Identifier:[ \t]*([^\r\n]*)|\b(BSD)[ -][0-4]-Clause\b"
                    rb"|\bunder the (?:GNU )?([AL]?GPL)(?:,? version |[ -]?v?)([1-3](?:\.[01])?)(?!\.?[0-9])", re.I)
_SPDX = re.compile(rb"(?<![A-Za-z0-9.-])(?!(?:AND|OR|WITH)\b)[A-Za-z][A-Za-z0-9.]*(?:-[A-Za-z0-9.]+)*", re.I)
_TURNS = np.random.default_rng(11).integers(0, 2**63, BANDS, dtype=np.uint64)


def _shingles(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the five words from every word on, and the text of each; those that leave their text are 0."""
    words, counts = word_hashes(raws, gaps=_GAPS)
    text = np.repeat(np.arange(len(raws)), counts)
    last = len(words) - WIDTH + 1
    if last < 1:
        return np.zeros(0, dtype=np.uint64), text[:0]
    hashes = np.zeros(last, dtype=np.uint64)
    for k in range(WIDTH):
        hashes = mix(hashes + words[k:k + last])
    hashes[text[:last] != text[WIDTH - 1:]] = 0
    return hashes, text[:last]


def _version_marks(text: str, hashes: list[int]) -> list[set[int]]:
    """For each number of a notice, such as 2.1, the shingles that hold it whole."""
    numeric = "".join("1" if re.search(rb"[0-9]", word) else " " for word in _WORD.findall(text.encode()))
    marks = (set(hashes[max(0, m.end() - WIDTH):m.start() + 1]) for m in re.finditer("1+", numeric))
    return [mark for mark in marks if mark]


def short_names(raw: bytes) -> set[str]:
    """Licences of SPDX lines, without the suffixes for later versions, and BSD and GNU licences by short name."""
    found = set()
    for match in _SHORT.finditer(raw):
        if match[2]:
            found.add("BSD")
            continue
        if match[3]:
            found.add(f"{match[3].decode().upper()}-{float(match[4])}")
            continue
        exceptions = re.sub(rb"\bWITH\s+[^\s)]+", b"", match[1], flags=re.I)
        names = (re.sub("-(only|or-later)$", "", name.decode()) for name in _SPDX.findall(exceptions))
        found |= {"BSD" if name.startswith("BSD-") else name for name in names}
    return found


class NoticeIndex:
    """Templates by their bands."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names, self.sets, self.marks = [], [], []
        for name, texts in notices.items():
            for text in texts:
                hashes = _shingles([text.encode()])[0].tolist()
                if not hashes:
                    raise ValueError(f"a notice needs {WIDTH} words: {text}")
                self.names.append(name)
                self.sets.append(set(hashes))
                self.marks.append(_version_marks(text, hashes))
        self.bands = defaultdict(list)  # smallest shingle: template and permutation
        for i, own in enumerate(self.sets):
            shingles = np.array(sorted(own), dtype=np.uint64)
            for k in range(BANDS):
                self.bands[int(shingles[np.argmin(mix(shingles ^ _TURNS[k]))])].append((i, k))
            self.marks[i] += [own - other for name, other in zip(self.names, self.sets)
                              if name != self.names[i] and 2 * len(own & other) >= len(own) and own - other]
        self.known = np.array(sorted(self.bands), dtype=np.uint64)
        self.endings = np.zeros(1 << 16, dtype=bool)  # a quick test before the exact one
        self.endings[self.known & np.uint64(0xFFFF)] = True

    def _holds(self, i: int, hits: list[tuple[int, int]]) -> bool:
        """Whether places and shingles of one text, in order, hold template ``i``."""
        size = len(self.sets[i])
        held: Counter[int] = Counter()
        first = 0
        for place, shingle in hits:
            held[shingle] += 1
            while hits[first][0] <= place - size - size // 2:
                old = hits[first][1]
                held[old] -= 1
                if not held[old]:
                    del held[old]
                first += 1
            if len(held) >= CONTAINED * size and not any(mark.isdisjoint(held) for mark in self.marks[i]):
                return True
        return False

    def _windows(self, i: int, place: int, first: int, end: int) -> Iterator[tuple[int, int]]:
        """The windows for template ``i`` that hold ``place``, within one text."""
        size = len(self.sets[i])
        step = -(-size // 2)
        for number in range(max((place - first - 2 * size) // step + 1, 0), (place - first) // step + 1):
            low = first + number * step
            yield low, min(low + 2 * size, end)

    def search(self, raws: list[bytes]) -> list[list[str]]:
        """Names of the licences found in each text, in order of name."""
        found = [short_names(raw) for raw in raws]
        hashes, text = _shingles(raws)
        ends = np.searchsorted(text, np.arange(len(raws)), side="right").tolist()
        at = np.flatnonzero(self.endings[hashes & np.uint64(0xFFFF)])
        at = at[np.isin(hashes[at], self.known)]
        seen = set()
        for place, owner, shingle in zip(at.tolist(), text[at].tolist(), hashes[at].tolist()):
            for i, k in self.bands[shingle]:
                if self.names[i] in found[owner]:
                    continue
                for low, high in self._windows(i, place, ends[owner - 1] if owner else 0, ends[owner]):
                    if (i, low) in seen:
                        continue
                    window = hashes[low:high]
                    if window[np.argmin(mix(window ^ _TURNS[k]))] == shingle:
                        seen.add((i, low))
                        held = [(low + j, h) for j, h in enumerate(window.tolist()) if h in self.sets[i]]
                        if self._holds(i, held):
                            found[owner].add(self.names[i])
                            break
        return [sorted(names) for names in found]


def licence_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``id_column`` and ``licences``, the licences whose notices stand in each text."""
    index = NoticeIndex(NOTICES if notices is None else notices)
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("licences", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [names for _, raws in blocks(batch.column(1).to_pylist()) for names in index.search(raws)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.string()))], names=[id_column, "licences"])
    return rows.mapInArrow(run, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences that it states."""
    return licence_notices(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", F.size("licences").alias("n_licences"), F.array_join("licences", ",").alias("licences"))
