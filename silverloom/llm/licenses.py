"""License notices by conditional compression.

Blocks of text around words that licenses use are compared with templates: short notices,
the usual file headers and whole license texts. A block is compressed alone and with each
template as a raw zstandard dictionary. Templates are ranked by how much smaller they make it, and
the leading ones are confirmed by their exact wording, whatever the line breaks. The
winner is taken out of the block and what is left is searched again, so a block can name several licenses. SPDX tags are read
as they stand. Null and empty texts hold no notice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How files and pages name each license.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MIT": ["MIT License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GPLv3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GPLv2"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
for _code, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NAMES[f"CC-{_code}-4.0"] = [f"CC {_code} 4.0", f"CC-{_code}-4.0", f"Creative Commons {_name} 4.0 International License"]
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details."""
#: Headers that licenses ask for at the top of a file.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
for _license, _name, _version in (
    ("GPL-3.0", "GNU General Public License", "3"), ("GPL-2.0", "GNU General Public License", "2"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
):
    HEADERS[_license] = _GNU_HEADER.format(_name, _version, _name)
#: Share of a template's words that a notice may lack. Names and versions must all be there.
MOST_MISSING = 0.3
#: Templates that save at least this share of what the leading one saves compete with it
#: by wording: texts that differ in one clause save nearly the same.
CLOSE = 0.9
#: Characters on both sides of a cue that belong to its block.
REACH = 800
#: Characters between two cues up to which they share a block; whole texts have long gaps.
GAP = 6000
_WORD = re.compile(r"[a-z0-9][a-z0-9.\-]*[a-z0-9]|[a-z0-9]")
_CUE = re.compile(r"licen[sc]|copyright|permission|redistribut|warrant|\bspdx\b|creative commons|\bcc[ -]by\b|\bcc0\b|\b[al]?gpl", re.IGNORECASE)
_NAMING = re.compile(r"v?[0-9].*|apache.*|mit|gnu|gpl.*|lgpl.*|agpl.*|lesser|affero|bsd|mozilla|cc.*|by(-.*)?|creative|zero|attribution.*")
_TAG = r"\(*[\w.+-]+\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:\s*({_TAG}(?:\s+(?:AND|OR|WITH)\s+{_TAG})*)", re.IGNORECASE)


class Template(NamedTuple):
    license: str
    text: str
    #: Whether all names and versions in it must be found.
    named: bool


def all_templates() -> list[Template]:
    found = [Template(name, f"{start} {n}", True) for name, names in NAMES.items() for n in names
             for start in ("Licensed under the", "Released under the", "This work is licensed under the", "under the terms of the", "under the", "Licensed under", "under")]
    found += [Template(name, text, True) for name, text in HEADERS.items()]
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return found + [Template(p.stem, p.read_text(encoding="utf-8"), False) for p in texts]


def _ends(template: list[int], block: np.ndarray) -> np.ndarray:
    """The best local alignment up to each place of the block: a word that both have
    counts 1, one that either lacks -1."""
    steps = np.arange(len(block) + 1)
    row, top = np.zeros(len(steps), np.int64), np.zeros(len(steps), np.int64)
    for word in template:
        best = np.maximum(row - 1, 0)
        best[1:] = np.maximum(best[1:], (row[:-1] + 1) * (block == word))
        row = np.maximum.accumulate(best + steps) - steps
        np.maximum(top, row, out=top)
    return top


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bits of one large number."""
    places: dict[int, int] = {}
    for k, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(b)) - 1
    free = every
    for word in a:
        used = free & places.get(word, 0)
        free = ((free + used) | (free - used)) & every
    return len(b) - free.bit_count()


class Matcher:
    def __init__(self, templates: list[Template]):
        import zstandard

        self.plain = zstandard.ZstdCompressor(level=3)
        self.ids: dict[str, int] = {}
        self.given = []
        for t in templates:
            text = " ".join(_WORD.findall(t.text.lower()))
            words = [self.ids.setdefault(w, len(self.ids)) for w in text.split()]
            names = {self.ids[w] for w in text.split() if t.named and _NAMING.fullmatch(w)}
            # A raw dictionary needs 8 bytes at least.
            content = zstandard.ZstdCompressionDict((text + " ").encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            self.given.append((t.license, words, Counter(words), names, zstandard.ZstdCompressor(level=3, dict_data=content)))

    def search(self, block: str) -> Iterator[tuple[str, int, int]]:
        """Licenses in a block: name, place of the first character, differing words."""
        found = list(_WORD.finditer(block.lower()))
        words = np.array([self.ids.get(m.group(), -1) for m in found], np.int64)
        parts = [(0, len(found))]
        while parts:
            first, last = parts.pop()
            hit = self._best(words[first:last], " ".join(m.group() for m in found[first:last]).encode())
            if hit:
                name, start, end, differences = hit
                yield name, found[first + start].start(), differences
                parts += [(first, first + start), (first + end, last)]

    def _best(self, words: np.ndarray, data: bytes) -> tuple[str, int, int, int] | None:
        held = Counter(words.tolist())
        alone, ranked = None, []
        for k, (_, template, counts, names, compressor) in enumerate(self.given):
            # Cheap bounds first: no alignment has more words in common than these.
            if not names <= held.keys() or sum(min(n, held[w]) for w, n in counts.items()) < (1 - MOST_MISSING) * len(template):
                continue
            alone = alone or len(self.plain.compress(data))
            saved = alone - len(compressor.compress(data))
            if saved > 0:
                ranked.append((-saved, k))
        leading, best, chosen = 0, (0, 0), None
        for loss, k in sorted(ranked):
            if -loss < CLOSE * leading:
                break
            name, template, _, names, _ = self.given[k]
            top = _ends(template, words)
            ends = np.flatnonzero(np.diff(top, prepend=0) > 0)
            ends = ends[top[ends] == top.max()]
            if not len(ends):
                continue
            end = int(ends[0])
            back = _ends(template[::-1], words[:end][::-1])
            start = end - int(np.argmax(back == back.max()))
            own = words[start:end].tolist()
            equal = _common(template, own)
            differences = len(template) + len(own) - 2 * equal
            if names <= {*own} and len(template) - equal <= MOST_MISSING * len(template) and (equal - differences, -loss) > best:
                leading = leading or -loss
                best, chosen = (equal - differences, -loss), (name, start, end, differences)
        return chosen


def _tags(text: str) -> Iterator[tuple[str, int, int]]:
    for tag in _SPDX.finditer(text):
        for name in re.split(r"\s+(?:AND|OR)\s+", tag.group(1), flags=re.IGNORECASE):
            yield re.sub(r"(-only|-or-later|\+)?\.?$", "", name.split()[0].strip("()")), tag.start(), 0


def _blocks(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the text around cues, with near ones in one block."""
    first = last = None
    for cue in _CUE.finditer(text):
        if last is not None and cue.start() - last <= GAP - REACH:
            last = cue.end() + REACH
            continue
        if last is not None:
            yield first, last
        first, last = max(0, cue.start() - REACH), cue.end() + REACH
    if last is not None:
        yield first, last


def licenses_in(text: str, matcher: Matcher) -> list[dict]:
    found = [*_tags(text)]
    plain = _SPDX.sub(lambda m: " " * len(m.group()), text) if found else text
    for first, last in _blocks(plain):
        found += [(name, first + at, n) for name, at, n in matcher.search(plain[first:last])]
    if not found:
        return []
    breaks = [m.start() for m in re.finditer("\n", text)]
    return [{"license": name, "line": bisect_left(breaks, at), "differences": n} for name, at, n in sorted(found, key=lambda x: x[1])]


_FOUND = "licenses array<struct<license:string,line:int,differences:int>>"


def find_licenses(docs: DataFrame, keep: list[str], templates: list[Template] | None = None) -> DataFrame:
    """The columns ``keep`` of every row, and the notices in its text: the license, the
    line where it starts (from 0) and the number of words that differ from the template."""
    n = len(keep)
    found_type = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("differences", pa.int32())]))
    templates = all_templates() if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in batches:
            rows = [licenses_in(value.as_py() or "", matcher) for value in batch.column(n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(rows, found_type)], names=[*keep, "licenses"])

    schema = docs.select(*keep).schema
    for field in docs.sparkSession.createDataFrame([], _FOUND).schema:
        schema = schema.add(field)
    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(scan, schema)
