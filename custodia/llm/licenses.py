"""Licence notices in texts, by their likeness to known templates.

A passage is compared with a template by the Dice coefficient of their word
bigrams after normalising case, punctuation and white space. A passage may begin
and end at any word, so notices are found inside longer lines and across
paragraphs. The best one begins and ends with bigrams of the template, and sizes
bound the coefficient, so most places of a text meet no template at all.

Names of licences differ by a word or a digit. So a sentence that names one must
also agree with the template in all words that tell licences apart (TELLING),
those just before and after the passage included.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.license_texts import TEXTS
from custodia.session import ensure_python_stage

#: The GNU licences: their SPDX names, names in full and versions.
GNU = [(f"{short}-{version}", notice.format(name=f"GNU {name} Public License", version=version.removesuffix(".0")))
       for short, name, versions in (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",)))
       for version in versions for notice in (
           "This work is licensed under the {name}, version {version}.",
           """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
           Software Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in
           the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
           PARTICULAR PURPOSE. See the {name} for more details.""",
           """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
           Software Foundation, either version {version} of the License, or (at your option) any later version.""")]
#: The Creative Commons licences, by their conditions and versions.
COMMONS = [(f"CC-{short}-{version}", notice.format(short=short, name=name, version=version, scope=scope))
           for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                               ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
           for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
           for notice in ("Licensed under CC {short} {version}.", "This work is licensed under a Creative Commons {name} {version} {scope} License.")]
#: Notices by SPDX identifier (or a plain name where there is none), as published or commonly written.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under
        the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("all-rights-reserved", "All rights reserved."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
        CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
        TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
        USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
        the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS
        ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
        AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    *GNU, *COMMONS, *TEXTS.items(),
]
#: A passage is not sought further if overlapping ones can be better by no more than this share.
CLOSE = 0.005
#: Templates of up to so many words only name a licence; longer ones hold its terms.
NAMING = 20
#: Words that tell licences of like names apart, and what they stand for.
TELLING = {str(n): str(n) for n in range(10)} | {f"v{n}": str(n) for n in range(1, 5)} | {
    "nc": "nc", "noncommercial": "nc", "commercial": "nc", "sa": "sa", "sharealike": "sa", "alike": "sa", "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
    "derivative": "nd", "derivatives": "nd", "lesser": "lesser", "library": "lesser", "affero": "affero"}
#: Words that may stand between a licence's name and its version or conditions.
LINKING = frozenset("by clause license licence no non public share v version".split())
SENTENCE_END = re.compile(r"(?<!\bv)[.!?;](?=\s)|\n\s*\n", re.I)

#: ASCII punctuation separates words.
SPACED = str.maketrans({c: " " for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"})


def _telling(words: list[str]) -> tuple[str, ...]:
    """What ``words`` say that tells licences apart; 2.0 is the same as 2."""
    return tuple(TELLING[w] for before, w in zip(["", *words], words) if w in TELLING and not (w == "0" and before.lstrip("v").isdigit()))


class Scanner:
    """Finds the passages of a text whose Dice coefficient with a template reaches the least."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.templates = []
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for name, text in templates:
            words = text.lower().translate(SPACED).split()
            if len(words) > 1:
                pairs = Counter(zip(words, words[1:]))
                for pair in pairs:
                    self.holders[pair].append(len(self.templates))
                self.templates.append((name, pairs, len(words) - 1, _telling(words) if len(words) <= NAMING else None))

    def _from(self, first: int, hits: list[tuple[int, tuple[str, str]]], pairs: Counter, size: int) -> tuple[float, int, int]:
        """The best passage that begins at a hit: coefficient, first and last bigram."""
        start, left = hits[first][0], {}
        same, best = 0, (0.0, start, start)
        for at, pair in hits[first:bisect_left(hits, (start + 2 * self._longest(size) + 1,))]:
            left[pair] = rest = left.get(pair, pairs[pair]) - 1
            if rest >= 0:
                same += 1
                dice = 2 * same / (at - start + 1 + size)
                if dice > best[0]:
                    best = dice, start, at
        return best

    def _longest(self, size: int) -> int:
        """The most bigrams of a passage like a template of ``size`` bigrams."""
        return int(size * (2 - self.least) / self.least)

    def passages(self, hits: list[tuple[int, tuple[str, str]]], pairs: Counter, size: int) -> Iterator[tuple[float, int, int]]:
        """The best of each run of overlapping passages like one template, from places and bigrams (hits) that are also in the template.

        A passage that begins d places later holds no more of the template's
        bigrams and is at most d shorter, which bounds its coefficient. So the
        places that cannot reach the goal are passed over, and none is missed. A
        passage found is the best but for CLOSE, less than a word of short templates.
        """
        shortest = size * self.least / (2 - self.least) + size
        best, k = None, 0
        while k < len(hits):
            at = hits[k][0]
            if best and at > best[2]:
                yield best
                best = None
            found = self._from(k, hits, pairs, size)
            if found[0] >= self.least and (not best or found[0] > best[0]):
                best = found
            goal = best[0] * (1 + CLOSE) if best else self.least
            free = self._longest(size) if goal > 1 else min(self._longest(size), shortest * (goal / found[0] - 1) - 1e-6)
            after = at + free if not best else min(at + free, best[2] + 1)
            k = max(k + 1, bisect_left(hits, (after,)))
        if best:
            yield best

    def scan(self, text: str | None) -> list[dict]:
        """Each licence of a text once, with its highest coefficient; a place belongs to the template that fits it best."""
        words = (text or "").lower().translate(SPACED).split()
        holders = self.holders
        hits = [(at, pair) for at, pair in enumerate(zip(words, words[1:])) if pair in holders]
        by_template = defaultdict(list)
        for hit in hits:
            for k in holders[hit[1]]:
                by_template[k].append(hit)
        found, ends = [], None

        def telling(start: int, end: int) -> tuple[str, ...]:
            """What a passage says that tells licences apart, with the words that go on with it in its sentence."""
            nonlocal ends
            if ends is None:
                ends = set(accumulate(len(part.translate(SPACED).split()) for part in SENTENCE_END.split(text)))
            first, last = start, end + 2
            while first > 0 and first not in ends and (words[first - 1] in TELLING or words[first - 1] in LINKING):
                first -= 1
            while last < len(words) and last not in ends and (words[last] in TELLING or words[last] in LINKING):
                last += 1
            return _telling(words[first:last])

        for k, own in by_template.items():
            name, pairs, size, tells = self.templates[k]
            if len(own) >= size * self.least / (2 - self.least):
                found += [(-dice * dice * (end - start + 1 + size), name, dice, start, end) for dice, start, end in self.passages(own, pairs, size)
                          if tells is None or telling(start, end) == tells]
        licenses: dict[str, float] = {}
        taken = bytearray(len(words))
        for _, name, dice, start, end in sorted(found):
            if not any(taken[start:end + 1]):
                taken[start:end + 1] = b"\1" * (end + 1 - start)
                licenses[name] = max(dice, licenses.get(name, 0.0))
        return [{"license": name, "dice": dice} for name, dice in sorted(licenses.items())]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Adds licenses to ``docs`` (text): an array of (license, dice), sorted by name.

    Whole texts are scanned; null and empty texts have none.
    """
    spark = docs.sparkSession
    ensure_python_stage(spark)
    shared = spark.sparkContext.broadcast((templates, least))

    @F.pandas_udf("array<struct<license: string, dice: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        scanner = Scanner(*shared.value)
        return pd.Series([scanner.scan(x) for x in texts], dtype=object)

    return docs.withColumn("licenses", scan(F.col("text").cast("string")))
