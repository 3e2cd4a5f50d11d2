"""License scans: which license each file is under, by its own notice or its directory's.

Every line of a file, every run of neighbouring lines that may be a header, and the file as a whole
is a sparse TF-IDF vector that is compared with license templates by cosine. A file without a notice of its own inherits the license that a
licence file states in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardline.operators.lineage import save

#: Customary notices of common licenses.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{title} as published by the Free Software Foundation, either version {version} of the License, or "
             "(at your option) any later version.")
      for name, title, version in [("AGPL-3.0", "Affero General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
                                   ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
                                   ("LGPL-3.0", "Lesser General Public License", "3")]),
    *((name, f"GNU {title} Version {version}")
      for name, title, version in [("AGPL-3.0", "AFFERO GENERAL PUBLIC LICENSE", "3"), ("GPL-2.0", "GENERAL PUBLIC LICENSE", "2"),
                                   ("GPL-3.0", "GENERAL PUBLIC LICENSE", "3"), ("LGPL-2.1", "LESSER GENERAL PUBLIC LICENSE", "2.1"),
                                   ("LGPL-3.0", "LESSER GENERAL PUBLIC LICENSE", "3")]),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
]
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_3 = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
          "derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
            "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
            "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
            "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
            "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
            "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
            "POSSIBILITY OF SUCH DAMAGE.")
#: Full texts, which count before notices: these may be a part of several licenses.
TEMPLATES += [
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_3 + _BSD_END),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
            "shall be included in all copies or substantial portions of the Software."),
    *((path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
]
_FULL = 80  # words from which on a template is a full text
_BLOCK = 12  # most neighbouring paragraphs of a header
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _files_with(vocabulary: set[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(vocabulary.intersection(_words(text.as_py() or "")))
                counts[""] += 1  # stands for the files themselves
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "files"])
    return run


class Matcher:
    """Compares word lists with templates; a word that no template has weighs as one found in a single file."""

    def __init__(self, templates: list[tuple[str, str]], files: dict[str, int], least: float):
        self.least, total = least, files.get("", 0)
        self.rare = math.log((total + 1) / 2) + 1
        weigh = lambda word: math.log((total + 1) / (files.get(word, 0) + 1)) + 1
        self.weights = {w: min(self.rare, weigh(w)) for _, text in templates for w in _words(text)}
        self.names = [(len(_words(text)) >= _FULL, name) for name, text in templates]
        self.least_words = [len(_words(text)) // 2 if full else 0 for (full, _), (_, text) in zip(self.names, templates)]
        self.templates: dict[str, list[tuple[int, float]]] = {}  # by word: template and weight in it
        for i, (_, text) in enumerate(templates):
            vector = {w: n * self.weights[w] for w, n in Counter(_words(text)).items()}
            length = math.sqrt(sum(x * x for x in vector.values()))
            for word, x in vector.items():
                self.templates.setdefault(word, []).append((i, x / length))

    def best(self, words: list[str]) -> tuple[bool, float, str] | None:
        """Whether the template most like ``words`` is a full text, its cosine and its license."""
        counts = Counter(words)
        known = {w: n * self.weights[w] for w, n in counts.items() if w in self.weights}
        inside = sum(x * x for x in known.values())
        length = inside + self.rare**2 * sum(n * n for w, n in counts.items() if w not in known)
        # Other words alone may already turn the vector too far away from every template.
        if not known or inside < self.least**2 * length * (1 - 1e-9):
            return None
        scores = [0.0] * len(self.names)
        for word, x in known.items():
            for i, y in self.templates[word]:
                scores[i] += x * y
        # A few common words may point the same way as a full text, which consists of them largely.
        found = [(full, score / math.sqrt(length), name)
                 for score, (full, name), fewest in zip(scores, self.names, self.least_words) if len(words) >= fewest]
        best = max((f for f in found if f[1] >= self.least), default=None)
        return self.with_affero(best, counts) if best else None

    @staticmethod
    def with_affero(best: tuple[bool, float, str], counts: Counter[str]) -> tuple[bool, float, str]:
        """The Affero text is that of GPL-3.0 but for its name and a section, so the name decides between the two."""
        full, score, name = best
        return (full, score, "AGPL-3.0") if name == "GPL-3.0" and full and counts["affero"] > 3 else best

    def notice(self, text: str) -> tuple[bool, float, str] | None:
        """The best match among lines, runs of neighbouring lines, and the whole text."""
        lines = map(_words, text.split("\n"))
        blocks: list[list[list[str]]] = [[]]  # lines with words, by paragraph
        for line in lines:
            if line:
                blocks[-1].append(line)
            elif blocks[-1]:
                blocks.append([])
        joined = [[w for line in block for w in line] for block in blocks]
        found = [self.best([w for block in joined for w in block])]
        for i, block in enumerate(blocks):
            runs = [sum(block[a:a + n], []) for n in range(1, min(len(block), 4) + 1) for a in range(len(block) - n + 1)]
            own = [f for f in map(self.best, [*runs, joined[i]]) if f]
            found += own
            if own and not found[0]:  # the rest of a longer notice may stand around it
                found += [self.best(sum(joined[a:b], [])) for a in range(max(0, i - 1), i + 1) for b in range(i + 1, i + _BLOCK)]
        return max((f for f in found if f), default=None)


def _notices(matcher: Matcher):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [matcher.notice(text.as_py() or "") or (False, None, None) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([b[2] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())],
                ["path", "own", "score"])
    return run


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """One row per file: ``path``, ``license``, ``score`` of its own notice, and ``inherited_from``.

    ``files`` needs ``path``, with slashes, and ``text``. A file's own notice is its line, run of
    neighbouring lines or whole text most like a template, full license texts before shorter notices, with a cosine of at least ``least``; ties go to the license last in
    the alphabet. Other files take the license of the nearest directory at or above theirs with a
    file named like LICENSE or COPYING that has one; ``inherited_from`` is that directory ('' for the
    top). Without either, or for a null path, ``license`` is the file's own or null. Null and empty
    texts have no notice; repeated paths are rows of their own.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    vocabulary = {w for _, text in templates for w in _words(text)}
    counts = files.select("text").mapInArrow(_files_with(vocabulary), "word string, files long")
    known = {r["word"]: r["files"] for r in counts.groupBy("word").agg(F.sum("files").alias("files")).collect()}  # template words only
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    found = save(files.mapInArrow(_notices(Matcher(templates, known, least)), "path string, own string, score double")
                 .withColumn("folder", folder))
    stated = (found.where(F.col("path").rlike(_LICENSE_FILE) & F.col("own").isNotNull())
              .groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("score", "own")).getField("own").alias("stated")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = found.where("own is null and folder is not null").select("folder").distinct()
    nearest = (folders.select("folder", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("above"))
               .join(stated, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated")).alias("nearest")))
    nearest = save(nearest)  # saved, so that Spark may split the side of a folder with very many files
    return (found.join(nearest, "folder", "left")
            .select("path", F.coalesce("own", "nearest.stated").alias("license"), "score",
                    F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from")))
