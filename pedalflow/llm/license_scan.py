"""Licence notices in texts, ranked by conditional compression.

A passage that repeats a licence's wording shrinks more with that wording as a
compression dictionary than without. The licences that save most are then
confirmed word by word, so a version number or a clause that differs counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.words import pieces
from pedalflow.session import read_table

#: Wordings of common licences: names as notices give them, usual notices, and sentences of full texts.
#: Words between bars must stand unchanged and together, also in a long wording.
TEMPLATES = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "|GNU Affero General Public License| as published by the Free Software Foundation, either |version 3|"),
    ("AGPL-3.0", "The |GNU Affero General Public License| is a free, copyleft license for software and other kinds of works"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided |with the distribution. This software is provided by|"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-ND-4.0", "licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
    ("CC-BY-NC-SA-4.0", "licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    ("CC-BY-ND-4.0", "licensed under CC BY-ND 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "|GNU General Public License| as published by the Free Software Foundation; either |version 2|"),
    ("GPL-2.0", "the |GNU General Public License| is intended to guarantee your freedom to share and change free software"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "|GNU General Public License| as published by the Free Software Foundation, either |version 3|"),
    ("GPL-3.0", "The |GNU General Public License| is a free, copyleft license for software and other kinds of works"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "|GNU Lesser General Public License| as published by the Free Software Foundation; either |version 2.1|"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "|GNU Lesser General Public License| as published by the Free Software Foundation, either |version 3|"),
    ("LGPL-3.0", "This version of the |GNU Lesser General Public License| incorporates the terms and conditions of |version 3| of the GNU General Public License"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "subject to the terms of the |Mozilla Public License, v. 2.0|. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("MPL-2.0", "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license under intellectual property rights (other than patent or trademark) Licensable by such Contributor"),
)
#: Passages are sought around these words, of which every wording above has one.
MARKERS = r"(?i)licen[cs]e|permission|redistributions"
#: Least characters on both sides of a marker in which a short wording is sought, and a long one.
NEAR, FAR = 150, 1600
#: Bytes that a licence must save at least.
LEAST_SAVED = 5
#: Wordings of up to so many words must stand unchanged; longer ones may differ in a tenth.
EXACT_WORDS = 11

#: An expression of licence identifiers behind the usual tag of source files.
TAGGED = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
#: Identifiers and short names that stand for one licence anywhere in a text.
SHORT = re.compile(
    r"(?<![\w-])(?:(?P<name>[AL]?GPL|MPL|Apache)(?:[- ]?v|-)(?P<version>\d(?:\.\d)?)(?:-only|-or-later|\+)?|(?P<bsd>BSD-[23]-Clause)"
    r"|(?:CC[- ]BY|Creative Commons Attribution)(?P<terms>(?:-(?:NC|SA|ND|NonCommercial|ShareAlike|NoDerivatives|NoDerivs))*)[- ](?P<cc>\d\.\d))(?![\w-]|\.\d)"
)
#: Every text with one of either has one of these.
SHORT_MARKERS = "SPDX-License-Identifier|GPL|MPL|Apache|BSD-|CC[- ]BY|Creative Commons"
CC_TERMS = {"NonCommercial": "NC", "ShareAlike": "SA", "NoDerivatives": "ND", "NoDerivs": "ND"}

_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def identified(text: str) -> set[str]:
    """Licences that a text names by an identifier, such as ``GPLv3`` or ``CC BY-SA 3.0``.

    Whether later versions are allowed makes no difference to the name.
    """
    found = set()
    for tag in TAGGED.finditer(text):
        expression = re.sub(r"\s+WITH\s+\S+", "", tag[1])
        found.update(re.sub(r"-only$|-or-later$|\+$", "", name.strip("().")) for name in re.split(r"\s+(?:AND|OR)\s+", expression))
    for short in SHORT.finditer(text):
        if short["name"]:
            found.add(f"{short['name']}-{short['version']}" + ("" if "." in short["version"] else ".0"))
        elif short["bsd"]:
            found.add(short["bsd"])
        else:
            terms = [CC_TERMS.get(term, term) for term in short["terms"].split("-")[1:]]
            found.add("-".join(["CC-BY", *terms, short["cc"]]))
    return found


def markers(templates: tuple[tuple[str, str], ...]) -> str:
    """Pattern of the words around which wordings are sought.

    A wording without a usual marker adds its longest words, one more than may differ.
    """
    own = set()
    for _, wording in templates:
        if not re.search(MARKERS, wording):
            words = _words(wording)
            own.update(sorted(set(words), key=lambda x: (-len(x), x))[: 1 + len(words) // 10])
    return "|".join([MARKERS, *map(re.escape, sorted(own))])


class Templates:
    """Compressors with one licence's wording each."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        import zstandard

        self.plain = zstandard.ZstdCompressor(level=12)
        self.known: dict[bool, list] = {False: [], True: []}
        self.fixed: dict[str, list[tuple[int, int]]] = {}
        self.markers = re.compile(markers(templates))
        for name, wording in templates:
            lower = " ".join(_words(wording))
            parts = wording.split("|")
            ends = [len(_words(" ".join(parts[:k]))) for k in range(len(parts) + 1)]
            self.fixed[lower] = [(ends[k], ends[k + 1]) for k in range(1, len(parts), 2)]
            long = lower.count(" ") >= EXACT_WORDS
            usual = lower if long else f"this work is licensed under the {lower} released under the {lower}"
            held = zstandard.ZstdCompressionDict(usual.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known[long].append((name, lower, zstandard.ZstdCompressor(level=12, dict_data=held)))
        longest = {long: max((len(wording) for _, wording, _ in known), default=0) for long, known in self.known.items()}
        self.near, self.far = max(NEAR, 2 * longest[False]), max(FAR, 3 * longest[True])

    def rank(self, passage: str, long: bool) -> list[tuple[int, str, str]]:
        """Licences by the bytes that their long or short wordings save: saving, name and wording."""
        data = passage.encode()
        size = len(self.plain.compress(data))
        saved = [(size - len(with_wording.compress(data)), name, wording) for name, wording, with_wording in self.known[long]]
        return sorted((x for x in saved if x[0] >= LEAST_SAVED), key=lambda x: (-x[0], x[1]))

    def find(self, text: str) -> dict[str, int]:
        """Confirmed licences of a text and the number of words in which each differs."""
        found: dict[str, int] = dict.fromkeys(identified(text), 0)
        seen: set[tuple[str, bool]] = set()
        passed = -1
        for marker in self.markers.finditer(text):
            reaches = [(self.near, False)]
            if marker.start() > passed:  # the next long passage overlaps this one by half
                reaches.append((self.far, True))
                passed = marker.start() + self.far // 2
            for reach, long in reaches:
                words = _words(text[max(0, marker.start() - reach) : marker.start() + reach])
                passage = " ".join(words)
                if (passage, long) in seen:
                    continue
                seen.add((passage, long))
                for _, name, wording in self.rank(passage, long):
                    differs = differences(wording, words, self.fixed[wording])
                    if differs is not None:
                        found[name] = min(differs, found.get(name, differs))
        return found


def differences(wording: str, words: list[str], fixed: list[tuple[int, int]]) -> int | None:
    """Words of a wording that a passage lacks or changes; ``None`` if it is another text.

    ``fixed`` has the places in the wording, from and to, that must stand unchanged.
    """
    own = wording.split()
    if f" {wording} " in f" {' '.join(words)} ":
        return 0
    if len(own) <= EXACT_WORDS:
        return None
    places = [words]
    if fixed:  # similar notices may follow each other, so each is compared on its own
        start, end = fixed[0]
        starts = [at for at in range(len(words)) if words[at : at + end - start] == own[start:end]]
        places = [words[max(0, at - start - len(own) // 4) : at - start + len(own) + len(own) // 4] for at in starts]
    least = None
    for place in places:
        blocks = SequenceMatcher(None, own, place, autojunk=False).get_matching_blocks()
        lacks = len(own) - sum(block.size for block in blocks if block.size > 1)
        stands = all(any(block.a <= start and end <= block.a + block.size for block in blocks) for start, end in fixed)
        if stands and 10 * lacks <= len(own) and (least is None or lacks < least):
            least = lacks
    return least


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """The licences that each text names or quotes.

    ``templates`` has names of licences with one wording each, as ``TEMPLATES``;
    identifiers such as ``GPL-3.0-or-later`` are found besides.
    Returns for every row the id, ``licenses`` (sorted names) and ``n_changed``,
    the words in which their wordings differ. A null or empty text has none.
    Repeated rows are scanned alike; other columns are ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [known.find(text) if text else {} for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.array([sum(x.values()) for x in found], pa.int64())], ["id", "licenses", "n_changed"])

    text = F.col(text_column).cast("string")
    texts = documents.select(F.col(id_column).alias("id"), F.when(text.rlike(f"{markers(templates)}|{SHORT_MARKERS}"), text).alias("text"))
    return texts.mapInArrow(apply, T.StructType([texts.schema["id"], *T.StructType.fromDDL("licenses array<string>, n_changed long").fields])).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every stored document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
