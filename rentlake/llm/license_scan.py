"""Licence scan by conditional compression.

A text block that repeats a licence notice shrinks when that notice serves as the
compressor's dictionary. Around each word that hints at a licence, a part as long as the
template is compressed alone and with it; the templates are ranked by the reduction, and the
best one is confirmed by the exact words in which text and template differ.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence notices as their publishers word them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "CC0-1.0": "Released to the public domain under CC0 1.0 license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
}

#: Reserved rights, and sentences of the licences' own texts. Long ones are given by their first
#: line, since texts are often wrapped. The BSD licences share theirs.
PASSAGES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("BSD", "Redistribution and use in source and binary forms, with or without"),
    ("BSD", "Redistributions of source code must retain the above copyright notice"),
    ("BSD", "Redistributions in binary form must reproduce the above copyright notice"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
)

#: Words that any licence statement holds one of; blocks without them aren't compressed.
CUES = (
    r"licen[sc]|public domain|copyleft|creative commons|rights (?:are )?reserved|permission is hereby granted|"
    r"permission to use, copy|redistributions? (?:and use|of source|in binary)"
)

#: Words that may differ from the notice without naming another licence.
CONNECTING = frozenset(
    "a an the this work is are was under in of to by for and with its it all be code content text data file project "
    "software available distributed released licensed license licence subject terms version v".split()
)
MIN_REDUCTION = 0.25
RESULT = (
    "doc_id {id}, block int, license string, size_reduction double, missing array<string>, added array<string>, "
    "confirmed boolean, text string"
)


def license_blocks(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row for each block of each document that may state a licence.

    Blocks are sentences or lines. ``license`` is the template that saves most, measured on a
    part of the template's length, so the rest of a long block doesn't count. ``missing``
    and ``added`` are the words in which that part differs from it, and
    ``confirmed`` says that none of them tells licences apart. A block that no template
    shrinks by a quarter has a null ``license``: it talks of licences, or states an unknown one.

    Null and empty texts give no rows; repeated rows give theirs each time.
    """
    lines = F.split(F.regexp_replace("text", r"(?<=[.!?])\s+(?=\p{Lu})", "\n"), r"\n+")
    blocks = (
        docs.where(F.col("text").rlike(f"(?i){CUES}"))
        .select("doc_id", F.posexplode(lines).alias("block", "text"))
        .where(F.col("text").rlike(f"(?i){CUES}"))
    )
    return blocks.mapInPandas(_scanner((*notices.items(), *PASSAGES)), RESULT.format(id=docs.schema["doc_id"].dataType.simpleString()))


def words(text: str) -> list[str]:
    return re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", re.sub(r"(?<=\d)\.0\b", "", text.lower()))


def differences(block: str, notice: str) -> tuple[list[str], list[str]]:
    """Words that the block lacks, and words it has besides, where it states the notice."""
    theirs, ours = words(notice), words(block)
    steps = SequenceMatcher(None, theirs, ours, autojunk=False).get_opcodes()
    equal = [s for s in steps if s[0] == "equal"]
    if not equal:
        return theirs, ours
    first, last = equal[0][3], equal[-1][4]
    missing = [w for _, i, j, _, _ in (s for s in steps if s[0] != "equal") for w in theirs[i:j]]
    # The word after the statement counts if it could continue a version or a variant.
    added = [w for _, _, _, i, j in (s for s in steps if s[0] != "equal") for w in ours[max(i, first) : min(j, last + 1)]]
    return missing, added


def parts(text: str, notice: str) -> set[tuple[int, int]]:
    """Where the text may state the notice: whole words over the notice's length, laid so that
    a cue of the text meets the same cue of the notice."""
    cues = re.compile(CUES, re.I)
    last = max(0, len(text) - len(notice))
    theirs = list(cues.finditer(notice)) or [None]
    found = set()
    for ours in cues.finditer(text):
        same = [t for t in theirs if t and t[0][:5].lower() == ours[0][:5].lower()]
        for at in [ours.start() - t.start() for t in same] or [ours.start(), ours.end() - len(notice)]:
            start = min(max(0, at), last)
            end = start + len(notice)
            found.add((text.rfind(" ", 0, start + 1) + 1, end + len(re.match(r"\S*", text[end:])[0])))
    return found


def _scanner(templates: tuple[tuple[str, str], ...]):
    def scan(batches: Iterator) -> Iterator:
        import pandas as pd
        import zstandard as zstd

        plain = zstd.ZstdCompressor(level=3)
        primed = []
        for name, notice in templates:
            known = zstd.ZstdCompressionDict(notice.lower().encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            primed.append((name, notice, zstd.ZstdCompressor(level=3, dict_data=known)))

        @functools.lru_cache(maxsize=10_000)
        def best(text: str):
            alone: dict[tuple[int, int], int] = {}
            saved = []
            for name, notice, compressor in primed:
                for part in parts(text, notice):
                    data = text[slice(*part)].lower().encode("utf-8", "replace")
                    if part not in alone:
                        alone[part] = len(plain.compress(data))
                    saved.append((1 - len(compressor.compress(data)) / alone[part], name, notice, part))
            most = max((s[0] for s in saved), default=0.0)
            # Variants of one licence save alike; among near ties the exact wording decides.
            near = [s for s in saved if s[0] >= MIN_REDUCTION and s[0] >= most - 0.2]
            if not near:
                return None, most, None, None, False
            ranked = []
            for s, name, notice, (start, end) in near:
                # The next words may name another version or variant.
                missing, added = differences(text[start:end] + re.match(r"(?:\s+\S+){0,2}", text[end:])[0], notice)
                telling = [w for w in missing + added if w not in CONNECTING]
                ranked.append((len(telling), len(missing) + len(added), -s, name, missing, added))
            telling, _, s, name, missing, added = min(ranked)
            return name, -s, missing, added, telling == 0

        for batch in batches:
            found = pd.DataFrame(
                [best(t) for t in batch["text"]],
                columns=["license", "size_reduction", "missing", "added", "confirmed"],
                index=batch.index,
            )
            yield pd.concat([batch[["doc_id", "block"]], found, batch[["text"]]], axis=1)

    return scan
