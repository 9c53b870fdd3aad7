"""Licence scan: ordered signature rules over a text's words.

Rules are regular expressions over the words of a text in lower case, parted
by single blanks.  A rule is tried only where its keyword occurs.  Where
detections overlap, one that lies inside another of the same or a higher
priority is suppressed.  A notice that reserves all rights counts only where no
licence gives some.  Three short phrases are counted apart from the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinora.llm.rows import PLAIN_WORDS, map_batches, read_table, text_key, utf8

#: Phrases that are counted wherever their words stand together, and their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
PHRASE_SCORE = 0.5

#: Label, keyword, and the licence's names; names are patterns over words.
LICENCES = (
    ("mit", "mit", "(?:the )?mit(?: x11)?"),
    ("apache", "apache", "(?:the )?apache(?: software)?(?: 2(?: 0)?)?"),
    ("gpl", "gpl", "(?:the )?(?:gnu )?gpl(?: ?v?[23](?: 0)?)?"),
    ("gpl", "general public", "(?:the )?(?:gnu )?general public"),
    ("lgpl", "lgpl", "(?:the )?(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("lgpl", "lesser general public", "(?:the )?(?:gnu )?lesser general public"),
    ("agpl", "agpl", "(?:the )?(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("agpl", "affero", "(?:the )?(?:gnu )?affero general public"),
    ("gfdl", "free documentation", "(?:the )?(?:gnu )?free documentation"),
    ("bsd", "bsd", "(?:the )?(?:(?:new|modified|simplified|revised|[0234] clause) )?bsd(?: [0234] clause)?"),
    ("isc", "isc", "(?:the )?isc"),
    ("mpl", "mozilla public", "(?:the )?mozilla public"),
    ("mpl", "mpl", "(?:the )?mpl(?: [12] [01])?"),
    ("epl", "eclipse public", "(?:the )?eclipse public"),
    ("cddl", "common development and distribution", "(?:the )?common development and distribution"),
    ("eupl", "european union public", "(?:the )?european union public"),
    ("artistic", "artistic", "(?:the )?artistic"),
    ("boost", "boost", "(?:the )?boost software"),
    ("zlib", "zlib", "(?:the )?zlib"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl"),
    ("ofl", "open font", "(?:the )?(?:sil )?open font"),
    ("odbl", "open database", "(?:the )?open database"),
    ("ms-pl", "microsoft public", "(?:the )?microsoft public"),
    ("cc0", "cc0", "(?:the )?(?:creative commons )?cc0(?: 1 0)?"),
    ("cc-by", "cc by", "(?:the )?cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "(?:the )?cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "(?:the )?cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "(?:the )?cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "(?:the )?cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", "(?:the )?cc by nc nd(?: [1-4] [05])?"),
    ("creative-commons", "creative commons", "(?:the |a )?creative commons(?: attribution)?"),
)
#: Priority, score, and how a text speaks of a licence with that name.
WORDINGS = (
    (4, 1.0, "spdx license identifier {}"),
    (3, 0.95, "licen[sc]ed (?:to you )?under (?:the terms of )?{}"),
    (3, 0.95, "(?:released|distributed|published|available|provided) under (?:the terms of )?{}"),
    (3, 0.9, "(?:subject to|terms of|conditions of|governed by) {} licen[sc]e"),
    (3, 0.9, "see {} licen[sc]e for (?:more )?details"),
    (2, 0.8, "licen[sc]e (?:is )?{}"),
    (1, 0.7, "{} (?:public )?licen[sc]es?"),
)
#: Licences whose name also is an everyday phrase: wordings of a lower priority than this say nothing about them.
EVERYDAY = {"artistic": 3}
#: Label, keyword, priority, score and wording of sentences from the notices themselves.
NOTICES = (
    ("mit", "permission is hereby granted free of charge", 4, 0.95,
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "permission is hereby granted free of charge", 3, 0.9, "permission is hereby granted free of charge"),
    ("mit", "substantial portions", 3, 0.9,
     "permission notice shall be included in all copies or substantial portions of the software"),
    ("apache", "unless required by applicable law", 4, 0.95,
     "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("apache", "you may not use this file", 4, 0.95, "you may not use this file except in compliance with the license"),
    ("apache", "apache org licenses", 4, 0.95, "apache org licenses license 2 0"),
    ("apache", "contributor license agreements", 3, 0.9,
     "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("bsd", "redistribution and use in source", 4, 0.95, "redistribution and use in source and binary forms"),
    ("bsd", "redistributions", 4, 0.95, "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", 4, 0.95, "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "endorse or promote products", 3, 0.9,
     "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "permission to use copy modify", 4, 0.95,
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl", "redistribute it and or modify", 4, 0.95,
     "redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "received a copy of the gnu", 4, 0.95,
     "you should have received a copy of the gnu general public license"),
    ("lgpl", "redistribute it and or modify", 4, 0.95,
     "redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("lgpl", "received a copy of the gnu", 4, 0.95,
     "you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute it and or modify", 4, 0.95,
     "redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl", "received a copy of the gnu", 4, 0.95,
     "you should have received a copy of the gnu affero general public license"),
    ("gfdl", "permission is granted to copy distribute", 4, 0.95,
     "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl", "source code form is subject", 4, 0.95,
     "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "mozilla org mpl", 4, 0.95, "mozilla org mpl 2 0"),
    ("epl", "eclipse org legal", 4, 0.95, "eclipse org legal epl (?:v10|2 0)"),
    ("boost", "permission is hereby granted free of charge", 4, 0.95,
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("boost", "boost org", 4, 0.95, "boost org license 1 0 txt"),
    ("zlib", "origin of this software", 4, 0.95, "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions", 4, 0.95, "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", 4, 0.95, "this is free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense org", 4, 0.95, "unlicense org"),
    ("wtfpl", "do what the fuck you want", 4, 0.95, "do what the fuck you want to public license"),
    ("artistic", "artistic license", 3, 0.9, "artistic license (?:version )?(?:v ?)?[12](?: 0)?"),
    ("cc0", "creativecommons org", 4, 0.95, "creativecommons org publicdomain zero 1 0"),
    ("cc0", "waived all copyright", 3, 0.9, "waived all copyright and related or neighboring rights"),
    *(
        (f"cc-{terms.replace(' ', '-')}", "creativecommons org", 4, 0.95, f"creativecommons org licenses {terms}(?: [1-4] [05])?")
        for terms in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
    ),
    *(
        (f"cc-{terms}", "creative commons attribution", 4, 0.95, f"creative commons attribution{words} (?:[1-4] [05] )?"
         "(?:(?:international|unported|generic) )?(?:public )?license")
        for terms, words in (
            ("by", ""), ("by-sa", " share ?alike"), ("by-nd", " no ?deriv(?:ative)?s"), ("by-nc", " non ?commercial"),
            ("by-nc-sa", " non ?commercial share ?alike"), ("by-nc-nd", " non ?commercial no ?deriv(?:ative)?s"),
        )
    ),
    ("public-domain", "public domain", 2, 0.8, "(?:in|into|to) the public domain"),
    ("proprietary", "all rights reserved", 1, 0.6, "all rights reserved"),
    ("proprietary", "confidential and proprietary", 2, 0.8, "confidential and proprietary"),
    ("proprietary", "unauthorized copying", 2, 0.8,
     "unauthorized copying of this (?:file|software|document) via any medium is strictly prohibited"),
)
#: What is said of a text only if it names no licence.
RESERVED = "all rights reserved"
#: Every keyword stands in a text with one of these.
_HINTS = (b"licen", b"spdx", b"under", b"permission", b"redistribut", b"domain", b"reserved", b"confidential",
          b"terms", b"conditions", b" org ", b"required by", b"portions", b"endorse", b"received", b"source", b"origin",
          b"unencumbered", b"you want", b"waived", b"unauthorized", b"creative commons")


@dataclass(frozen=True)
class Signature:
    """One rule of the scan."""

    label: str
    keyword: bytes
    priority: int
    score: float
    pattern: re.Pattern[bytes]


def signatures() -> list[Signature]:
    """Each licence in each wording, and the notices without a name."""
    rows = [
        (label, keyword, priority, score, wording.format(name))
        for label, keyword, name in LICENCES
        for priority, score, wording in WORDINGS
        if priority >= EVERYDAY.get(label, 0)
    ]
    return [
        Signature(label, keyword.encode(), priority, score, re.compile(rb"(?<= )" + wording.encode() + rb"(?= )"))
        for label, keyword, priority, score, wording in [*rows, *NOTICES]
    ]


_SIGNATURES = signatures()


def detections(words: bytes, rules: list[Signature] = _SIGNATURES) -> list[tuple[int, int, Signature]]:
    """Where rules match ``words``, a text of words between single blanks, without suppressed matches."""
    if not any(hint in words for hint in _HINTS):
        return []
    present = {keyword for keyword in {rule.keyword for rule in rules} if keyword in words}
    found = [
        (match.start(), match.end(), rule)
        for rule in rules
        if rule.keyword in present
        for match in rule.pattern.finditer(words)
    ]
    # In this order, whatever holds a match comes before it.
    found.sort(key=lambda x: (x[0], -x[1], -x[2].priority, -x[2].score, x[2].label))
    reach: dict[int, int] = {}
    kept = []
    for begin, end, rule in found:
        if all(far < end for priority, far in reach.items() if priority >= rule.priority):
            kept.append((begin, end, rule))
        reach[rule.priority] = max(end, reach.get(rule.priority, 0))
    if any(rule.label != "proprietary" for _, _, rule in kept):
        kept = [hit for hit in kept if hit[2].keyword != RESERVED.encode()]
    return kept


def scan(text: bytes) -> tuple[int, list[int], set[str], set[str], float]:
    """Words, first words of phrases, labels of phrases, all labels, and the best score of a text."""
    found = text.translate(PLAIN_WORDS).split()
    words = b" " + b" ".join(found) + b" "
    places, base = [], set()
    if b" license " in words:
        for phrase, label in PHRASES.items():
            at, counted, place = words.find(b" " + phrase + b" "), 0, 0
            while at >= 0:
                place += words.count(b" ", counted, at)
                counted = at
                places.append(place)
                base.add(label)
                at = words.find(b" " + phrase + b" ", at + 1)
    hits = detections(words)
    scores = [rule.score for _, _, rule in hits] + [PHRASE_SCORE] * bool(base)
    return len(found), places, base, base | {rule.label for _, _, rule in hits}, max(scores, default=0.0)


def scanned(documents: DataFrame) -> DataFrame:
    """Licences that every row of ``documents`` mentions.

    Columns: ``doc_id, text_key, n_words, n_base, first_word, last_word,
    base_labels, labels, score``.  Null and wordless texts have no labels, which
    is an empty text, and score 0.  Rows are scanned one by one, repeated ones
    too; only ``doc_id`` and ``text`` are read.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, places, base, labels, score = scan(text.as_py() or b"")
                rows.append((n, len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(base)), ",".join(sorted(labels)), score))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns], names=names)

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "text_key", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in names[1:6])
    rows = documents.select("doc_id", text_key("text").alias("text_key"), utf8("text").alias("text"))
    return map_batches(rows, step, schema + ", base_labels string, labels string, score double")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document of the corpus mentions."""
    return scanned(read_table(spark, tables, "documents")).drop("text_key")
