import random
import re
import time

import pytest

from kinora.llm import licences
from kinora.llm.licences import scan, scanned, signatures
from tests.llm.corpus import frame, odd_texts, prose

BASE = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def plain_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    notices = ["MIT License", "mit-license MIT license mit license", "GNU General\nPublic License", "Apache\tlicense, MIT",
               "submit license", "license mit", "general public licenses"]
    texts = odd_texts() + [" ".join([prose(rng, 20), rng.choice(notices), rng.choice(notices)]) for _ in range(60)]
    found = scanned(frame(spark, texts)).collect()
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found} == {i: plain_base(t) for i, t in enumerate(texts)}
    for r in found:
        assert 0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""}
    assert scanned(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("SPDX-License-Identifier: BSD-3-Clause", {"bsd"}),
        ("released under the GNU Lesser General Public License", {"lgpl", "gpl"}),
        ("Permission is hereby granted, free of charge, to any person", {"mit"}),
        ("He was under the boost of an artistic mood, with a license to dream", set()),
        ("This work is in the public domain", {"public-domain"}),
        ("He takes artistic licence with the facts, and has an artistic license to do so", set()),
        ("under the same terms as Perl: the Artistic License 2.0", {"artistic"}),
        ("(c) A. All rights reserved. Redistribution and use in source and binary forms, with or without", {"bsd"}),
        ("(c) A. All rights reserved.", {"proprietary"}),
        ("Unless required by applicable law or agreed to in writing, software distributed under the License is", {"apache"}),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", {"cc-by-nc-sa"}),
        ("Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa"}),
        ("modify it under the terms of the GNU General Public License", {"gpl"}),
    ],
)
def test_rules(text, labels):
    assert scan(text.encode())[3] == labels


def test_each_keyword_stands_in_its_rule_and_holds_a_hint():
    for rule in signatures():
        assert rule.keyword in rule.pattern.pattern, rule
        # Names stand in wordings that have a hint of their own.
        assert any(hint.strip() in rule.pattern.pattern.replace(b"[sc]", b"c") for hint in licences._HINTS), rule


def test_long_texts_with_many_phrases_take_linear_time():
    started = time.monotonic()
    n, places, *_ = scan(b"MIT license, " * 100_000)
    assert (n, places[-1]) == (200_000, 199_998) and time.monotonic() - started < 10


def test_there_are_hundreds_of_rules():
    assert len(signatures()) > 200
