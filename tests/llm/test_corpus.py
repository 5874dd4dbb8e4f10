"""Packing, sharding, mixing, classifiers, licences and surrogates on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwall.llm.language import codewords, with_known_language, with_language
from pitwall.llm.licences import RULES, find_licences, match_rules, sentence_ids
from pitwall.llm.mixing import mix_sources, mixed_documents, source_targets
from pitwall.llm.packing import pack_documents
from pitwall.llm.sharding import shard_by_bytes
from pitwall.llm.surrogates import distinct_surrogates, with_surrogates
from pitwall.llm.toxicity import toxicity_scores
from tests.llm.test_duplicates import words

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = [(1, None, "a"), (2, "", None), (3, "Été ÀÉ don't <|endoftext|> 42 x é Σας", "b"), (3, "again", "b"), (4, "word " * 9000, "c")]
    out += [(i, " ".join(words(rng, rng.randint(1, 400))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(10, 300)]
    out += [(i, "the same text", "a") for i in range(300, 330)]
    return [(*r, "clash") for r in out]


def test_packed_pieces_round_trip(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(spark.createDataFrame(rows, SCHEMA), path).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        pieces[r.doc_id].append((r.doc_tokens, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    wanted = defaultdict(list)
    for i, text, *_ in rows:
        wanted[i].append([*(tokenizer.encode(text, add_special_tokens=False).ids if text else []), 1])
    for i, docs in wanted.items():
        found = [t for _, _, ids in sorted(pieces[i], key=lambda p: p[:2]) for t in ids]
        assert found == [t for d in sorted(docs, key=len) for t in d]
    short = 0
    for row in sequences.values():
        end = 0
        for offset, length, context in sorted(row):
            assert offset == end
            end += length
        assert end <= context <= 2048
        short += end < context
    assert short <= spark.sparkContext.defaultParallelism


def test_shards_are_contiguous_and_balanced(spark, rows):
    got = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert len(got) == len(rows)
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total, largest = sum(len((t or "").encode()) + 16 for _, t, *_ in rows), max(r.size for r in got)
    assert sum(size.values()) == total and all(abs(s - total / 5) <= largest + 0.02 * total / 5 for s in size.values())


def test_targets_share_the_excess(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 500), ("c", 3000), (None, 40)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sized).collect()}
    # Weights a 5, b 2, c 1, null 5: a and null stop at 30 and 120, then b at 1,500.
    assert got == {"a": 30.0, None: 120.0, "b": 1500.0, "c": 1900.0}


def test_mix_comes_near_its_targets(spark, rows):
    sized = [(i, s, len((t or "").split())) for i, t, s, _ in rows if i > 4]
    df = spark.createDataFrame(sized, "doc_id long, source string, size long")
    got = mix_sources(df).collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert len(got) == len(sized) and sum(target.values()) == pytest.approx(sum(n for *_, n in sized))
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
    assert sorted(map(str, mix_sources(df.repartition(7)).collect())) == sorted(map(str, got))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mixed_documents(docs).columns == docs.columns


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "lh", "nh"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang) for i in range(240) for lang in [list(sounds)[i % 3]]]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 + 34 = !", "bb"), (1003, "katomi kato", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in with_language(docs).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    assert [got[i] for i in range(1000, 1004)] == ["und", "und", "und", "aa"]
    assert with_known_language(docs).count() == len(rows) + 1
    none = with_language(docs.where("lang is null")).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_codewords_are_far_apart():
    for n in (2, 4, 9, 40):
        code = codewords(n)
        apart = (code.shape[1] - code @ code.T) / 2
        assert apart[~np.eye(n, dtype=bool)].min() >= max(1, code.shape[1] // 5)


def test_toxic_words_are_found_when_misspelt(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1500):
        text = words(rng, 60)
        if toxic := i % 5 == 0:
            text[rng.randrange(60)] = "blorgh" + "".join(rng.choices("abcde", k=2))  # an insult made up for the test
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs, known = spark.createDataFrame(rows + [(9000, None), (9001, " ")], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = [r for r in toxicity_scores(docs, known).collect() if r.held_out and r.doc_id < 9000]
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in got)
    assert len(got) > 300 and right / len(got) > 0.97
    assert {r.score for r in toxicity_scores(docs, known.where("toxic = 0")).collect()} == {0.0}


def test_licences_follow_their_sentences(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
        " (the \"Software\"), to deal in it.\n\nThe above copyright notice and this permission notice shall be included in all\n"
        "copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND."
    )
    rows = [
        (1, mit), (2, "Some text\nLicensed under CC BY-NC 4.0."), (3, "Released under the MIT License. Licensed under the Apache License, Version 2.0."),
        (4, "All of this is under a licence of our own."), (5, None), (6, "No words on it."),
    ]
    got = {r.doc_id: (r.licences, r.n_unknown) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], 0), 2: (["CC-BY-NC-4.0"], 0), 3: (["MIT", "Apache-2.0"], 0), 4: ([], 1), 5: ([], 0), 6: ([], 0)}


AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING FITNESS, ARE DISCLAIMED."""
GNU = """ * This {what} is free software{a} you can redistribute it and/or modify
 * it under the terms of the GNU {name}General Public License as published by
 * the Free Software Foundation{b} {version}.
 *
 * This {what} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name}General Public License for more details.
 *
 * You should have received a copy of the GNU {name}General Public License
 * along with this {what}.  If not, see <https://www.gnu.org/licenses/>."""
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

""" + AS_IS,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

""" + AS_IS,
    "BSD-3-Clause": BSD + BSD_NAMES + BSD_END,
    "BSD-2-Clause": BSD + BSD_END,
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """To the extent possible under law, the person who associated CC0 with this work
has waived all copyright and related or neighboring rights to this work.""",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
for kind, name, what, versions in (("GPL", "", "program", "2.0 3.0"), ("LGPL", "Lesser ", "library", "2.0 2.1 3.0"), ("AGPL", "Affero ", "program", "3.0")):
    for v in versions.split():
        of = f"version {v.removesuffix('.0')} of the License"
        a, b = (":", ",") if v == "3.0" else (";", ";")
        NOTICES[f"{kind}-{v}-only"] = GNU.format(name=name, what=what, a=a, b=b, version=of)
        NOTICES[f"{kind}-{v}-or-later"] = GNU.format(name=name, what=what, a=a, b=b, version=f"either {of}, or\n * (at your option) any later version")
for short, long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for v, where in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES[f"CC-{short}-{v}"] = f"This work is licensed under a Creative Commons {long} {v} {where} License."


@pytest.mark.parametrize("licence", RULES)
def test_standard_notices_are_found(licence):
    text = "A tool\nCopyright (c) 2020 The Authors\n\n" + NOTICES[licence]
    assert match_rules(sentence_ids(text)[0]) == [licence]


@pytest.mark.parametrize("licence", RULES)
def test_every_rule_can_be_spelt(licence):
    for rule in RULES[licence]:
        assert match_rules(rule.split()) == [licence]


def test_surrogates_keep_format_and_identity(spark):
    # Personal data below is made up for the test.
    rows = [
        (1, "Mr. John Smith wrote to mary.m@mail.example, card 4012888888881881."), (2, "Mr Smith at 192.168.1.10, +1 (414) 555-4653"),
        (None, "Иван Петров and Mary Smith"), (3, None), (4, "Nothing here, 3.14"), (1, "4012888888881881"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = with_surrogates(docs, "a key").collect()
    assert sorted(map(str, with_surrogates(docs.repartition(3), "a key").collect())) == sorted(map(str, got))
    text = " / ".join(sorted(r.text or "-" for r in got))
    for real in ("John", "Smith", "mary.m", "4012888888881881", "192.168", "555-4653", "Иван", "Петров"):
        assert real not in text
    assert "Nothing here, 3.14" in text and len(set(re.findall(r"\d{16}", text))) == 1
    assert len(set(re.findall(r"Mr\.? (?:\w+ )?([A-Z]\w+) ", text))) == 1
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", text) and re.search(r"[А-Я]\w+ [А-Я][а-я]{5}", text)


def test_surrogates_cover_national_formats(spark):
    # Personal data below is made up for the test.
    private = [
        "(414) 555-4653", "414-555-4653", "020 7946 0958", "01 23 45 67 89", "4012 8888 8888 1881", "3782-822463-10005", "2001:db8::8a2e:370:7334",
        "fe80:0:0:0:1:2:3:4", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034", "Robert Miller", "William J. McDonald", "Jennifer van der Berg",
    ]
    public = ["4012 8888 8888 1882", "DE88 3704 0044 0532 0130 00", "std::face::Detect", "05-12-2020 10:30", "2020-01-02 03:04:05", "0.123 456 789", "Robert and I"]
    rows = [(i, f"See {t} NOW: yes") for i, t in enumerate(private + public)] + [(99, "4012888888881881")]
    got = {r.doc_id: r for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "a key").collect()}
    for i, value in enumerate(private):
        new = got[i].text.removeprefix("See ").removesuffix(" NOW: yes")
        assert got[i].n_replaced == 1 and not set(re.findall(r"\w{4,}", value)) & set(re.findall(r"\w{4,}", new)) - {"2001", "fe80"}, (value, new)
        if ":" not in value:
            assert re.sub(r"\w", "x", new) == re.sub(r"\w", "x", value) or value[0] in "RWJ"
    assert got[4].text.replace(" ", "")[3:19] == got[99].text
    for i, value in enumerate(public, len(private)):
        assert (got[i].text, got[i].n_replaced) == (f"See {value} NOW: yes", 0)


def test_long_words_and_lines_take_seconds(spark):
    # A word, a dotted name and a table of a megabyte each; the address is made up for the test.
    text = "x" * 1_000_000 + " " + "a.b" * 300_000 + " - -mary@mail.example " + "A licence for row\n" * 50_000
    docs = spark.createDataFrame([(1, text), (None, "mail joe@mail.example"), (None, "mail ann@mail.example")], "doc_id long, text string")
    began = time.monotonic()
    got = with_surrogates(docs, "a key").collect()
    assert sorted(r.n_replaced for r in got) == [1, 1, 1] and not any(x in r.text for r in got for x in ("mary", "joe", "ann@"))
    assert find_licences(docs).where("n_unknown = 1").count() == 1
    assert time.monotonic() - began < 60


def test_short_surnames_never_share_a_surrogate(spark):
    names = [(("name"), a + b) for a in "BCDFGHJKLM" for b in "aeiou"]
    got = distinct_surrogates(spark.createDataFrame(names, "kind string, value string"), "k").collect()
    assert len({r.surrogate for r in got}) == len(names) == len(got) and not {r.surrogate for r in got} & {v for _, v in names}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(docs, path).count() == shard_by_bytes(docs, 4).count() == mixed_documents(docs).count() == 0
    assert find_licences(docs).count() == with_surrogates(docs, "k").count() == with_language(docs.withColumnRenamed("source", "lang")).count() == 0
    assert toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
