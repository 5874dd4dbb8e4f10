"""Finding licences by their sentences.

A text is cut into sentences, each is normalised, and known ones get an
identifier. A licence is an ordered rule of identifiers, so one sentence can
belong to several licences and the sequence decides. Sentences that speak of a
licence but are not known are counted, to show what the tables lack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a text must hold to be read.
HINT = r"(?i)licen[sc]e|copyright|redistribut|warrant|public domain|permission"
ABOUT = re.compile(r"\b(?:licen[sc]ed?|copyright|redistribut\w+)\b")

#: Identifier of a sentence: a pattern that its whole normalised form matches.
SENTENCES = {
    "apache-2-notice": r"(?:this \w+ is )?(?:licensed|released|distributed) under the apache license,? version 2(?:\.0)?(?: the license)?",
    "apache-2-comply": r"you may not use this file except in compliance with the license",
    "apache-2-as-is": r"unless required by applicable law or agreed to in writing,? software distributed under the license is distributed on an as is basis,? .*",
    "mit-notice": r"(?:this \w+ is )?(?:licensed|released|distributed) under the (?:terms of the )?mit license",
    "mit-grant": r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software and associated documentation files .*",
    "isc-grant": r"permission to use,? copy,? modify,? and(?: or)? distribute this software for any purpose with or without fee is hereby granted,? .*",
    "keep-notice": r"the above copyright notice and this permission notice .*shall be included in all copies or substantial portions of the software",
    "as-is": r"the software is provided as is,? .*",
    "no-liability": r"in no event shall the (?:authors?|copyright holders?)\b.* be liable .*",
    "bsd-grant": r"redistribution and use in source and binary forms,? with or without modification,? are permitted provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice,? this list of conditions and the following disclaimer",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice,? .*",
    "bsd-names": r"neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": r"this software is provided by .* as is and any express or implied warranties,? .* are disclaimed",
    "mpl-2-notice": r"this source code form is subject to the terms of the mozilla public license,? v(?:\.|ersion)? ?2\.0",
    "free-software": r".{1,80} is free software",
    "no-warranty": r"(?:this|the) [\w ]+ is distributed in the hope that it will be useful,? but without any warranty.*",
    "no-fitness": r"without even the implied warranty of merchantability or fitness for a particular purpose",
    "gnu-details": r"see the gnu [a-z ]*general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu [a-z ]*general public license along with this .*",
    "cc0-waiver": r"to the extent possible under law,? .* (?:waived|dedicated) all copyright and related (?:or|and) neighbou?ring rights to .*",
    "cc0-notice": r"(?:this \w+ is )?(?:licensed|released|distributed|dedicated) .*\b(?:cc0|creative commons zero)(?: v?1\.0)?(?: universal)?(?: .*)?",
    "boost-notice": r"(?:this \w+ is )?(?:licensed|released|distributed) under the boost software license,? version 1\.0",
    "zlib-as-is": r"this software is provided as-is,? without any express or implied warranty",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose,? including commercial applications,? and to alter it and redistribute it freely,? .*",
    "epl-2-notice": r"this program and the accompanying materials are made available under the terms of the eclipse public license,? (?:v(?:ersion)?\.? ?)?2\.0\b.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
}
#: Licence: its rules, each an ordered list of sentence identifiers. The longest rule that fits wins.
RULES = {
    "Apache-2.0": ["apache-2-notice apache-2-comply apache-2-as-is", "apache-2-notice"],
    "MIT": ["mit-grant keep-notice as-is no-liability", "mit-grant keep-notice as-is", "mit-notice"],
    "ISC": ["isc-grant as-is no-liability", "isc-grant as-is", "isc-grant"],
    "BSD-3-Clause": ["bsd-grant bsd-source bsd-binary bsd-names bsd-as-is", "bsd-grant bsd-source bsd-binary bsd-names"],
    "BSD-2-Clause": ["bsd-grant bsd-source bsd-binary bsd-as-is", "bsd-grant bsd-source bsd-binary"],
    "MPL-2.0": ["mpl-2-notice"],
    "CC0-1.0": ["cc0-waiver", "cc0-notice"],
    "BSL-1.0": ["boost-notice"],
    "Zlib": ["zlib-as-is zlib-grant", "zlib-grant"],
    "EPL-2.0": ["epl-2-notice"],
    "Unlicense": ["unlicense"],
}

#: GNU licences: what the name holds before "general public license", and the versions.
GNU = {"GPL": ("", "2.0 3.0"), "LGPL": ("(?:lesser|library) ", "2.0 2.1 3.0"), "AGPL": ("affero ", "3.0")}
#: Creative Commons licences by the parts of their short and long names.
COMMONS = {
    "BY": "attribution", "BY-SA": "attribution-sharealike", "BY-ND": "attribution-noderivatives", "BY-NC": "attribution-noncommercial",
    "BY-NC-SA": "attribution-noncommercial-sharealike", "BY-NC-ND": "attribution-noncommercial-noderivatives",
}


def _add_gnu() -> None:
    """A GNU notice is one sentence or up to three, as its writer set commas, colons or semicolons."""
    later = r",? or (?:at your option )?(?:any )?later(?: version)?"
    for kind, (word, versions) in GNU.items():
        name, low = rf"gnu {word}general public license(?: {kind.lower()})?", kind.lower()
        start = r"(?:.{1,80} is free software,? )?(?:and )?you (?:can|may) redistribute it and ?(?:or)? modify it under the terms (?:and conditions )?of "
        by = r",? as published by the free software foundation"
        SENTENCES[f"{low}-terms"] = rf"{start}the {name}{by}"
        for version in versions.split():
            v = rf"v(?:ersion )?{re.escape(version.removesuffix('.0'))}(?:\.0)?"
            whole = rf"{start}(?:the {name}{by},? (?:either )?{v}(?: of the license)?|the {name},? {v}{by}|{v} of the {name}{by})"
            notice = rf"(?:this \w+ is )?(?:licensed|released|distributed) under the (?:terms of the )?{name},? {v}"
            for end, tail in (("only", "(?:,? only)?"), ("or-later", later)):
                SENTENCES[f"{low}-{version}-{end}"] = rf"(?:{whole}|{notice}){tail}"
                SENTENCES[f"version-{version}-{end}"] = rf"(?:either )?{v}(?: of the license)?{tail}"
                RULES[f"{kind}-{version}-{end}"] = [
                    f"free-software {low}-terms version-{version}-{end}", f"{low}-terms version-{version}-{end}",
                    f"free-software {low}-{version}-{end}", f"{low}-{version}-{end}",
                ]


def _add_commons() -> None:
    """Without a version, the newest is meant."""
    for short, long in COMMONS.items():
        for version, number in (("4.0", r"(?: 4\.0)?"), ("3.0", r" 3\.0")):
            key = f"cc-{short.lower()}-{version[0]}"
            SENTENCES[key] = rf"(?:this \w+ is )?licensed under (?:an? |the )?(?:cc[ -]{short.lower()}|creative commons {long}){number}(?: (?:international|unported))?(?: license)?"
            RULES[f"CC-{short}-{version}"] = [key]


_add_gnu()
_add_commons()
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
_ORDERED = sorted(((tuple(r.split()), name) for name, rules in RULES.items() for r in rules), key=lambda r: (-len(r[0]), r))
_HINT = re.compile(HINT)
_MARKS, _SPACES = re.compile(r"[\"'“”‘’()\[\]*#;/]+"), re.compile(r"\s+")
_ITEM = re.compile(r"^\s*(?:\d+|[a-z])?[.)\s-]*\s(?=\w)")
#: Characters that a known sentence has at most.
LONGEST = 2000
#: Sentence ends; "v. 2.0" has none.
_END = re.compile(r"(?<=[.!?:;])(?<!\b[vV]\.)\s+|\n\s*\n")
#: Words of sentences that belong to a licence without speaking of one.
_PART = re.compile(r"software|you may not|program|version \d|under law|cc0|cc[ -]by|creative commons")


def _plain(text: str) -> str:
    """Lower case, one spelling of license, no quotes, brackets or comment marks."""
    return _MARKS.sub(" ", text.lower()).replace("licence", "license")


def _trimmed(plain: str) -> str:
    """No list mark or end mark, single spaces."""
    return _SPACES.sub(" ", _ITEM.sub("", " " + plain)).strip(" .:!?,-")


def normalise(sentence: str) -> str:
    """The form in which sentences are compared."""
    return _trimmed(_plain(sentence))


def _known(plain: str) -> str | None:
    text = _trimmed(plain)
    return next((name for name, pattern in _KNOWN if pattern.fullmatch(text)), None)


def identify(sentence: str) -> str | None:
    """The identifier of a known sentence."""
    return _known(_plain(sentence))


def sentence_ids(text: str) -> tuple[list[str], int]:
    """Identifiers of the known sentences in order, and how many unknown ones speak of a licence.

    Lines may be wrapped, so a sentence is first read as a whole and then from each of its
    line starts, up to LONGEST characters.
    """
    found, unknown = [], 0
    for sentence in _END.split(text):
        if not _HINT.search(sentence) and not _PART.search(sentence.lower()):
            continue
        plain = _plain(sentence)
        starts = [0, *(m.end() for m in re.finditer("\n", plain))]
        name = next((n for at in starts if (n := _known(plain[at : at + LONGEST]))), None)
        if name:
            found.append(name)
        elif ABOUT.search(plain):
            unknown += 1
    return found, unknown


def match_rules(ids: list[str]) -> list[str]:
    """The licences whose rules the identifiers spell, in order; a longer rule goes before a shorter one."""
    out, at = [], 0
    while at < len(ids):
        rule, name = next(((r, n) for r, n in _ORDERED if tuple(ids[at : at + len(r)]) == r), ((None,), None))
        if name and name not in out:
            out.append(name)
        at += len(rule)
    return out


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences, n_unknown) for each row of `docs` (doc_id, text).

    `licences` are SPDX names in the order found, `sentences` the identifiers that
    led to them, and `n_unknown` counts sentences about a licence that no identifier
    covers. Null and blank texts, and those without a licence, have empty lists.
    Repeated rows are reported each. Other columns are ignored; an empty table gives
    no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [sentence_ids(t) if t else ([], 0) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([match_rules(ids) for ids, _ in read], pa.list_(pa.string())),
                 pa.array([ids for ids, _ in read], pa.list_(pa.string())), pa.array([n for _, n in read], pa.int32())],
                names=["doc_id", "licences", "sentences", "n_unknown"],
            )

    # Only texts that may speak of a licence are sent to Python.
    text = F.when(F.col("text").rlike(HINT), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        run, "doc_id long, licences array<string>, sentences array<string>, n_unknown int"
    )
