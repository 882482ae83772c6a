"""Licences of documents, recognised from their sentences.

A text is freed of comment marks and cut into sentences.  Each is normalised
(lower case, letters, digits and inner stops only) and searched for known
licence sentences, which may follow other words, and for licence names after
words such as "licensed under".  The identifiers found, in order, are matched
against rules; earlier rules win, and what a rule has used is not used again.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LICENCE = "licen[sc]e"
# Known sentences, or the part of them up to a colon or semicolon, as patterns of normalised text.
SENTENCES = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software and(?: or)? associated documentation files the (?:software|materials) to deal in the (?:software|materials) without restriction",
    "MitNotice": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the (?:software|materials)",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "BsdSource": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "BsdNames": "used to endorse or promote products derived from this software without specific prior written permission",
    "ApacheUse": f"you may not use this file except in compliance with the {LICENCE}",
    "UnlicenseName": "this is free and unencumbered software released into the public domain",
}
# Sequences of identifiers and the licence each stands for, in the order in which they are tried.
RULES = [
    ("BSD-4-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdNames"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdNames"]),
    ("BSD-3-Clause", ["Bsd3Name"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("BSD-2-Clause", ["Bsd2Name"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MIT", ["MitName"]),
    ("ISC", ["IscGrant"]),
    ("ISC", ["IscName"]),
    ("Apache-2.0", ["ApacheName", "ApacheUse"]),
    ("Apache-2.0", ["ApacheName"]),
    ("MPL-2.0", ["MplName"]),
    ("Unlicense", ["UnlicenseName"]),
]
VERSION_2 = r"(?: version| v)? ?v?2(?:\.0)?"
# Names of licences, as patterns of normalised text.
NAMES = {
    "MitName": f"(?:mit|expat)(?: x11)?(?: {LICENCE})?",
    "Bsd3Name": f"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: {LICENCE})?",
    "Bsd2Name": f"(?:bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd|freebsd)(?: {LICENCE})?",
    "IscName": f"isc(?: {LICENCE})?",
    "ApacheName": f"apache(?: software)?(?: {LICENCE})?{VERSION_2}(?: {LICENCE})?",
    "MplName": f"(?:mozilla public {LICENCE}|mpl)(?: mpl)?{VERSION_2}",
    "UnlicenseName": "unlicense",
}
LATER = r" or(?: at your option)?(?: any)? (?:later|newer)(?: versions?)?"
# The GNU licences: their notice names the licence in one part and the version in the next.
for short, kind, versions in [("Gpl", "", "2.0 3.0"), ("Lgpl", "(?:lesser|library) ", "2.0 2.1 3.0"), ("Agpl", "affero ", "3.0")]:
    name = f"(?:gnu )?(?:{kind}general public {LICENCE}|{short.lower()})(?: (?:gnu )?{short.lower()})?"
    SENTENCES[f"{short}Terms"] = f"under the terms of the {name} as published by the free software foundation"
    for version in versions.split():
        number = version.replace(".0", "").replace(".", "")
        digits = version.replace(".0", r"(?:\.0)?").replace("2.1", r"2\.1")
        named = f"(?:{name}(?: version| v)? ?v?{digits}(?: {LICENCE})?{f'|version {digits} of the {name}' if short == 'Gpl' else ''})"
        NAMES[f"{short}{number}Later"] = named + LATER
        NAMES[f"{short}{number}Name"] = f"{named}(?: only)?"
        part = f"(?:(?<=foundation )|^)(?:either )?version {digits} of the {LICENCE}"
        SENTENCES[f"Version{number}Later"] = part + LATER
        SENTENCES[f"Version{number}Only"] = part
        # A whole licence text has its title first and the notice to copy last.
        RULES.append((f"{short.upper()}-{version}-or-later", [f"{short}{number}Name", f"{short}Terms", f"Version{number}Later"]))
        for suffix, last, by_name in [("or-later", "Later", "Later"), ("only", "Only", "Name")]:
            RULES.append((f"{short.upper()}-{version}-{suffix}", [f"{short}Terms", f"Version{number}{last}"]))
            RULES.append((f"{short.upper()}-{version}-{suffix}", [f"{short}{number}{by_name}"]))
# The Creative Commons licences; identifiers without a number stand for version 4.0.
TERMS = {"Nc": "(?:nc|non ?commercial)", "Sa": "(?:sa|share ?alike)", "Nd": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"}
for extra in [("Nc", "Sa"), ("Nc", "Nd"), ("Nc",), ("Sa",), ("Nd",), ()]:
    for version in ["4.0", "3.0"]:
        identifier = f"CcBy{''.join(extra)}{version[0] if version != '4.0' else ''}Name"
        words = " ".join(["(?:cc|creative commons)(?: cc)? (?:by|attribution)", *(TERMS[x] for x in extra)])
        NAMES[identifier] = rf"{words}(?: {LICENCE})?(?: version| v)? ?v?{version[0]}\.0(?: (?:international|unported))?(?: public)?(?: {LICENCE})?"
        RULES.append(("-".join(["CC-BY", *(x.upper() for x in extra), version]), [identifier]))
# Other licences by their SPDX identifier, with their names; sentences of their texts follow below.
OTHERS = {
    "CC0-1.0": rf"(?:cc0|creative commons(?: cc)? zero)(?: {LICENCE})?(?: version| v)? ?v?1\.0(?: universal)?",
    "EPL-2.0": rf"(?:eclipse public {LICENCE}|epl)(?: version| v)? ?v?2\.0",
    "EPL-1.0": rf"(?:eclipse public {LICENCE}|epl)(?: version| v)? ?v?1\.0",
    "EUPL-1.2": rf"(?:european union public {LICENCE}|eupl)(?: eupl)?(?: version| v)? ?v?1\.2",
    "Zlib": f"zlib(?: {LICENCE})?",
    "BSL-1.0": rf"(?:boost software {LICENCE}|bsl)(?: version| v)? ?v?1\.0",
    "Artistic-2.0": rf"artistic(?: {LICENCE})?(?: version| v)? ?v?2\.0",
    "OFL-1.1": rf"(?:(?:sil )?open font {LICENCE}|ofl)(?: version| v)? ?v?1\.1",
    "0BSD": f"(?:0bsd|(?:0|zero) clause bsd)(?: {LICENCE})?",
    "PostgreSQL": f"postgresql(?: {LICENCE})?",
    "WTFPL": "wtfpl",
}
SENTENCES["ZlibGrant"] = "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"
SENTENCES["BoostGrant"] = f"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this {LICENCE}"
RULES += [("Zlib", ["ZlibGrant"]), ("BSL-1.0", ["BslName", "BoostGrant"]), ("BSL-1.0", ["BoostGrant"])]
for number, (identifier, pattern) in enumerate(OTHERS.items()):
    name = "BslName" if identifier == "BSL-1.0" else f"Other{number}Name"
    NAMES[name] = pattern
    RULES.append((identifier, [name]))

NAME = "(?:" + "|".join(f"(?P<{k}>{v})" for k, v in NAMES.items()) + ")(?= |$)"
# What stands before the name of a licence that applies.
OPENING = (
    r"(?:(?:licen[sc]ed|licen[sc]es|released|distributed|available|published|provided|covered)(?: [^ ]+){0,6}? (?:under|by)"
    r"|under|subject to|bound by|spdx license identifier)(?: either| both| of| the| a| an| this| terms| and conditions)* "
)
KNOWN = re.compile(r"\b(?:" + "|".join(f"(?P<{k}>{v})" for k, v in SENTENCES.items()) + ")(?= |$)")
NAMED = re.compile(rf"\b{OPENING}{NAME}")
ANOTHER = re.compile(rf"(?: dual)? (?:and|or)(?: the| a)? {NAME}")
TITLE = re.compile(rf"(?:the )?{NAME}(?: mit)?(?:(?: [0-9]+)? [a-z]+ (?:19|20)[0-9][0-9]\b.*)?")

# Marks of comments, quotes and lists at the start of a line, and of comments at its end, where no blanks are left.
# A run of marks or stops is only tried from its start, so that one very long run costs no more than its length.
FIRST_MARKS = re.compile(r"(?:(?:/\*+|\*+/?|//+|#+|--+|;+|%+|>+|<!--|dnl\b|rem\b)[ \t]*+)++", re.IGNORECASE)
LAST_MARKS = re.compile(r"(?<![#*-])(?:\*++/|-->|#++|\*++)$")
ENDS = re.compile(r"(?<![.;:!?])[.;:!?]++(?=\s|$)|\n\s*\n|(?<=[.;:!?])\n")
TOKENS = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
# One of these words is in every known sentence.
CUES = (
    "license", "licence", "licensing", "permission", "redistribut", "copyright", "public domain", "used to endorse", "advertising materials",
    "ed under", "able under",
)


def has_cue(text: str) -> bool:
    text = text.lower()
    return any(cue in text for cue in CUES)


def _without_marks(line: str) -> str:
    line = line.strip(" \t")
    marks = FIRST_MARKS.match(line)
    return LAST_MARKS.sub("", line[marks.end() :] if marks else line)


def _normalised(sentence: str) -> str:
    return " ".join(TOKENS.findall(sentence.lower()))


def _identifiers(sentence: str) -> list[str]:
    """Identifiers in one sentence, in order; a line may be the title of a licence."""
    words = _normalised(sentence)
    found = [(m.start(), m.lastgroup) for m in KNOWN.finditer(words)]
    for match in NAMED.finditer(words):
        if words[: match.start()].endswith("not "):
            continue
        while match:
            found.append((match.start(match.lastgroup), match.lastgroup))
            match = ANOTHER.match(words, match.end())
    if not found:
        if title := TITLE.fullmatch(words):
            return [title.lastgroup]
        return [m.lastgroup for line in sentence.split("\n") if has_cue(line) and (m := TITLE.fullmatch(_normalised(line)))]
    return [x for _, x in sorted(found)]


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the known licence sentences and names of a whole text, in order."""
    if not text or not has_cue(" ".join(text.split())):
        return []
    text = "\n".join(map(_without_marks, text.replace("\r\n", "\n").split("\n")))
    text = re.sub(r"(?i)(spdx-license-identifier):", r"\1", text)
    text = re.sub(r"(?i)\b(v|version)\.\s*+(?=[0-9])", r"\1 ", text)
    text = re.sub(r"(?<=[0-9])\+(?!\w)", " or later", text)
    return [x for sentence in ENDS.split(text) if has_cue(" ".join(sentence.split())) for x in _identifiers(sentence)]


def licences_of(ids: list[str]) -> list[str]:
    """Licences whose rules match ``ids``, in the order of the text; identifiers that fit no rule give ``unknown``."""
    left, found = list(ids), []
    for name, rule in RULES:
        at = 0
        while at + len(rule) <= len(left):
            if left[at : at + len(rule)] == rule:
                found.append((at, name))
                left[at : at + len(rule)] = [""] * len(rule)
            at += 1
    found += [(at, "unknown") for at, x in enumerate(left) if x]
    return list(dict.fromkeys(name for _, name in sorted(found)))


def with_licences(documents: DataFrame) -> DataFrame:
    """Add ``licences`` and ``licence_sentences`` (lists of text); both are empty for null, empty and unlicensed texts."""

    @F.pandas_udf("licences array<string>, licence_sentences array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        ids = [sentence_ids(t) for t in texts]
        return pd.DataFrame({"licences": [licences_of(x) for x in ids], "licence_sentences": ids})

    kept = [c for c in documents.columns if c not in ("licences", "licence_sentences")]
    return documents.withColumn("_scan", scan("text")).select(*kept, "_scan.licences", "_scan.licence_sentences")
