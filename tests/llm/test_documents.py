"""Operators on documents, on small tables made up for these tests.

``ODD`` has nulls, an empty and a very long text, repeated rows, and extra
columns whose names the operators use themselves.
"""

import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from cartflow.llm import (
    boosting, codes, language, licences, mixing, personal_data, quality, sentencepiece_fst, simhash, spot_signatures,
    token_files,
)
from cartflow.llm.components import connected_components
from cartflow.llm.storage import hash63, hash_limit, new_folder

SCHEMA = "doc_id long, text string, lang string, source string, score double, spans string, component string, ids string"
LONG = "the quick brown fox jumps over the lazy dog again and " * 4000


def rows(*texts, lang="en", source="a", first=0):
    return [(first + i, t, lang, source, 1.0, "x", "y", "z") for i, t in enumerate(texts)]


ODD = rows(None, "", "  \n ", LONG, "same text in two rows", "same text in two rows", "漢字 𝒳 é", source=None) + [
    (4, "same text in two rows", None, "b", None, None, None, None),
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_components_match_union_find(spark):
    draw = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 470)]
    root = {x: x for pair in links for x in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: find(x) for pair in links if pair[0] != pair[1] for x in pair}


def test_near_copies_match_comparing_all_pairs(spark, odd_documents):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(12):
        base = list(draw.choice(words, 150))
        for _ in range(6):
            base[int(draw.integers(150))] = "new"
            texts.append(" ".join(base))
    documents = odd_documents.unionByName(spark.createDataFrame(rows(*texts, first=100), SCHEMA))
    found = simhash.near_duplicate_groups(documents).collect()
    assert len(found) == len(ODD) + len(texts)
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in found}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) < len(group) - 20
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("One two") == simhash.simhash("one\ttwo") != simhash.simhash("two one")


def test_near_copies_of_nothing(no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def test_trees_learn_and_score_odd_texts(spark, odd_documents, no_documents):
    good = [f"Sentence {i} tells of a river, a town and {i * 7} people who live there." for i in range(80)]
    bad = [f"BUY{i}!! " * 30 for i in range(80)]
    documents = spark.createDataFrame(rows(*good, *bad), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160)] + [(3, None)], "doc_id long, quality int")
    trees = quality.learn_quality(documents.where("doc_id % 2 = 0"), labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(documents, trees).collect()}
    assert all((scores[i] >= 0.5) == (i < 80) for i in range(160))
    assert all(0 <= r.s <= 1 for r in quality.with_quality(odd_documents, trees, "s").collect())
    untaught = quality.learn_quality(no_documents, labels)
    assert {r.score for r in quality.with_quality(odd_documents, untaught).collect()} == {0.5}


def test_trees_separate_what_one_cut_cannot():
    rows_ = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    labels = (rows_[:, 0] * rows_[:, 1] > 0).astype(float)
    model = boosting.fit(rows_[:3000], labels[:3000])
    assert ((model.probability(rows_[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.floats(0.01, 0.99)), max_size=60), st.integers(0, 99))
def test_balanced_choice_keeps_words_and_documents(units, seed):
    sizes, chances = np.array([u[0] for u in units], dtype=float), np.array([u[1] for u in units], dtype=float)
    settled = mixing.decide(sizes, chances.copy(), False, np.random.default_rng(seed))
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert settled.sum() == pytest.approx(chances.sum(), abs=1e-5)
    assert (settled * sizes).sum() == pytest.approx((chances * sizes).sum(), abs=1e-2)
    assert set(mixing.decide(sizes, chances.copy(), True, np.random.default_rng(seed))) <= {0.0, 1.0}


def test_mix_meets_targets(spark, odd_documents, no_documents):
    sizes = {"a": 30_000, "b": 3_000, "c": 60_000}
    texts = [(s, "w " * n) for s, total in sizes.items() for n in [50] * (total // 100) + [10] * (total // 20)]
    documents = spark.createDataFrame([(i, t, None, s, *[None] * 4) for i, (s, t) in enumerate(texts)], SCHEMA)
    mix = mixing.mix_sources(documents).toPandas()
    # 93,000 words by 5, 2 and 1: b stops at 9,000, and a and c share 84,000 by 5 and 1.
    assert mix.groupby("source").target.first().to_dict() == pytest.approx({"a": 70_000, "b": 9_000, "c": 14_000})
    taken = (mix["size"] * mix["copies"]).groupby(mix.source).sum()
    assert all(abs(taken[s] - t) <= 50 for s, t in mix.groupby("source").target.first().items())
    again = mixing.mix_sources(documents.repartition(5)).toPandas()
    assert mix.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())
    odd = mixing.mix_sources(odd_documents).collect()
    assert len(odd) == len(ODD) and all(0 <= r.copies <= 3 for r in odd)
    assert mixing.mix_sources(no_documents).count() == 0


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark, no_documents):
    texts = [(i, f"text {i} " + " ".join(f"w{i * k}" for k in range(1, 60))) for i in range(1, 5)]
    twice = [texts[0], texts[0], (9, texts[0][1]), texts[1], texts[1], (None, texts[1][1]), texts[2]]
    nameless = [(None, texts[3][1]), (None, texts[3][1])]
    documents = spark.createDataFrame([(*r, None, "a", *[None] * 4) for r in twice + nameless], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([*texts[:3], (0, texts[3][1])])
    assert corpus_pipeline.keep_one_of_each_group(spark, no_documents, "").count() == 0


def test_mixed_sources_meet_targets_with_repeated_and_missing_doc_ids(spark, no_documents):
    ids = {"a": lambda i: i % 40, "b": lambda i: None, "c": lambda i: 1000 + i}
    documents = spark.createDataFrame([(f(i), "w " * 10, None, s, *[None] * 4) for s, f in ids.items() for i in range(400)], SCHEMA)
    mixed = corpus_pipeline.mix_to_target_weights(spark, documents, "")
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 1,200 rows of one length by 5, 2 and 1.
    assert taken == pytest.approx({"a": 750, "b": 300, "c": 150}, abs=1)
    assert corpus_pipeline.mix_to_target_weights(spark, no_documents, "").count() == 0


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
@settings(max_examples=40, deadline=None)
def test_codes_give_back_every_number(numbers):
    read = codes.Codes(codes.encode(np.array(numbers, dtype=np.uint32)))
    assert read.all().tolist() == numbers == [read[i] for i in range(len(read))]


def test_token_files_hold_the_ids_of_the_tokenizer(spark, odd_documents, no_documents):
    text = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer = tokenizers.Tokenizer.from_str(text)
    files = token_files.write_token_files(odd_documents, new_folder(spark, "test-ids"), text, 2, tokens_per_file=100)
    expected, start = [], 0
    for row in sorted(ODD, key=lambda r: r[0]):
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        expected.append((row[0], start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    found = token_files.read_token_files(files).orderBy("doc_id", "start").collect()
    assert [tuple(r) for r in found] == expected
    first = token_files.TokenFile(files.orderBy("first_doc_id").first().path)
    assert first.token(0, 0) == 2
    nothing = token_files.write_token_files(no_documents, new_folder(spark, "test-ids"), text, 2)
    assert token_files.read_token_files(nothing).count() == 0


PARTS = ["the", " ", "  ", "    ", "ing", "\n", "tion", "s", ".", ",", "é", "漢", "𝒳", "▁", "<s>", "1", "-", "A", "'s", "\t", "Σ"]
PARTS += ["<|ENDOFTEXT|>", "<|endoftext|>", "T\u0308", "H\u0331", "J\u030c", "\u0308"]


@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
@settings(max_examples=300, deadline=None)
def test_texts_are_cut_and_encoded_as_the_tokenizer_libraries_do(text):
    pieces, library, words, tokenizer = _encoders()
    assert pieces.encode(text).tolist() == library.encode(text)
    assert pieces.decode(pieces.encode(text)) == library.decode(library.encode(text))
    assert words.of(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["<|ENDOFTEXT|>", "T\u0308", "H\u0331 a", "J\u030c."])
def test_case_is_left_to_the_tokenizer(text):
    _, _, words, tokenizer = _encoders()
    assert words.of(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def _encoders(made=[]):
    if not made:
        model = tokenizer_file("piece_bpe_32k.model").read_bytes()
        tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        made += [sentencepiece_fst.PieceTransducer(model), library, token_files.WordIds(tokenizer), tokenizer]
    return made


def test_sentence_pieces_of_odd_documents(odd_documents, no_documents):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    found = sentencepiece_fst.encode_documents(odd_documents, model).collect()
    assert sorted(r.decoded for r in found) == sorted(r[1] or "" for r in ODD)
    assert sentencepiece_fst.encode_documents(no_documents, model).count() == 0


# Addresses and numbers made up for the test.
PERSONAL = [
    "a@b.example_d@e.example x@y@z.example 1.2.3.4.5 999.1.1.1 𝒳é 10.0.0.1", "4" * 100_000, "a" * 100_000 + "@b.c",
    "1 2 3 " * 20_000, "4111 1111 1111 1111 visa 4111111111111112", "9.2.3.0000255 +123 +1234567-890 mail a.b@c.d.e", None, "",
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = [int(c) for c in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark, no_documents):
    documents = spark.createDataFrame(rows(*PERSONAL), SCHEMA)
    found = personal_data.with_personal_data(documents.drop("spans")).select(
        "text", personal_data.as_text(F.col("base_spans")).alias("base")
    )
    for row in found.collect():
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in BASE.items() for m in re.finditer(p, row.text or "") if _valid(k, m.group())]
        assert row.base == ",".join(spans)
    masked = personal_data.masked(documents).orderBy("doc_id").collect()
    assert masked[4].text == "[card] visa 4111111111111112" and masked[4].spans == "x"
    assert masked[6].text is None and masked[7].text == ""
    assert personal_data.masked(no_documents).count() == 0


def test_personal_data_in_very_long_lists(spark):
    """Made-up lists of numbers and addresses: many near misses, and many finds of both patterns side by side."""
    numbers = " , ".join(str(i) for i in range(10, 200_010))
    mails = ", ".join(f"Name{i}@example.com or name{i} [at] example [dot] org" for i in range(20_000))
    documents = spark.createDataFrame(rows(numbers, mails, mails[:2000]), SCHEMA)
    found = personal_data.with_personal_data(documents).orderBy("doc_id").collect()
    assert [len(r.base_spans) for r in found] == [0, 20_000, mails[:2000].count("@")]
    masked = personal_data.masked(documents).orderBy("doc_id").collect()
    assert masked[0].text == numbers
    assert masked[1].text.count("[email]") == len(found[1].spans) and "@" not in masked[1].text


def test_labelers_that_agree_are_trusted():
    votes = {(1, 1, 1): 50, (1, 1, -1): 30, (-1, 0, 0): 60, (-1, 1, 1): 5, (-1, 0, -1): 20}
    real = personal_data.learn_reliability(votes)
    assert real[1, 1, 1] > 0.9 and real[-1, 1, 1] > 0.9 and real[-1, 0, 0] < 0.1


def test_languages(spark, odd_documents, no_documents):
    samples = {"en": "the house and the garden are old", "de": "das haus und der garten sind alt"}
    taught = [r for k, t in samples.items() for r in rows(*[t] * 5, lang=k)]
    model = language.learn_languages(spark.createDataFrame(taught, SCHEMA))
    texts = ["The garden", "gartenhaus!", "123 ½ --", None, ""]
    found = language.with_language(spark.createDataFrame(rows(*texts), SCHEMA), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.with_language(odd_documents, model).count() == len(ODD)
    untaught = language.learn_languages(no_documents)
    assert {r.lang_pred for r in language.with_language(odd_documents, untaught).collect()} == {"und"}


def test_samples_are_never_empty_at_any_size():
    for count in (1, 2000, 3 * 10**9, 10**13):
        limit = hash_limit(2000, count)
        assert 0 < limit < 1 << 63
        assert count <= 2000 or abs(limit / 2**63 * count - 2000) < 1


def test_samples_have_the_smallest_hashes(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("en").alias("lang"))
    hashes = documents.select(hash63("doc_id").alias("h"))
    assert hashes.where("h < 0").count() == 0
    assert abs(hashes.where(F.col("h") <= hash_limit(2000, 20_000)).count() - 2000) < 200


def test_languages_without_letters_win_nothing(spark):
    taught = rows(*["the house and the garden"] * 5, lang="en") + rows(*["12 34 ..."] * 5, lang="xx", first=9)
    model = language.learn_languages(spark.createDataFrame(taught, SCHEMA))
    assert model.languages == ["en"]
    # One language has words of one letter only, so it has no long groups.
    taught += rows(*["a b c"] * 5, lang="yy", first=20)
    model = language.learn_languages(spark.createDataFrame(taught, SCHEMA))
    assert language.predict("houses", model, language._Remembered(model))[0] == "en"


def test_chinese_numbers_are_letters(spark):
    model = language.learn_languages(spark.createDataFrame(rows(*["二百 三千"] * 3, lang="zh") + rows("one two", lang="en", first=5), SCHEMA))
    predict = lambda text: language.predict(text, model, language._Remembered(model))[0]
    assert [predict(t) for t in ("二百", "½ ²", "one")] == ["zh", "und", "en"]


@pytest.mark.parametrize("filler", [" ", "#", "*", ".", "-", "\n", " \n", "\t.", "v. "])
def test_long_runs_near_a_licence_are_quick(filler):
    text = "license" + filler * 200_000 + "x\nReleased under the MIT License."
    assert licences.licences_of(licences.sentence_ids(text)) == ["MIT"]


def test_more_licences_by_text_and_name():
    expected = {
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:": ["Zlib"],
        "Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission is hereby granted, free of charge, to any person or "
        "organization obtaining a copy of the software and accompanying documentation covered by this license": ["BSL-1.0"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "Licensed under the EUPL, Version 1.2 only.": ["EUPL-1.2"],
        "Released under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "Distributed under Creative Commons Zero v1.0 Universal": ["CC0-1.0"],
    }
    assert {text: licences.licences_of(licences.sentence_ids(text)) for text in expected} == expected


def test_licences(spark, odd_documents):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\n* Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.\n* Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution."
    )
    texts = [bsd, "Intro\nReleased under the MIT License.\nMore. Licensed under CC BY-NC 4.0.", "A driving license.", None]
    found = licences.with_licences(spark.createDataFrame(rows(*texts), SCHEMA)).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["BSD-2-Clause"], ["MIT", "CC-BY-NC-4.0"], [], []]
    assert licences.with_licences(odd_documents).count() == len(ODD)


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
GNU = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version."""
# The official wording of each licence or of its notice.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """3. Neither the name of the University nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.""",
    "BSD-4-Clause": BSD + """3. All advertising materials mentioning features or use of this software must display the following
   acknowledgement: This product includes software developed by the organization.
4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "GPL-2.0-or-later": GNU.format(";", ";", 2),
    "GPL-3.0-or-later": GNU.format(":", ",", 3),
    "LGPL-2.1-or-later": GNU.format(";", ";", 2.1).replace("General", "Lesser General"),
    "AGPL-3.0-or-later": GNU.format(":", ",", 3).replace("General", "Affero General"),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
}


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// "])
@pytest.mark.parametrize("name", NOTICES)
def test_official_notices_are_recognised_in_text_and_comments(name, mark):
    lines = ["Copyright (c) 2020 The Authors", "", *NOTICES[name].split("\n"), "", "Other words follow"]
    text = "\n".join((mark + line).rstrip() for line in lines)
    assert licences.licences_of(licences.sentence_ids(text)) == [name]


def test_every_licence_is_recognised_by_its_identifier():
    for name in {name for name, _ in licences.RULES}:
        if name != "BSD-4-Clause":  # known by its text alone
            assert licences.licences_of(licences.sentence_ids(f"// SPDX-License-Identifier: {name}\nint x;")) == [name]


def test_licences_named_in_a_sentence():
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "It is not licensed under the MIT License.": [],
    }
    assert {text: licences.licences_of(licences.sentence_ids(text)) for text in expected} == expected


def test_fingerprints_against_the_next_document(spark, odd_documents, no_documents):
    unique = [r for r in ODD if r[2]]
    found = spot_signatures.compare_with_next(spark.createDataFrame(unique, SCHEMA)).orderBy(F.desc("doc_id")).collect()
    texts = [r[1] or "" for r in sorted(unique, reverse=True)]
    for i, row in enumerate(found):
        own, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next == spot_signatures.likeness(*map(spot_signatures.signatures, (own, following)))
    assert spot_signatures.compare_with_next(odd_documents).count() == len(ODD)
    assert spot_signatures.compare_with_next(no_documents).count() == 0


def test_a_list_with_one_common_word_has_signatures_everywhere():
    words = [f"item{i}" for i in range(120)]
    menu = words[:90] + ["the"] + words[90:]
    own = spot_signatures.signatures(" ".join(menu))
    assert len(own) > 100
    other_half = spot_signatures.signatures(" ".join(menu[:60] + [f"other{i}" for i in range(60)]))
    assert spot_signatures.likeness(own, other_half) == pytest.approx(1 / 3, abs=0.05)
    changed = spot_signatures.signatures(" ".join(["new"] + menu[1:]))
    assert 0.9 < spot_signatures.likeness(own, changed) < 1


def test_similar_fingerprints_match_comparing_all_pairs(spark):
    draw = np.random.default_rng(2)
    sets = []
    for _ in range(15):
        base = draw.choice(3000, int(draw.integers(5, 60)), replace=False)
        sets += [np.unique(np.append(base[k:], draw.integers(3000, size=k))) for k in range(4)]
    prints = {s.astype(">u4").tobytes().hex(): s for s in sets}
    expected = {
        tuple(sorted((a, b))) for a, x in prints.items() for b, y in prints.items()
        if a < b and spot_signatures.likeness(x, y) >= 0.8
    }
    found = spot_signatures.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint string"))
    assert {tuple(sorted((r.a, r.b))) for r in found.collect()} == expected and expected
