"""Repeated lines, repeated words and conversation repair, on small tables made up for these tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartflow.llm import conversation_repair, queries, repeated_lines, word_runs

BLANKS = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, line long, row string, keep string, n_lines string, runs string, found string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "a", None, "b", "c", "d") for i, t in texts], SCHEMA)


def key(line):
    return line.strip(BLANKS).translate(ASCII_LOWER)


def plainly_kept(texts, min_chars, min_documents):
    """Kept text and lost lines of every document, from a dictionary of all lines."""
    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        gone = lambda x: len(key(x)) >= min_chars and len(holders[key(x)]) >= min_documents and max(holders[key(x)]) != doc_id
        kept = [x for x in lines if doc_id is None or not gone(x)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def some_lines(draw, pool, n):
    return "\n".join(draw.choice(["", " ", "\t"]) + draw.choice([str.upper, str])(draw.choice(pool)) for _ in range(n))


def test_repeated_lines_match_a_plain_version(spark):
    draw = random.Random(5)
    pool = ["x", "", "ÄÖ über 漢字 𝒳", "é" * 10, *(f"line number {i}" for i in range(60))]
    texts = [(i, some_lines(draw, pool, draw.randint(0, 30))) for i in range(60)]
    # A null and an empty text, one document twice, one id with two texts, rows without id, and a very long text.
    texts += [(70, None), (71, ""), texts[3], (5, some_lines(draw, pool, 9)), (None, "line number 1\nline number 1"), (None, None)]
    texts += [(72, some_lines(draw, pool, 5000))]
    got = repeated_lines.without_repeated_lines(documents(spark, texts), min_chars=10, min_documents=3)
    assert got.columns == ["doc_id", "line", "row", "keep", "runs", "found", "text", "n_lines", "n_dropped"]
    rows = [tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(rows, key=repr) == plainly_kept(texts, 10, 3)


def test_rare_lines_are_found_without_the_list_of_common_ones(spark, monkeypatch):
    """With room for one common line, nearly all go through the sorted ranges."""
    monkeypatch.setattr(repeated_lines, "COMMON_LINES", 1)
    draw = random.Random(6)
    texts = [(i, some_lines(draw, [f"line number {i}" for i in range(40)], 12)) for i in range(50)]
    got = repeated_lines.without_repeated_lines(documents(spark, texts), min_chars=10, min_documents=5)
    assert sorted((tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr) == plainly_kept(texts, 10, 5)


def test_bitmaps_only_list_words_with_lost_lines(spark):
    texts = [(i, "\n".join(["short"] * 130 + ["a line that all have"])) for i in range(3)]
    got = repeated_lines.line_bitmaps(documents(spark, texts), min_chars=10, min_documents=3).select("doc_id", "keep").collect()
    assert sorted((r.doc_id, [tuple(w) for w in r.keep]) for r in got) == [(0, [(2, ~4)]), (1, [(2, ~4)])]


@pytest.mark.parametrize("operator", [repeated_lines.without_repeated_lines, word_runs.with_word_runs])
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def plain_runs(words):
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.add((start, length, q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts_with_runs():
    draw = random.Random(7)
    texts = []
    for _ in range(600):
        letters = "abcde"[: draw.choice([1, 2, 2, 3, 5])]
        words = [draw.choice(letters) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            period = [draw.choice(letters) for _ in range(draw.randint(1, 12))]
            at = draw.randint(0, len(words))
            words[at:at] = (period * 8)[: draw.randint(3 * len(period), 8 * len(period))]
        texts.append(words)
    return texts


@pytest.mark.parametrize("hash_prime", [word_runs.HASH_PRIME, 7])  # with 7, most comparisons by hash are wrong
def test_runs_match_a_plain_search(monkeypatch, hash_prime):
    monkeypatch.setattr(word_runs, "HASH_PRIME", hash_prime)
    texts = texts_with_runs()
    assert word_runs.runs_of(texts, 6, 4) == [plain_runs(t) for t in texts]


def test_long_texts_with_many_repeats_are_quick():
    texts = [["a"] * 200_000, (["a"] * 999 + ["b"]) * 200]
    one, many = word_runs.runs_of(texts, 6, 4)
    assert one == [(0, 200_000, 1)] and (0, 200_000, 1000) in many and len(many) == 201


def test_odd_texts_have_runs_too(spark):
    texts = [(1, None), (2, ""), (3, " \n "), (4, "so " * 9), (4, "so " * 9), (None, "é 漢 " * 5 + "end"), (5, "a b c")]
    got = word_runs.with_word_runs(documents(spark, texts))
    assert got.columns == ["doc_id", "text", "line", "row", "keep", "n_lines", "found", "n_words", "runs", "collapsed"]
    rows = sorted((tuple(r) for r in got.select("doc_id", "n_words", "runs", "collapsed").collect()), key=repr)
    assert rows == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 9, [(0, 9, 1)], "so"), (4, 9, [(0, 9, 1)], "so"),
        (None, 11, [(0, 10, 2)], "é 漢 end"), (5, 3, [], "a b c"),
    ], key=repr)


def test_digest_names_the_run_with_most_periods(spark):
    text = "x y " * 4 + "z " + "a b c " * 5 + "z " + "a b " * 5
    got = queries.word_run_digests(documents(spark, [(1, text), (2, "x")])).orderBy("doc_id").collect()
    assert tuple(got[0])[:6] == (1, 3, 9, 15, 3, 5000)  # five periods, and first of the two that have five
    assert tuple(got[1])[:6] == (2, 0, None, None, None, None)


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, place int")


# Made-up chat turns: sound, damaged, without ids or numbers, and with repeated rows.
CHATS = [
    (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hello."),
    (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "Because"),
    (3, 0, "assistant", "Yes."), (4, 0, None, None), (4, None, "user", "  \n"), (5, 7, "user", "A."), (5, 7, "user", "A."),
    (None, 0, "user", "Hi!"), (6, 0, "tool", "Done."), (6, 1, "assistant", "Fine."),
]


def test_repairs_of_made_up_chats(spark):
    got = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.repair_reports(turns(spark, CHATS)).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 1, 1, 4, "KKDK"),
        3: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 2, 0, 0, 1, 6, "DD"),
        5: (0, 0, 1, 0, 1, 5, "KDI"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        6: (0, 0, 0, 0, 1, 2, "RK"),
    }


def test_repaired_turns_alternate(spark):
    rows = conversation_repair.repaired_turns(turns(spark, CHATS)).where("edit <> 'D'").orderBy("conv_id", "place").collect()
    left = defaultdict(list)
    for r in rows:
        left[r.conv_id].append((r.role, r.text))
    assert left[2] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because")]
    assert left[3] == [("user", ""), ("assistant", "Yes.")]
    assert 4 not in left
    assert left[6] == [("user", "Done."), ("assistant", "Fine.")]


def test_no_conversations(spark):
    assert conversation_repair.repair_reports(turns(spark, [])).count() == 0


@pytest.mark.parametrize("roles", [["user"], ["system"], ["assistant", "user"], ["user", "assistant"]])
def test_long_conversations_are_quick(roles):
    edits = []
    repair = conversation_repair.Repair(lambda kind, role, text: edits.append((kind, role)))
    for i in range(50_000):
        repair.add(roles[i % len(roles)], "x", "")
    assert repair.finish() <= 50_000 * 3
    left = [role for kind, role in edits if kind != "D"]
    left = left[left[:1] == ["system"] :]
    assert left == ["user", "assistant"] * (len(left) // 2)


def test_settled_edits_leave_memory():
    """Of 20,000 sound turns, all but the last few have been emitted, and nothing refers to them any more."""
    emitted = []
    repair = conversation_repair.Repair(lambda kind, role, text: emitted.append(kind))
    for i in range(20_000):
        repair.add(["user", "assistant"][i % 2], "x", "")
    assert len(emitted) > 19_990
    reached, waiting = set(), [repair.root, *(edit for _, edit in repair.survivors.values())]
    while waiting:
        edit = waiting.pop()
        if edit not in reached:
            reached.add(edit)
            waiting += [x for x in (edit.before, edit.far, *edit.after) if x]
    assert len(reached) < 500
