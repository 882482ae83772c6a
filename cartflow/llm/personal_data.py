"""Personal data in texts, found by weak supervision, with DataFrame functions only.

Patterns propose spans of four kinds: e-mail addresses, IP addresses, payment
card numbers and phone numbers.  Spans of the strict patterns are always kept.
Spans of looser patterns (addresses with "at" and "dot" written out, local phone
numbers, short card numbers, long IP addresses) are kept if a classifier finds
them likely.

Nobody labels the spans.  Instead, labelers vote on each: one for strict shapes, one
by lists of known endings and prefixes (gazetteer), and one by the words in front
of it (context).  Expectation-maximisation over the counts of the different votes
estimates how far each labeler can be trusted and how likely each span is real;
a logistic classifier then learns this from the votes and the span's surroundings.
Only the counts leave the cluster: one row per different combination of votes,
a few hundred at most.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.storage import new_folder

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "[A-Za-z0-9._%+-]"
# A run is only tried from its start (or from the end of the last match), and no run is given back,
# so that one very long run costs no more than its length.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9] ?-?)[0-9]{4}[ -]?[0-9]{4,6}[ -]?[0-9]{4,5}(?![ -]?[0-9])",
    "phone": r"(?<![0-9+.-] ?\(?)\(?[0-9]{3}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
}
# A cheap sign without which neither pattern of a kind can match.
NEEDS = {"email": "@|[(\\[]at[)\\]]", "ip": "[0-9][.:]|[A-Fa-f]:", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": "\\+[0-9]|[0-9]{3}"}
GAZETTEER = {
    "email": r"(?i)[. ]?(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(\+(1|33|34|44|49|39|31|41|43)|\()",
}
FOR_IT = r"(?i)\b(e-?mail|mail|contact|write|phone|tel|call|fax|mobile|card|visa|ip|host|server|correo|courriel|telefon|karte|carte|tarjeta)\b"
AGAINST_IT = r"(?i)\b(version|isbn|issn|order|invoice|serial|section|page|part|no|nr|id)\b"
CONTEXT = 30
SPAN = "struct<kind:int,start:int,end:int,found:string,before:string,after:string>"
# Long lists are gone through in parts of this many entries.
LIST_PART = 128
# Texts are cut into blocks of this many characters where parts of them are looked up by place.
BLOCK = 1024
LABELERS = ["shape", "gazetteer", "context"]
FEATURES = ["kind", "gazetteer", "context", "apart"]


def _luhn(digits: Column) -> Column:
    """True if the check digit fits: every second digit from the right counts double, less 9 if above 9."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _holds(kind: str, found: Column, strict: bool) -> Column:
    """Whether a match of a kind's pattern has valid numbers."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip" and strict:
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        fits = F.length(digits).between(16, 19) if strict else F.length(digits).between(13, 15)
        return F.when(fits, _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, all earlier ones combined, starting from 0.

    A list that grows inside ``aggregate`` is copied at every step.  Here, each value adds up the
    full parts before its own, and the values before it in its part.
    """
    total = lambda some: F.aggregate(some, F.lit(0), combine)
    part_of = lambda i: F.floor(i / LIST_PART).cast("int")

    def within_parts(values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), part_of(F.size(values))), lambda c: total(F.slice(values, c * LIST_PART + 1, LIST_PART)))
        before = _with(parts, lambda parts: F.transform(parts, lambda _, c: total(F.slice(parts, F.lit(1), c))))
        own = lambda i: total(F.slice(values, part_of(i) * LIST_PART + 1, i % LIST_PART))
        return _with(before, lambda before: F.transform(values, lambda _, i: combine(F.get(before, part_of(i)), own(i))))

    return _with(values, within_parts)


def _matches(text: Column, kind: str, strict: bool) -> Column:
    """Valid matches of one pattern, in order, with the text around them; places count code points.

    The text between the matches gives their places: ``split`` returns it for the same pattern.
    """
    pattern = F.lit((STRICT if strict else LOOSE)[kind])
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")
    )
    none = F.array().cast(f"array<{SPAN}>")
    size = lambda part: F.length(part["between"]) + F.coalesce(F.length(part["found"]), F.lit(0))

    def placed(parts: Column, valid: Column) -> Column:
        def span(i: Column, places: Column) -> Column:
            part = F.get(parts, i)
            start = F.get(places, i) + F.length(part["between"])
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (start + F.length(part["found"])).alias("end"),
                part["found"].alias("found"), F.right(part["between"], F.lit(CONTEXT)).alias("before"),
                F.left(F.get(parts, i + 1)["between"], F.lit(1)).alias("after"),
            )

        places = _before_each(F.transform(parts, size), lambda a, b: a + b)
        return _with(places, lambda places: F.transform(valid, lambda i: span(i, places)))

    def spans(parts: Column) -> Column:
        holds = lambda part: part["found"].isNotNull() & _holds(kind, part["found"], strict)
        valid = F.filter(F.transform(parts, lambda part, i: F.when(holds(part), i)), lambda i: i.isNotNull())
        return _with(valid, lambda valid: F.when(F.size(valid) > 0, placed(parts, valid)).otherwise(none))

    return F.when(text.rlike(NEEDS[kind]), _with(parts, spans)).otherwise(none)


def _apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that touch none of ``others``, which are first looked at in parts."""
    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def bounds(part: Column) -> Column:
        start, end = F.transform(part, lambda s: s["start"]), F.transform(part, lambda s: s["end"])
        return F.struct(F.array_min(start).alias("start"), F.array_max(end).alias("end"), part.alias("spans"))

    def free(others: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(others) - 1) / LIST_PART).cast("int")), lambda c: _with(
            F.slice(others, c * LIST_PART + 1, LIST_PART), bounds
        ))
        near = lambda s, part: F.when(touch(s, part), F.exists(part["spans"], lambda other: touch(s, other))).otherwise(False)
        return _with(parts, lambda parts: F.filter(spans, lambda s: ~F.exists(parts, lambda part: near(s, part))))

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), _with(others, free)).otherwise(spans)


def _candidates(documents: DataFrame) -> DataFrame:
    """(row, base, more): every row with its strict spans, and the loose ones that touch none of them.

    They are written once, since the classifier learns from all of them before any is judged.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = documents.select(F.struct(*documents.columns).alias("row"))
    found = found.select("row", *[
        F.concat(*[_matches(text, kind, strict) for kind in KINDS]).alias(name) for name, strict in (("base", True), ("more", False))
    ])
    folder = new_folder(documents.sparkSession, "personal-data")
    found.withColumn("more", _apart_from(F.col("more"), F.col("base"))).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _features(span: Column, shape: int) -> dict[str, Column]:
    """What the labelers say of a span (1 for, 0 against, -1 nothing), and whether it stands apart from other words."""
    patterns = F.array(*[F.lit(GAZETTEER[k]) for k in KINDS])
    known = F.regexp_like(span["found"], F.element_at(patterns, span["kind"] + 1))
    before = span["before"]
    return {
        "kind": span["kind"],
        "shape": F.lit(shape),
        "gazetteer": known.cast("int"),
        "context": F.when(before.rlike(FOR_IT), 1).when(before.rlike(AGAINST_IT), 0).otherwise(-1),
        "apart": (~before.rlike(r"[\p{L}0-9_=/]$") & ~span["after"].rlike(r"[\p{L}0-9_=/]")).cast("int"),
    }


def learn_reliability(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Chance that a span with given votes is real, by expectation-maximisation over counted ``votes``.

    It starts from the share of labelers that vote for a span.  Counts are
    smoothed, so a labeler that never speaks changes nothing.
    """
    real = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x >= 0 for x in v)) for v in votes}
    for _ in range(rounds):
        said = [defaultdict(lambda: [1.0, 1.0]) for _ in LABELERS]
        total = [1.0, 1.0]
        for v, n in votes.items():
            for label, share in ((1, real[v]), (0, 1 - real[v])):
                total[label] += n * share
                for labeler, vote in enumerate(v):
                    if vote >= 0:
                        said[labeler][vote][label] += n * share
        for v in votes:
            odds = math.log(total[1] / total[0])
            for labeler, vote in enumerate(v):
                if vote >= 0:
                    every = [sum(counts[label] for counts in said[labeler].values()) for label in (0, 1)]
                    odds += math.log(said[labeler][vote][1] / every[1]) - math.log(said[labeler][vote][0] / every[0])
            real[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return real


def learn_classifier(rows: list[tuple[tuple[int, ...], int, float]], rounds: int = 300) -> dict[tuple[int, int], float]:
    """Logistic weights of (feature, value) from rows of (features, count, chance of being real)."""
    weights: dict[tuple[int, int], float] = defaultdict(float)
    total = sum(n for _, n, _ in rows) or 1
    for _ in range(rounds):
        slope: dict[tuple[int, int], float] = defaultdict(float)
        for features, n, chance in rows:
            guess = 1 / (1 + math.exp(-sum(weights[x] for x in enumerate(features))))
            for x in enumerate(features):
                slope[x] += n / total * (chance - guess)
        for x, s in slope.items():
            weights[x] += 2.0 * s
    return dict(weights)


def _fit(candidates: DataFrame) -> dict[tuple[int, int], float]:
    """Classifier weights learnt from all spans of all documents."""

    def exploded(column: str, shape: int) -> DataFrame:
        spans = candidates.select(F.explode(column).alias("span"))
        return spans.select(*[c.alias(n) for n, c in _features(F.col("span"), shape).items()])

    counted = exploded("base", 1).unionAll(exploded("more", -1)).groupBy("shape", *FEATURES).count().collect()
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for row in counted:
        votes[tuple(row[k] for k in LABELERS)] += row["count"]
    real = learn_reliability(votes)
    return learn_classifier(
        [(tuple(row[k] for k in FEATURES), row["count"], real[tuple(row[k] for k in LABELERS)]) for row in counted]
    )


def _found(documents: DataFrame) -> DataFrame:
    """(row, base_spans, spans) of every row; see ``with_personal_data``."""
    candidates = _candidates(documents)
    weights = _fit(candidates)

    def likely(span: Column) -> Column:
        values = _features(span, -1)
        total = F.lit(0.0)
        for i, name in enumerate(FEATURES):
            for (feature, value), weight in weights.items():
                if feature == i:
                    total = total + F.when(values[name] == value, weight).otherwise(0.0)
        return total > 0

    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    base, added = F.transform("base", plain), F.transform(F.filter("more", likely), plain)
    spans = F.when(F.size("more") > 0, F.array_sort(F.concat(base, added))).otherwise(base)
    return candidates.select("row", base.alias("base_spans"), spans.alias("spans"))


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``documents`` (…, text): lists of (kind, start, end).

    ``kind`` is a place in KINDS, ``start`` and ``end`` count code points from
    0, ``end`` is exclusive; both lists go by kind and then by start.
    ``spans`` has all base spans and the likely ones among the others.  Null
    and empty texts have none.  Columns of these names are replaced.
    """
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("base_spans", "spans")]
    return _found(documents).select(*kept, "base_spans", "spans")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with ``[email]``, ``[ip]``, ``[card]`` or ``[phone]`` in place of each span.

    Of overlapping spans, the first replaces its part and the rest of the
    other is removed with it.  Texts without spans, null included, stay as they are.
    """
    names = F.array(*map(F.lit, KINDS))
    has_spans = F.size("spans") > 0
    blocks = F.when(has_spans, F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    found = _found(documents).select("row", "spans", blocks.alias("blocks"), F.array_max(F.transform("spans", lambda s: s["end"])).alias("last"))

    def between(start: Column, end: Column) -> Column:
        """Part of the text, taken from the few blocks that hold it."""
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice("blocks", first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))

    def mask(span: Column, at: Column) -> Column:
        """The text since the last span and the name of this one; nothing if it begins inside an earlier one."""
        name = F.concat(F.lit("["), F.element_at(names, span["kind"] + 1), F.lit("]"))
        return F.when(span["start"] >= at, F.concat(between(at, span["start"]), name)).otherwise("")

    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    parts = _with(by_place, lambda spans: _with(
        _before_each(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)),
        lambda ends: F.array_join(F.transform(spans, lambda s, i: mask(s, F.get(ends, i))), ""),
    ))
    text = F.when(has_spans, F.concat(parts, between(F.col("last"), F.length("row.text")))).otherwise(F.col("row.text"))
    return found.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
