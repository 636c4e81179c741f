"""Personal data in texts: strict patterns, and boosted trees over high-recall candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Generators propose many more spans, overlapping ones too. Gradient-boosted trees learn from
the texts themselves what personal data looks like by format and context. Strict matches
are examples of it. Counterexamples are numbers that a check rules out: wrong check digits
and lengths, dates, what a word before them names as an order or article number, and
parts of longer strings. A candidate that is neither is selected if it scores above a
threshold calibrated for its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.store import keep

KINDS = ("email", "ip", "card", "phone")
# Each pattern takes a run of characters at once, whether or not the rest follows, so that the time grows with the
# length of the text alone. Where there is a group, only matches that fill it count.
STRICT = tuple(map(re.compile, (
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
    r"[0-9]++((?:\.[0-9]++){3})?",
    r"([0-9](?:[\x20-]?[0-9])+)",
    r"(\+[0-9][\x20().0-9-]+[0-9])",
)))
# Words before a number that say what it is instead.
OTHER_NUMBERS = ("article", "batch", "case", "code", "id", "invoice", "isbn", "issn", "item", "model", "no", "nr", "number", "order",
                 "parcel", "part", "ref", "reference", "serial", "sku", "ticket", "tracking", "version")
# The trees are fitted on at most this many examples, those with the smallest hash.
MOST_EXAMPLES = 20_000
# At most this share of held-out counterexamples may score above a threshold.
FALSE_ALARMS = 0.005

_ANY = re.compile(r"[0-9@]|[(\[]\s?at\s?[)\]]")
_AT = r"(?:@|\s?[(\[]\s?at\s?[)\]]\s?)"
_ADDRESS = re.compile(rf"[\w.%+-]++(?:(?={_AT}([\w-]+(?:\.[\w-]+)*)))?")
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9])*")
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(r"(?:19|20)\d\d([-./]?)[01]\d\1[0-3]\d|[0-3]?\d([-./])[0-3]?\d\2(?:19|20)\d\d")
_NAMED = re.compile(rf"\b(?:{'|'.join(OTHER_NUMBERS)})s?\b[\s.:#]*(?:[a-z]+\b[\s.:#]*)?\Z", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(x * 2 - 9 * (x > 4) for x in values[1::2])) % 10 == 0


def _valid(kind: int, text: str) -> bool:
    if kind == 1:
        return all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in text.split("."))
    digits = "".join(_DIGITS.findall(text)) if kind else ""
    return kind == 0 or (kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits)) or (
        kind == 3 and 9 <= len(digits) <= 15)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each valid strict match, leftmost and not overlapping within a kind."""
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(STRICT) if kind or "@" in text
                  for m in pattern.finditer(text) if m[1] and _valid(kind, m[0]))


def proposals(text: str) -> set[tuple[int, int, int]]:
    """Start, kind and end of everything that might be personal data."""
    out = set()
    if re.search(_AT, text):
        out |= {(m.start(), 0, m.end(1)) for m in _ADDRESS.finditer(text) if m[1]}
    for m in _NUMBER.finditer(text):
        parts = [(m.start(), m.end())]
        if " " in m[0]:
            parts += [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer(r"[^ ]+", m[0])]
        for a, b in parts:
            digits = sum(map(str.isdigit, text[a:b]))
            if text.count(".", a, b) == 3:
                out.add((a, 1, b))
            if digits >= 11:
                out.add((a, 2, b))
            if 7 <= digits <= 15:
                out.add((a, 3, b))
    return out


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of a span and the words before it; nothing that the examples were chosen by."""
    span = text[start:end].lstrip("+")
    groups = _DIGITS.findall(span)
    before = text[max(0, start - 30):start].split()
    return [
        float(kind), float(len(span)), float(sum(map(len, groups))), float(len(groups)), float(max(map(len, groups), default=0)),
        float(min(map(len, groups), default=0)), float("(" in span), float(span.count(".")), float(span.count("-")),
        float(span.count(" ")), float(span.count("@")), float(sum(map(str.isalpha, span))),
        float(len(before[-1]) if before else 0), float(before[-1][-1] in ":=#" if before else 0),
    ]


def label(text: str, start: int, kind: int, end: int, known: set[tuple[int, int, int]]) -> float | None:
    """1 for an example of personal data, 0 for a counterexample, null where nothing tells."""
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum():
        return 0.0
    if (start, kind, end) in known:
        return 1.0
    ruled_out = any((start, k, end) in known for k in range(len(KINDS))) or kind and (
        not _valid(kind, text[start:end]) or _DATE.search(text, start, end) or _NAMED.search(text[max(0, start - 30):start]))
    return 0.0 if ruled_out else None


_SPAN = "struct<start:int,kind:int,end:int>"
_FOUND = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_CANDIDATE = pa.struct([*_FOUND, ("label", pa.float64()), ("features", pa.list_(pa.float32()))])


def _examined(text: str) -> tuple[list[dict], list[dict]]:
    """Strict spans, and candidates with their features and, for examples, their label."""
    if not _ANY.search(text):
        return [], []
    strict = strict_spans(text)
    known, candidates = set(strict), []
    for start, kind, end in sorted(known | proposals(text)):
        example = label(text, start, kind, end, known)
        if example == 0 and (start, kind, end) in known:  # valid, but part of a longer string
            continue
        candidates.append({"start": start, "kind": kind, "end": end, "label": example,
                           "features": features(text, start, kind, end)})
    return [dict(zip(("start", "kind", "end"), x)) for x in strict], candidates


def _scanned(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_examined(x.as_py() or "") for x in batch.column(2)]
            yield pa.record_batch([
                *batch.columns[:2], pa.array([x for x, _ in found], pa.list_(_FOUND)),
                pa.array([x for _, x in found], pa.list_(_CANDIDATE))], ["row", "doc_id", "strict", "candidates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"row long, doc_id {kind}, strict array<{_SPAN}>, candidates array<struct<start:int,kind:int,end:int,"
             "label:double,features:array<float>>>")


def _selected(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    """The candidates without a label that the trees select, with their score."""
    examples = candidates.where("label IS NOT NULL").withColumn("order", F.xxhash64("row", "start", "kind", "end")).withColumn(
        "x", array_to_vector(F.col("features").cast("array<double>")))
    held_out = F.pmod("order", F.lit(5)) == 0
    fitting = keep(spark, examples.where(~held_out).orderBy("order").limit(MOST_EXAMPLES), "examples")
    if fitting.select("label").distinct().count() < 2:  # nothing to tell apart
        return candidates.where("false").withColumn("score", F.lit(0.0))
    model = GBTClassifier(featuresCol="x", labelCol="label", maxIter=10, maxDepth=4, seed=7).fit(fitting)

    def scored(frame: DataFrame) -> DataFrame:
        return model.transform(frame).withColumn("score", F.get(vector_to_array("probability"), 1))

    calibrated = scored(examples.where(held_out & (F.col("label") == 0))).groupBy("kind").agg(
        F.percentile_approx("score", 1 - FALSE_ALARMS).alias("high")).collect()
    thresholds = {k: 0.5 for k in range(len(KINDS))} | {x.kind: max(0.5, x.high) for x in calibrated}
    threshold = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))[F.col("kind")]
    return scored(candidates.where("label IS NULL").withColumn(
        "x", array_to_vector(F.col("features").cast("array<double>")))).where(F.col("score") > threshold)


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, strict, spans`` for every row of ``docs`` (``doc_id`` and ``text``; other columns are ignored).

    Both are arrays of (start, kind, end) in code points, the end exclusive and ``kind`` a
    position in ``KINDS``, sorted by start and kind. ``strict`` has the valid pattern matches;
    ``spans`` adds the selected candidates, none of which overlaps another span. Empty and
    null texts have none. If the texts hold no examples to learn from, nothing is added.
    """
    scanned = keep(spark, _scanned(docs), "scanned")
    candidates = scanned.where("size(candidates) > 0").select("row", "strict", F.explode("candidates").alias("c")).select(
        "row", "strict", "c.*")
    free = _selected(spark, candidates).where(
        "NOT exists(strict, x -> x.start < end AND start < x.end)")
    # At most the candidates of one text are gathered. Better scores take their place first.
    added = free.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("score", "start", "kind", "end")), False).alias("free"))
    chosen = F.aggregate(
        "free", F.array().cast(f"array<{_SPAN}>"),
        lambda taken, x: F.when(F.exists(taken, lambda t: (t.start < x.end) & (x.start < t.end)), taken).otherwise(
            F.concat(taken, F.array(F.struct(x.start.alias("start"), x.kind.alias("kind"), x.end.alias("end"))))))
    return scanned.select("row", "doc_id", "strict").join(added.select("row", chosen.alias("added")), "row", "left").select(
        "doc_id", "strict", F.array_sort(F.concat("strict", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(x) for x in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x.kind), x.start.cast("string"), x.end.cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    names = F.array(*(F.lit(f"<{x}>") for x in KINDS))
    state = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, x: F.when(x.start < done.at, done).otherwise(F.struct(x.end.alias("at"), F.concat(
            done.out, F.substring(text, done.at + 1, x.start - done.at), F.get(names, x.kind)).alias("out"))))
    return F.concat(state.out, F.substring(text, state.at + 1, F.length(text)))
