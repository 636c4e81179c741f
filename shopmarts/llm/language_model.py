"""Log-probabilities of texts under a hashed maximum-entropy model.

A token's probability is that of its class given the words before it, times that of the
token within its class. The class softmax has one weight vector per hashed feature: the
last word, the two last words, and the words two and three places back. Tasks run gradient
updates over their own texts; after each round their weights are averaged. Within a class,
every word pair that the training part repeats has a weight of its own. Token counts
cover the whole training part: frequent tokens are looked up from a bounded broadcast
list, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.store import keep
from shopmarts.llm.successors import MOST_WORDS, PART_PAIRS, dealt, find, fit_pairs, pair_keys, pair_scores
from shopmarts.llm.wordhash import mix, per_text, slices, text_bytes, words

CLASSES = 64
FREQUENT_CLASSES = 31  # as many of the most frequent words have a class of their own
FEATURES = 4
BUCKETS = 4096
ROUNDS = 3
STEP_TOKENS = 16384
SHORT_GROUP = 8
# Tokens whose counts every executor holds, 16 bytes each.
MOST_FREQUENT = 500_000
# Word pairs whose weights every executor holds, 12 bytes each.
MOST_COMMON_PAIRS = 500_000
END = np.uint64(0x0123456789ABCDEF)
_START = np.uint64(0x5BD1E995)


@dataclass
class LanguageModel:
    """Counts and classes of the frequent tokens, class totals, class weights and the weights of word pairs."""

    tokens: int  # N
    distinct: int  # V
    unseen: float  # probability of a token that training never saw
    frequent: np.ndarray  # sorted token hashes
    counts: np.ndarray
    own_class: np.ndarray  # sorted hashes of the words with a class of their own
    class_tokens: np.ndarray
    weights: np.ndarray
    word_classes: np.ndarray  # of the frequent tokens
    parts: int = 1  # of the table of word pairs
    pairs: DataFrame | None = None
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted keys of common pairs
    common_weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))


def tokenised(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each token, the end token of each text included, and each text's bounds."""
    data, offsets = text_bytes(column)
    starts, ends, hashes = words(data, offsets)
    ending = np.zeros(len(ends), np.uint64)
    for k in (1, 2, 3):
        ending = ending * np.uint64(256) + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)] | 32, 0).astype(np.uint64)
    free = CLASSES - 1 - FREQUENT_CLASSES
    ending = (1 + FREQUENT_CLASSES + (mix(ending) % np.uint64(free))).astype(np.int16)
    bounds = per_text(starts, offsets)
    return (np.insert(hashes, bounds[1:], END), np.insert(ending, bounds[1:], 0), bounds + np.arange(len(bounds)))


def _classes(model: LanguageModel, hashes: np.ndarray, ending: np.ndarray) -> np.ndarray:
    if not len(model.own_class):
        return ending
    at = np.minimum(np.searchsorted(model.own_class, hashes), len(model.own_class) - 1)
    return np.where(model.own_class[at] == hashes, at + 1, ending)


def _features(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row per token with the weight rows of its features."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = []
    for k in (1, 2, 3):
        moved = np.concatenate((np.full(min(k, len(hashes)), _START), hashes[:-k] if k < len(hashes) else hashes[:0]))
        before.append(np.where(place >= k, moved, _START))
    parts = (before[0], mix(before[0] * np.uint64(3) + before[1]), before[1], before[2])
    return np.stack([(mix(x + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int64) + k * BUCKETS
                     for k, x in enumerate(parts)], axis=1)


def _pairs(hashes: np.ndarray, classes: np.ndarray, bounds: np.ndarray,
           word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and pair keys of the tokens that share their class with others."""
    before = np.concatenate(([_START], hashes[:-1]))[:len(hashes)]
    before[bounds[:-1]] = _START
    places = np.flatnonzero(classes > FREQUENT_CLASSES)
    return places, pair_keys(before[places], word[places], classes[places])


def _numbers(model: LanguageModel, hashes: np.ndarray) -> np.ndarray:
    """Each token's place in the list of frequent tokens, or -1."""
    if not len(model.frequent):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(model.frequent, hashes), len(model.frequent) - 1)
    return np.where(model.frequent[at] == hashes, at, -1)


def _class_probabilities(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features[:, 0]]
    for k in range(1, FEATURES):
        scores += weights[features[:, k]]
    scores += bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _bias(model: LanguageModel) -> np.ndarray:
    return np.log(np.maximum(model.class_tokens, 0.5) / model.tokens).astype(np.float32)


def _counted(docs: DataFrame) -> DataFrame:
    """How often each token occurs; each task adds up its own texts first."""
    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        hashes, classes, counts = (np.concatenate(x) for x in zip(*parts))
        unique, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        return unique, classes[first], np.bincount(place, counts).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(part: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(part[0].view(np.int64)), pa.array(part[1]), pa.array(part[2])],
                                   ["token", "class", "n"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, ending, _ = tokenised(batch.column(0)[a:b])
                held.append(merged([(hashes, ending, np.ones(len(hashes), np.int64))]))
                if sum(len(x[0]) for x in held) > 2_000_000:
                    held = [merged(held)]
                    if len(held[0][0]) > 1_000_000:
                        yield row(held.pop())
        if held:
            yield row(merged(held))

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "token long, class short, n long").groupBy(
        "token").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> pa.Table:
    """The tokens from the lowest count on that at most ``most`` tokens reach."""
    least, reached = None, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        reached += row["count"]
        if reached > most:
            break
        least = row["n"]
    return counts.where(F.col("n") >= F.lit(least)).toArrow()


def group_sums(values: np.ndarray, order: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The sum of each group of rows: ``n`` rows each, whose places stand in ``order`` from ``first`` on.

    Most groups are short, so the groups' first rows are added up at once, then their second
    ones and so on; only long groups are summed one by one.
    """
    total = values[order[first]]
    short = np.flatnonzero((n > 1) & (n <= SHORT_GROUP))
    for k in range(1, SHORT_GROUP):
        total[short] += values[order[first[short] + k]]
        short = short[n[short] > k + 1]
    for i in np.flatnonzero(n > SHORT_GROUP):
        total[i] = values[order[first[i]:first[i] + n[i]]].sum(axis=0)
    return total


def _round(spark: SparkSession, docs: DataFrame, model: LanguageModel, rate: float) -> np.ndarray:
    """Weights after every task has updated its own copy with its texts, averaged by tokens seen."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, bias, seen = model.weights.copy(), _bias(model), 0
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, ending, bounds = tokenised(batch.column(0)[a:b])
                classes, features = _classes(model, hashes, ending), _features(hashes, bounds)
                for at in range(0, len(hashes), STEP_TOKENS):
                    some, right = features[at:at + STEP_TOKENS], classes[at:at + STEP_TOKENS]
                    error = -_class_probabilities(weights, bias, some)
                    error[np.arange(len(right)), right] += 1
                    for k in range(FEATURES):
                        order = np.argsort(some[:, k].astype(np.uint16), kind="stable")
                        rows = some[order, k]
                        first = np.flatnonzero(np.diff(rows, prepend=-1))
                        n = np.diff(first, append=len(rows))
                        weights[rows[first]] += (rate / (n + 2))[:, None] * group_sums(error, order, first, n)
                seen += len(hashes)
        if seen:
            for k in range(FEATURES):
                part = weights[k * BUCKETS:(k + 1) * BUCKETS].astype(np.float16)
                yield pa.record_batch([pa.array([k], pa.int32()), pa.array([seen], pa.int64()), pa.array([part.tobytes()])],
                                      ["part", "seen", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for k, seen, part in zip(*(x.to_pylist() for x in batch.columns)):
                total = totals.setdefault(k, [0, 0.0])
                total[0] += seen
                total[1] = total[1] + seen * np.frombuffer(part, np.float16).astype(np.float32)
        for k, (seen, total) in totals.items():
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([seen], pa.int64()),
                                   pa.array([(total / seen).astype(np.float16).tobytes()])], ["part", "seen", "weights"])

    schema = "part int, seen long, weights binary"
    updated = docs.select(F.col("text").cast("string")).mapInArrow(run, schema)
    # Averaged in two steps, so that no task reads the weights of all others.
    for keys in (["part", F.pmod(F.xxhash64("weights"), F.lit(8))], ["part"]):
        updated = updated.repartition(*keys).mapInArrow(average, schema)
    out = model.weights.copy()
    for row in updated.collect():
        out[row.part * BUCKETS:(row.part + 1) * BUCKETS] = np.frombuffer(row.weights, np.float16).reshape(BUCKETS, CLASSES)
    return out


def _with_pairs(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> LanguageModel:
    """The model with a weight for each word pair that occurs more than once."""
    parts = 1 + model.tokens // PART_PAIRS
    shared = spark.sparkContext.broadcast(replace(model, weights=np.zeros(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            found = [(part, keys[x].tobytes(), n[x].astype(np.uint32).tobytes()) for part, x in dealt(keys, model.word_classes, parts)]
            return pa.record_batch([pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                   ["part", "pairs", "counts"])

        held: list[np.ndarray] = []
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, ending, bounds = tokenised(batch.column(0)[a:b])
                _, keys = _pairs(hashes, _classes(model, hashes, ending), bounds, _numbers(model, hashes))
                held.append(keys)
                if sum(len(x) for x in held) > 4_000_000:
                    yield rows(*np.unique(np.concatenate(held), return_counts=True))
                    held = []
        if held:
            yield rows(*np.unique(np.concatenate(held), return_counts=True))

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "part int, pairs binary, counts binary")
    plain = model.counts / np.maximum(model.class_tokens[model.word_classes], 1)
    pairs = keep(spark, fit_pairs(counted, spark.sparkContext.broadcast(model.word_classes), spark.sparkContext.broadcast(plain),
                                  MOST_COMMON_PAIRS // parts), "pairs")
    common = pairs.select("common", "common_weights").collect()
    keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.common, np.uint64) for x in common)])
    weights = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(x.common_weights, np.float32) for x in common)])
    order = np.argsort(keys)
    return replace(model, parts=parts, pairs=pairs, common=keys[order], common_weights=weights[order])


def fit_language_model(spark: SparkSession, docs: DataFrame, most_frequent: int = MOST_FREQUENT,
                       rounds: int = ROUNDS) -> tuple[LanguageModel, DataFrame]:
    """Learn from the whole ``text`` of all rows; returns the model and the counts of all tokens.

    A-Z count as lower case, tokens are separated by ASCII white space, and each text ends
    with an end token; null texts are empty. Each round updates with its own share of the
    rows, so all rows are used once.
    """
    counts = keep(spark, _counted(docs), "counts")
    totals = counts.groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once")).collect()
    tokens, distinct = sum(x.n for x in totals), sum(x.distinct for x in totals)
    frequent = _frequent(counts, min(most_frequent, MOST_WORDS))
    frequent = frequent.to_pandas().assign(token=lambda x: x.token.to_numpy().view(np.uint64)).sort_values("token")
    own = frequent[frequent["class"] != 0].nlargest(FREQUENT_CLASSES, "n").sort_values("token")
    class_tokens = np.zeros(CLASSES)
    for row in totals:
        class_tokens[row["class"]] = row.n
    np.subtract.at(class_tokens, own["class"].to_numpy(), own["n"].to_numpy())
    class_tokens[1:1 + len(own)] = own["n"]
    # As often as words that occur once turned up in training, new words turn up later.
    unseen = min(0.5, (sum(x.once for x in totals) + 0.5) / (tokens + 1))
    model = LanguageModel(
        max(tokens, 1), distinct, unseen, frequent["token"].to_numpy(), frequent["n"].to_numpy(), own["token"].to_numpy(),
        class_tokens, np.zeros((FEATURES * BUCKETS, CLASSES), np.float32), np.zeros(0, np.int16))
    model.word_classes = _classes(model, model.frequent, frequent["class"].to_numpy()).astype(np.int16)
    for turn in range(rounds):
        share = docs.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(rounds)) == turn)
        model.weights = _round(spark, share, model, 1.0 / (1 + turn))
    return _with_pairs(spark, docs, model), counts


def score_texts(spark: SparkSession, docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the text and its end; words that training
    never saw count as one kind of token, as they do in ``base_score``, that of smoothed
    token frequencies. Null texts are empty; repeated rows get the same scores.
    """
    shared = spark.sparkContext.broadcast(replace(model, pairs=None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        bias, per_class = _bias(model), np.log10(np.maximum(model.class_tokens, 1))
        for batch in batches:
            for a, b in slices(batch.column(2), 1 << 20):
                hashes, ending, bounds = tokenised(batch.column(2)[a:b])
                classes, features = _classes(model, hashes, ending), _features(hashes, bounds)
                chance = np.empty(len(hashes))
                for at in range(0, len(hashes), STEP_TOKENS):
                    some = slice(at, at + STEP_TOKENS)
                    found = _class_probabilities(model.weights, bias, features[some])
                    chance[some] = np.log10(np.maximum(found[np.arange(len(found)), classes[some]], 1e-30))
                chance -= per_class[classes]
                owner = np.repeat(np.arange(b - a), np.diff(bounds))
                at = _numbers(model, hashes)
                known = at >= 0
                places, keys = _pairs(hashes, classes, bounds, at)
                weight, common = find(model.common, model.common_weights, keys)
                chance[places] += weight
                n = model.counts[at[known]] if known.any() else np.zeros(0)
                size = b - a
                base = np.bincount(owner[known], np.log10(n + 0.1), size)
                score = np.bincount(owner[known], np.log10(np.maximum(n, 1)) + chance[known], size)
                # The other tokens, once per text, are left to the join.
                rest = np.flatnonzero(~known)
                order = rest[np.lexsort((hashes[rest], owner[rest]))]
                new = np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])))
                first = np.flatnonzero(new[:len(order)])
                bounds_rest = np.searchsorted(owner[order[first]], np.arange(size + 1)).astype(np.int32)
                times = np.diff(np.append(first, len(order)))
                chances = np.add.reduceat(chance[order], first) if len(first) else np.zeros(0)
                others = pa.StructArray.from_arrays(
                    [pa.array(hashes[order[first]].view(np.int64)), pa.array(times.astype(np.int32)), pa.array(chances.astype(np.float32))],
                    ["token", "times", "chance"])
                keys, owners = keys[~common], owner[places[~common]]
                # The weights of the other pairs are asked for once for all these texts, on the row of the first.
                wanted = [{"part": part, "pairs": keys[x].tobytes(), "owners": np.diff(owners[x], prepend=0).astype(np.uint32).tobytes()}
                          for part, x in dealt(keys, model.word_classes, model.parts)]
                wanted = pa.array([wanted] + [None] * (size - 1), pa.list_(pa.struct(
                    [("part", pa.int32()), ("pairs", pa.binary()), ("owners", pa.binary())])))
                yield pa.record_batch([
                    batch.column(0)[a:b], batch.column(1)[a:b], pa.array(np.diff(bounds)), pa.array(np.bincount(owner[known], minlength=size)),
                    pa.array(base.astype(float)), pa.array(score.astype(float)), pa.ListArray.from_arrays(pa.array(bounds_rest), others), wanted,
                ], ["row", "doc_id", "n_tokens", "n_frequent", "base", "score", "others", "wanted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = keep(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"row long, doc_id {kind}, n_tokens long, n_frequent long, base double, score double, "
             "others array<struct<token:long,times:int,chance:float>>, "
             "wanted array<struct<part:int,pairs:binary,owners:binary>>"), "scored")
    pairs = pair_scores(scored.select(F.col("row").alias("first"), F.inline("wanted")), model.pairs,
                        spark.sparkContext.broadcast(model.word_classes), model.parts)
    rare = scored.select("row", F.inline("others")).join(counts.select("token", "n"), "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_base"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("chance") + F.col("times") * F.log10("n")).otherwise(
            F.col("times") * float(np.log10(model.unseen)))).alias("rare_score"))
    zero = F.lit(0)
    n_known = F.col("n_frequent") + F.coalesce("rare_known", zero)
    return scored.drop("others", "wanted").join(rare, "row", "left").join(pairs, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", zero)
         - F.col("n_tokens") * float(np.log10(model.tokens + 0.1 * (model.distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero) + F.coalesce("pairs_score", zero) + n_known * float(np.log10(1 - model.unseen))).alias("score"))
