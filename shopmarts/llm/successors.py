"""What the word before a token says about it within its class, for every repeated word pair of a corpus.

Given the word before, each class is a softmax over the words that followed it at least
twice, and one further outcome that leaves the choice to the words' plain frequencies.
Features of one word before exclude each other, so their weights have a closed form: the
maximum-entropy solution under an absolute penalty gives every pair its count less a fixed
discount. The weights are a table whose size follows the corpus. It is dealt by word
before and class, so a very common word before is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.wordhash import mix

# Low bits of a pair's key: the number of its word in the list of frequent words, or its class.
_CODE_BITS = 20
_CODES = np.uint64((1 << _CODE_BITS) - 1)
MOST_WORDS = (1 << _CODE_BITS) - 256
DISCOUNT = 0.75
PART_PAIRS = 2_000_000

WEIGHTS = "part int, pairs binary, weights binary, contexts binary, rests binary, common binary, common_weights binary"


def pair_keys(before: np.ndarray, word: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A key of the word before and the number of the word; words without a number (-1) count as their class."""
    code = np.where(word >= 0, word, int(_CODES) - classes.astype(np.int64))
    return (mix(before) & ~_CODES) | code.astype(np.uint64)


def _contexts(keys: np.ndarray, word_classes: np.ndarray) -> np.ndarray:
    """A key of the word before and the class of the word."""
    code = (keys & _CODES).astype(np.int64)
    classes = int(_CODES) - code
    listed = code < len(word_classes)
    classes[listed] = word_classes[code[listed]]
    return mix((keys & ~_CODES) | classes.astype(np.uint64))


def dealt(keys: np.ndarray, word_classes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The numbers of the parts that hold the keys' weights, each with the places of its keys, in order."""
    part = (_contexts(keys, word_classes) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    firsts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for first, places in zip(firsts, np.split(order, firsts[1:])):
        yield int(part[order[first]]), places


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and their total counts."""
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(place, np.concatenate(counts), len(unique)).astype(np.int64)


def find(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's value in a sorted table, and whether it has one (0 if not)."""
    if not len(table):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[at] == keys
    return np.where(found, values[at], 0.0), found


def _read(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def fit_pairs(counted: DataFrame, word_classes, shares, most_common: int) -> DataFrame:
    """Weights of all repeated pairs from ``part, pairs, counts``, a row or more per part.

    ``word_classes`` and ``shares`` are broadcast: the class of each frequent word and its
    share of that class. Of each part, the ``most_common`` pairs are also given apart.
    """
    def fit(table: pa.Table) -> pa.Table:
        classes = word_classes.value
        keys, n = _merged(_read(table["pairs"], np.uint64), _read(table["counts"], np.uint32))
        contexts, place = np.unique(_contexts(keys, classes), return_inverse=True)
        total = np.bincount(place, n, len(contexts))
        code = (keys & _CODES).astype(np.int64)
        chosen = np.flatnonzero((n > 1) & (code < len(classes)))
        mass = (n[chosen] - DISCOUNT) / total[place[chosen]]
        rest = 1 - np.bincount(place[chosen], mass, len(contexts))
        plain = shares.value[code[chosen]]
        weights = np.log10(mass / plain + rest[place[chosen]]).astype(np.float32)
        partly = rest < 1
        top = np.sort(np.argsort(-n[chosen], kind="stable")[:most_common])
        columns = (keys[chosen], weights, contexts[partly], np.log10(rest[partly]).astype(np.float32),
                   keys[chosen][top], weights[top])
        return pa.table([pa.array([table["part"][0].as_py()], pa.int32()), *(pa.array([x.tobytes()]) for x in columns)],
                        names=[x.split()[0] for x in WEIGHTS.split(", ")])

    return counted.groupBy("part").applyInArrow(fit, WEIGHTS)


def pair_scores(wanted: DataFrame, weights: DataFrame, word_classes, parts: int) -> DataFrame:
    """``row, pairs_score``: the sum of the weights of each text's pairs.

    ``wanted`` has ``first, part, pairs, owners``: pairs of the texts whose row numbers
    start at ``first``, and how far each pair's text is from the one before it.
    """
    pairs = wanted.agg(F.sum(F.octet_length("owners") / 4)).first()[0] or 0
    shares = 1 + int(pairs // (parts * 2 * PART_PAIRS))  # for many more texts than those learned from
    wanted = wanted.withColumn("share", F.pmod(F.xxhash64("first"), F.lit(shares)).cast("int"))
    weights = weights.select("part", "pairs", "weights", "contexts", "rests",
                             F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def look_up(wanted: pa.Table, weights: pa.Table) -> pa.Table:
        tables = [np.concatenate([np.zeros(0, kind), *_read(weights[name], kind)]) for name, kind in (
            ("pairs", np.uint64), ("weights", np.float32), ("contexts", np.uint64), ("rests", np.float32))]
        out = []
        for keys, steps in zip(_read(wanted["pairs"], np.uint64), _read(wanted["owners"], np.uint32)):
            score, found = find(*tables[:2], keys)
            score[~found] = find(*tables[2:], _contexts(keys[~found], word_classes.value))[0]
            owners = np.cumsum(steps, dtype=np.int64)
            new = np.flatnonzero(np.diff(owners, prepend=-1))
            out.append((owners[new].astype(np.uint32).tobytes(), np.add.reduceat(score, new).astype(np.float32).tobytes()))
        return pa.table([wanted["first"], pa.array([x for x, _ in out], pa.binary()), pa.array([x for _, x in out], pa.binary())],
                        names=["first", "owners", "scores"])

    def add_up(table: pa.Table) -> pa.Table:
        owners = np.concatenate(_read(table["owners"], np.uint32)).astype(np.int64)
        total = np.bincount(owners, np.concatenate(_read(table["scores"], np.float32)))
        rows = np.unique(owners)
        return pa.table([pa.array(rows + table["first"][0].as_py()), pa.array(total[rows])], names=["row", "pairs_score"])

    return wanted.groupBy("part", "share").cogroup(weights.groupBy("part", "share")).applyInArrow(
        look_up, "first long, owners binary, scores binary").groupBy("first").applyInArrow(
        add_up, "row long, pairs_score double")
