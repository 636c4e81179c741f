"""Near-duplicate documents by similarity sketches, banding and exact verification.

Each document's set of word shingles is sketched by fast similarity sketching: rounds of
hashing place every shingle in one of the sketch's bins, and a bin keeps the smallest
value of the earliest round that reached it. Bins still empty after the last round take
the smallest of a hash over all shingles, so every coordinate is filled. A coordinate of
two documents agrees with the probability of their Jaccard similarity, and the share of
agreeing coordinates concentrates around it as with independent hashes.

Documents that agree in a band of coordinates become candidates. Those that share a
bucket's leader are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.components import connected_components
from shopmarts.llm.store import keep
from shopmarts.llm.wordhash import mix, shingle_sets, slices, text_bytes

# Two sets of similarity 0.8 miss each other with probability (1 - 0.8 ** 6) ** 40 < 6e-6.
BANDS, ROWS = 40, 6
ROUNDS = 16
BLOCK_SHINGLES = 1_000_000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` filled coordinates per set; sets without shingles stay empty."""
    sets = len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    out = np.full(sets * size, _EMPTY)
    values = shingles
    for turn in range(ROUNDS):
        placed = mix(values + np.uint64(0x632BE59BD9B4E019 * (turn + 1) % 2**64))
        at = ((placed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(out, owner * size + at, (np.uint64(turn) << np.uint64(32)) | (placed & np.uint64(0xFFFFFFFF)))
        unfilled = (out.reshape(sets, size) == _EMPTY).any(axis=1)[owner]
        values, owner = values[unfilled], owner[unfilled]
        if not len(values):
            break
    out = out.reshape(sets, size)
    first = np.searchsorted(owner, np.arange(sets + 1))
    for k in np.unique(owner):
        empty = np.flatnonzero(out[k] == _EMPTY)
        seeds = mix(empty.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))
        least = mix(values[first[k]:first[k + 1], None] + seeds).min(axis=0)
        out[k, empty] = (np.uint64(ROUNDS) << np.uint64(32)) | (least & np.uint64(0xFFFFFFFF))
    return out


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketch), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + sketch[:, k::ROWS])
    return key.view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, a 128-bit digest of the set, and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                shingles, bounds = shingle_sets(*text_bytes(batch.column(1)[a:b]), words)
                sizes = np.diff(bounds)
                digest = [np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(seed)))))
                          for seed in (0x2545F4914F6CDD1D, 0xDA942042E4DD58B5)]
                keys = _band_keys(sketches(shingles, bounds, BANDS * ROWS))[sizes > 0]
                at = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0)[a:b], pa.array(sizes, pa.int64()),
                    *(pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in digest),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(keys.reshape(-1))),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_a long, set_b long, keys array<long>")


def links_within(shingles: np.ndarray, bounds: np.ndarray, labels: np.ndarray, queries: np.ndarray,
                 percent: int) -> list[tuple[int, int]]:
    """Links that connect what can be connected from the query rows.

    Each query row is compared with all rows through an index of shared shingles, until
    all rows have one label. ``labels`` says which rows are known to be connected.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, token = np.unique(shingles, return_inverse=True)
    order = np.argsort(token, kind="stable")
    posts = np.concatenate(([0], np.cumsum(np.bincount(token))))
    labels, found = labels.copy(), []
    for u in np.flatnonzero(queries):
        if (labels == labels[u]).all():
            break
        mine = token[bounds[u]:bounds[u + 1]]
        length = posts[mine + 1] - posts[mine]
        before = np.cumsum(length) - length
        at = np.repeat(posts[mine] - before, length) + np.arange(length.sum())
        shared = np.bincount(owner[order[at]], minlength=len(sizes))
        linked = np.flatnonzero((100 * shared >= percent * (sizes + sizes[u] - shared)) & (labels != labels[u]))
        if len(linked):
            others, first = np.unique(labels[linked], return_index=True)
            found += [(int(u), int(v)) for v in linked[first]]
            labels[np.isin(labels, others)] = labels[u]
    return found


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        changes = np.zeros(len(batch), dtype=bool)
        for k in range(keys):
            column = batch.column(k).to_numpy(zero_copy_only=False)
            changes[1:] |= column[1:] != column[:-1]
            if held:
                changes[0] |= column[0] != held[-1].column(k)[-1].as_py()
        if not held:
            changes[0] = True
        cut = int(np.flatnonzero(changes)[-1]) if changes.any() else -1
        if cut >= 0 and (held or cut):
            yield pa.Table.from_batches([*held, batch[:cut]])
            held = []
        held.append(batch[max(cut, 0):])
    if held:
        yield pa.Table.from_batches(held)


def _verified(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between rows of each (leader, block, chunk), found on full shingle sets.

    Columns: leader, block, chunk, doc_id, label, query, text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 3):
            ids = table.column("doc_id").to_numpy()
            text = table.column("text").combine_chunks()
            text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
            shingles, bounds = shingle_sets(*text_bytes(text), words)
            group = np.zeros(len(table), dtype=bool)
            for name in ("leader", "block", "chunk"):
                column = table.column(name).to_numpy()
                group[1:] |= column[1:] != column[:-1]
            edges = [0, *np.flatnonzero(group).tolist(), len(table)]
            labels, queries = table.column("label").to_numpy(), table.column("query").to_numpy()
            found = []
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    first = bounds[a]
                    found += [(ids[a + u], ids[a + v]) for u, v in links_within(
                        shingles[first:bounds[b]], bounds[a:b + 1] - first, labels[a:b], queries[a:b], percent)]
            if found:
                yield pa.record_batch([pa.array([x for x, _ in found]), pa.array([y for _, y in found])], ["a", "b"])

    kind = members.schema["doc_id"].dataType.simpleString()
    keys = ["leader", "block", "chunk"]
    return members.select(*keys, "doc_id", "label", "query", "text").repartition(*keys).sortWithinPartitions(
        *keys).mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents linked by sets of ``words``-word shingles of at least ``percent`` % similarity.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Returns per
    row ``doc_id, n_shingles, component_id, kept``: the smallest id reachable over links, and
    whether this row has it. Words are split at ASCII white space with A-Z in lower case. A
    text of fewer words is one shingle; texts without words, and nulls, are linked with
    nothing. Rows that repeat an id count as one document. Rows without an id are left alone:
    ``component_id`` is null and they are kept. An empty table gives an empty result.

    Equal sets are joined first, so copies cost one row each. A bucket's documents meet at
    its leader, in blocks of bounded size; where a leader has several blocks, the documents
    not yet connected to it are compared with all of them. No candidate is dropped.
    """
    sketched = keep(spark, _sketched(docs, words), "sketches")
    filled = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = keep(spark, filled.groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first")).select("set_a", "set_b", "first.*"), "sets")
    copies = filled.join(sets.select("set_a", "set_b", F.col("doc_id").alias("first_id")), ["set_a", "set_b"]).where(
        "doc_id <> first_id").select("doc_id", "first_id")

    bucketed = sets.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    leaders = bucketed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    meetings = keep(spark, bucketed.join(leaders, "key").select("leader", "doc_id", "n_shingles").distinct(), "meetings")
    blocks = meetings.groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    meetings = keep(spark, meetings.join(blocks, "leader").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "blocks")
    # The tables joined with the texts grow with them, so neither side is ever broadcast.
    texts = docs.select("doc_id", F.col("text").cast("string")).hint("merge")
    links = keep(spark, _verified(meetings.select(
        "leader", "block", F.lit(0).alias("chunk"), "doc_id", F.col("doc_id").alias("label"), F.lit(True).alias("query"),
    ).join(texts, "doc_id"), words, percent).union(copies), "links")
    components = connected_components(spark, links)

    split = meetings.where("blocks > 1")
    if not split.isEmpty():
        labelled = _labelled(split, components)
        own = labelled.where("leader = doc_id").select("leader", F.col("label").alias("leading"))
        labelled = keep(spark, labelled.join(own, "leader").withColumn("query", F.expr("label <> leading")), "labelled")
        chunks = labelled.where("query").groupBy("leader").agg(
            F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("chunks"))
        both = labelled.join(chunks, "leader")
        members = both.select("leader", "block", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                              "doc_id", "label", F.lit(False).alias("query"))
        queries = both.where("query").select(
            "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")).cast("int").alias("chunk"), "doc_id", "label", "query")
        more = _verified(members.union(queries).join(texts, "doc_id"), words, percent)
        components = connected_components(spark, keep(
            spark, more.union(components.select("node", "component")), "all_links"))

    return sketched.select("doc_id", "n_shingles").join(
        components.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id", "left",
    ).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _labelled(meetings: DataFrame, components: DataFrame) -> DataFrame:
    """Each document's component so far; its own id if it has none."""
    return meetings.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id")).drop("component")
