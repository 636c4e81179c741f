from dataclasses import replace

import numpy as np
import pyarrow as pa

from shopmarts.llm import successors
from shopmarts.llm.language_model import FREQUENT_CLASSES, fit_language_model, score_texts, tokenised

rng = np.random.default_rng(5)


def test_weights_of_word_pairs(spark):
    words = [f"w{k}{ending}" for k in range(40) for ending in ("ab", "cd", "ef")]
    follow = {x: rng.choice(words, 4) for x in words}
    rows = []
    for k in range(300):
        text = [words[k % len(words)]]
        while len(text) < 60:
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.8 else rng.choice(words))
        rows.append((k, " ".join(text)))
    table = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "new words"), (902, "new words")], "doc_id long, text string")
    model, counts = fit_language_model(spark, table.where("doc_id < 250"))

    # After any word, the chances of the words of a class add up to one.
    pairs = model.pairs.collect()
    stored = {name: np.concatenate([np.frombuffer(x[name], kind) for x in pairs]) for name, kind in (
        ("pairs", np.uint64), ("weights", np.float32), ("contexts", np.uint64), ("rests", np.float32))}
    order, context_order = np.argsort(stored["pairs"]), np.argsort(stored["contexts"])
    assert len(order) > 400
    for before in tokenised(pa.array([" ".join(words[:20])]))[0][:20]:
        for c in range(FREQUENT_CLASSES + 1, 64):
            members = np.flatnonzero(model.word_classes == c)
            if not len(members):
                continue
            keys = successors.pair_keys(np.full(len(members), before), members, np.full(len(members), c))
            weight, found = successors.find(stored["pairs"][order], stored["weights"][order], keys)
            rest, _ = successors.find(stored["contexts"][context_order], stored["rests"][context_order],
                                      successors._contexts(keys, model.word_classes))
            chance = model.counts[members] / model.class_tokens[c] * 10 ** np.where(found, weight, rest)
            assert abs(chance.sum() - 1) < 1e-4

    # Pairs that tasks hold and pairs that are looked up give the same scores.
    found = {x.doc_id: x.score for x in score_texts(spark, table, model, counts).collect()}
    bare = replace(model, common=model.common[:0], common_weights=model.common_weights[:0])
    looked_up = {x.doc_id: x.score for x in score_texts(spark, table, bare, counts).collect()}
    assert len(found) == 303 and all(abs(found[k] - looked_up[k]) < 1e-3 for k in found)
    # Unlearned texts in the usual order are likelier than the same words in any order.
    shuffled = spark.createDataFrame([(k, " ".join(rng.permutation(x.split()))) for k, x in rows[250:]], "doc_id long, text string")
    mixed = {x.doc_id: x.score for x in score_texts(spark, shuffled, model, counts).collect()}
    assert all(found[k] > mixed[k] for k in mixed)


def test_language_model_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model, counts = fit_language_model(spark, none)
    assert score_texts(spark, none, model, counts).count() == 0
    assert score_texts(spark, spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, counts).first().n_known == 0
