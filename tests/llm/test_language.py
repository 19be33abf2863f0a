"""The recurrent network's slopes against finite differences, and its accuracy on made-up languages."""

from __future__ import annotations

import random

import numpy as np

from wardhouse.llm import language


def test_slopes_equal_finite_differences():
    network = language.Network(["a", "b", "c"], 5)
    network.cast(np.float64)
    draw = np.random.default_rng(2)
    windows, classes = draw.integers(97, 105, (7, 11)).astype(np.uint8), draw.integers(0, 3, 7)
    windows[2, 6:] = 0
    _, slopes = network.slopes(windows, classes)
    for name, slope in slopes.items():
        for _ in range(20):
            at = tuple(int(draw.integers(0, n)) for n in slope.shape)
            at = (at[0], 97 + at[1] % 8, at[2]) if name == "inputs" else at
            before, losses = network.weights[name][at], []
            for step in (1e-5, -1e-5):
                network.weights[name][at] = before + step
                losses.append(network.slopes(windows, classes)[0])
            network.weights[name][at] = before
            assert abs((losses[0] - losses[1]) / 2e-5 - slope[at]) < 1e-8


def made_up(lang: str, seed: int, words: int) -> str:
    """Made-up words whose syllables follow the language's habit."""
    r = random.Random(f"{lang}{seed}")
    parts = {"xa": ["ka", "ti", "mo", "ru"], "yb": ["schl", "unk", "ert", "ö"], "zc": ["eau", "ill", "é", "oux"]}[lang]
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_told_apart(spark):
    schema = "doc_id long, text string, lang string, score string"
    texts = [(i, made_up(lang, i, 2000 if i == 90 else i % 30 + 4), lang, "x") for i in range(300) for lang in [("xa", "yb", "zc")[i % 3]]]
    odd = [(900, None, "xa", None), (901, "", None, None), (902, "12 345 --", "yb", None), (903, made_up("xa", 1, 9), None, None)]
    docs = spark.createDataFrame(texts + odd, schema)
    network = language.trained(docs.where("doc_id % 3 <> 9 and doc_id % 4 <> 0"))
    found = {r["doc_id"]: r for r in language.identified(docs, network).collect()}
    assert len(found) == 304
    held = [t for t in texts if t[0] % 4 == 0]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in held) >= 0.97 * len(held)
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (900, 901, 902))
    assert found[903]["lang_pred"] == "xa" and 0 < found[903]["score"] <= 1


def test_nothing_to_learn_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.trained(docs) is None
    assert language.identified(docs, None).first()["lang_pred"] == "und"
    network = language.Network(["a", "b"])
    assert language.identified(docs.where("doc_id < 0"), network).count() == 0
