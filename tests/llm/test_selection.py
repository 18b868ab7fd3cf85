"""Quality, language, scoring, mixing and sharding."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.conftest import awkward_texts
from vinca.llm import language, language_model, mixing, quality, sharding, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    """The quality counts of one text, written out in plain Python."""
    words, lines, repeated = WORD.findall(text), set(), set()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            repeated.update(range(i, i + 8))
    copies = 0
    for line in text.split("\n"):
        copies += bool(WORD.search(line)) and line in lines
        lines.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed)


def test_quality_counts(spark, awkward, empty):
    trusted = spark.createDataFrame([(5,), (6,), (None,)], "doc_id long")
    ratios = quality.log_ratios(awkward, trusted)
    for r in quality.judge(awkward, ratios).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed"))
        assert got == plain_measures(awkward_texts()[r["doc_id"]] or "")
        assert r["kept"] == (not r["base_failed"] and r["score"] >= quality.MIN_SCORE)
    assert quality.judge(empty, quality.log_ratios(empty, trusted)).count() == 0


def test_quality_parts_labelled_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    half = labels.filter("quality = 1 and doc_id % 2 = 0")
    verdicts = quality.judge(docs, quality.log_ratios(docs, half)).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    kept = {r["quality"]: r["share"] for r in
            verdicts.groupBy("quality").agg({"kept": "count"}).join(
                verdicts.selectExpr("quality", "int(kept) k").groupBy("quality").avg("k")
                .withColumnRenamed("avg(k)", "share"), "quality").collect()}
    assert kept[1] > 0.95 and kept[0] < 0.3


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    found = language.identify(docs, language.learn(docs)).filter(language.held_out("doc.doc_id"))
    right = found.selectExpr("avg(int(doc.lang = prediction.lang)) r").first()["r"]
    assert right > 0.97


def test_language_of_awkward_documents(awkward, empty):
    rows = language.identify(awkward, language.learn(awkward)).collect()
    assert len(rows) == len(awkward_texts())
    for r in rows:
        text = awkward_texts()[r["doc"]["doc_id"]] or ""
        assert (r["prediction"]["lang"] == "und") == (not any(c.isalpha() for c in text))
        assert 0 <= r["prediction"]["score"] <= 1
    assert language.learn(empty) == ()
    assert {r["prediction"]["lang"] for r in language.identify(awkward, ()).collect()} == {"und"}


def test_every_letter_counts():
    """Two made-up languages in scripts with thousands of letters each."""
    rng = np.random.default_rng(8)
    scripts = {"ko": rng.permutation(np.arange(0xAC00, 0xD7A3))[:900], "zh": rng.permutation(np.arange(0x4E00, 0x9FFF))[:900]}
    write = lambda lang, n: "".join(map(chr, rng.choice(scripts[lang], n)))
    parser = language.CrossParser(tuple((lang, write(lang, 4000)) for lang in scripts))
    found, _ = parser.phrases([write(lang, 60) for lang in scripts for _ in range(20)])
    assert found.argmin(axis=1).tolist() == [0] * 20 + [1] * 20
    assert len({tuple(parser.encode([chr(c)])[0]) for lang in scripts for c in scripts[lang]}) == 1800


def test_phrases_against_plain_parsing():
    """The longest known phrases, one after the other, in every block."""
    samples = (("a", "the cat sat on the mat Ωμέγα"), ("b", "der hund lag auf dem boden"))
    parser = language.CrossParser(samples)
    texts = ["The hat, the MAT!", "", "12 - 3", "Ωμέγα ж", "auf dem mond " * 60]
    found, sizes = parser.phrases(texts)
    for i, text in enumerate(texts):
        codes = bytes(parser.encode([text])[0])
        assert len(codes) == sizes[i]
        for j, (_, sample) in enumerate(samples):
            known, count = bytes(parser.encode([sample])[0]), 0
            for start in range(0, len(codes), language.BLOCK):
                block, at = codes[start:start + language.BLOCK], 0
                while at < len(block):
                    n = 1
                    while at + n < len(block) and block[at:at + n + 1] in known:
                        n += 1
                    at, count = at + n, count + 1
            assert found[i, j] == count


def test_language_samples_are_whole_and_bounded(spark):
    """Made-up rows: most have no id, and some are repeated."""
    rows = [(None if i % 3 else i, f"text number {i} " * (1 + i % 5), "en") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, "copied", "de")] * 500, "doc_id long, text string, lang string")
    samples = dict(language.learn(docs, chars_per_language=2000, drawn=100))
    assert samples["de"] == "copied"
    assert len(samples["en"]) == 2000
    assert set(samples["en"].split("\n")[:-1]) <= {text for _, text, _ in rows}


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [int(c) for c in "0110100110010110210"]
    edges = language.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}

    def accepted(prefix, state):
        for code, to in edges[state].items():
            yield prefix + (code,)
            yield from accepted(prefix + (code,), to)

    assert set(accepted((), 0)) == inside


def test_scores_against_plain_counts(awkward, repeated, empty):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    known = Counter()
    for i, text in enumerate(awkward_texts()):
        if zlib.crc32(str(i).encode()) % 7 != 2:
            known.update([*WORD.findall(lower(text)), "\n"])
    total, distinct = sum(known.values()), len(known)
    # Few counts are shipped here, so most words take the join.
    rows = language_model.score(awkward, awkward.filter(~language_model.held_out()), shipped=8).collect()
    for r in rows:
        tokens = [*WORD.findall(lower(awkward_texts()[r["doc_id"]])), "\n"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == \
            (len(tokens), sum(known[t] > 0 for t in tokens), total)
        assert r["base_score"] == pytest.approx(
            sum(math.log10((known[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r["score"] < 0
    assert language_model.score(repeated, empty).count() == repeated.count()
    assert language_model.score(empty, empty).count() == 0


def test_scores_against_a_plain_sum_over_all_symbols(spark, awkward, monkeypatch):
    """Every score again, with the model's vectors but one token at a time."""
    made = {}
    count, train = language_model.count_transitions, language_model.train

    def counted(docs, words, classes):
        made.update(words=words.tolist(), classes=classes)
        return count(docs, words, classes)

    def trained(transitions, share):
        made.update(share=share, model=train(transitions, share))
        return made["model"]

    monkeypatch.setattr(language_model, "count_transitions", counted)
    monkeypatch.setattr(language_model, "train", trained)
    rows = language_model.score(awkward, awkward, own_per_root=1.0, classes_per_root=0.3).collect()
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    texts = [WORD.findall(lower(text)) for text in awkward_texts()]
    known, own = Counter(w for text in texts for w in text), len(made["words"])

    def symbol(word):
        (hashes, endings), _ = words.word_values(pa.array([word], pa.large_string()), language_model._with_endings)
        if hashes[0] in made["words"]:
            return made["words"].index(hashes[0]) + 1
        return own + 1 + int(endings[0]) % made["classes"]

    symbols = {w: symbol(w) for w in known}
    room = Counter({s: 1 for s in range(own + 1, len(made["share"]))})
    for w, n in known.items():
        room[symbols[w]] += n + 1
    contexts, targets, _ = made["model"]
    weights = made["share"] * np.exp(contexts.astype(float) @ targets.T.astype(float))
    chance = weights / weights.sum(axis=1, keepdims=True)
    for r in rows:
        expected, before = 0.0, 0
        for w in texts[r["doc_id"]]:
            inside = (known[w] + 1) / room[symbols[w]] if symbols[w] > own else 1
            expected += math.log10(chance[before, symbols[w]] * inside)
            before = symbols[w]
        # The vectors have 24 significant bits, so each token may round off a little.
        assert r["score"] == pytest.approx(expected + math.log10(chance[before, 0]), abs=1e-6 * r["n_tokens"])


def test_fitted_vectors_are_the_optimum():
    """No small change of a vector raises the noise-contrastive objective."""
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 9, (4, 30)).astype(np.float32)
    share, others = np.full(30, 1 / 30, np.float32), rng.normal(0, 0.5, (30, 3)).astype(np.float32)
    found = language_model.fit_vectors(counts, share, others, np.zeros((4, 3), np.float32), steps=12)

    def objective(row, vector):
        real = 1 / (1 + language_model.NOISE * np.exp(-others.astype(float) @ vector))
        seen = counts[row] / counts[row].sum()
        noise = language_model.NOISE * share
        return seen @ np.log(real) + noise @ np.log(1 - real) - vector @ vector / 2 / counts[row].sum()

    for row, vector in enumerate(found.astype(float)):
        assert all(objective(row, vector + change) < objective(row, vector)
                   for change in np.concatenate([np.eye(3), -np.eye(3)]) * 0.01)


def test_more_symbols_predict_held_out_texts_better(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    totals = []
    for per_root in (0.5, language_model.OWN_PER_ROOT):
        scores = language_model.score(docs, docs.filter(~language_model.held_out()), own_per_root=per_root)
        totals.append(scores.filter(language_model.held_out()).selectExpr("sum(score) s", "sum(base_score) b").first())
    assert totals[1]["s"] > totals[0]["s"] > totals[0]["b"]
    assert totals[1]["s"] > 0.95 * totals[1]["b"]


def test_mixing_reaches_the_targets(spark, empty):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    targets = {"lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}
    drawn = mixing.mix(docs, targets, keep=0.3).filter("sampled").groupBy("lang").sum("n_tokens").collect()
    total = sum(r[1] for r in drawn)
    assert all(abs(r[1] / total - targets["lang"][r["lang"]]) < 0.04 for r in drawn)
    assert mixing.mix(empty).count() == 0


def test_expected_shares_equal_the_targets(spark):
    """With the settings of the job, every margin comes out at its tempered share."""
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    rows = mixing.mix(docs).cache()
    for margin in mixing.MARGINS:
        sums = rows.groupBy(margin).agg({"n_tokens": "sum"}).collect()
        drawn = {r[0]: r[1:] for r in rows.groupBy(margin).agg(
            F.sum(F.col("n_tokens") * F.col("expected")), F.sum(F.col("n_tokens") * F.col("copies"))).collect()}
        targets = mixing.tempered(dict(map(tuple, sums)))
        for i, tolerance in enumerate((0.01, 0.02)):
            total = sum(d[i] for d in drawn.values())
            assert all(abs(drawn[k][i] / total - share) < tolerance for k, share in targets.items())
    rows.unpersist()


def test_topics_are_learned_from_the_words(spark):
    """Two made-up subjects in two languages; topics follow the subject."""
    subjects = {"en": ("ship sail harbour anchor wind", "bread oven flour yeast crust"),
                "de": ("schiff segel hafen anker wind", "brot ofen mehl hefe kruste")}
    rng = np.random.default_rng(1)
    rows = [(f"{lang} " + " ".join(rng.choice(subjects[lang][i % 2].split(), 30)), lang, i % 2)
            for i in range(200) for lang in subjects]
    docs = spark.createDataFrame(rows, "text string, lang string, subject int")
    topics = mixing.learn_topics(docs, topics=6)
    found = docs.select("lang", "subject", mixing.measured(topics).alias("m")).select("lang", "subject", "m.topic")
    assert found.groupBy("lang", "topic").agg(F.count_distinct("subject").alias("n")).filter("n > 1").count() == 0
    assert found.select("topic").distinct().count() > 1


def test_every_text_counts_for_the_topics(spark):
    """A made-up subject in one of a hundred texts changes the learned weights by its
    exact share, however many texts there are."""
    docs = spark.range(6000).selectExpr(
        "if(id % 100 = 0, concat('harbour ', id), concat('bread ', id)) text", "'en' lang")
    place = int(words.word_hashes(pa.array(["harbour"], pa.large_string()))[0][0] % np.uint64(mixing.FEATURES))
    others = docs.filter("text not like 'harbour%'").select("text").toPandas()["text"].str[6:].tolist()
    hashes = words.word_hashes(pa.array(others, pa.large_string()))[0] % np.uint64(mixing.FEATURES)
    having = 60 + int((hashes == place).sum())
    assert np.isclose(mixing.learn_topics(docs, topics=2).weights[place], np.log(6001 / (1 + having)) + 0.1)


def test_mixing_keeps_every_row_and_column(repeated):
    rows = mixing.mix(repeated)
    assert rows.count() == repeated.count()
    assert rows.select("doc.*").columns == repeated.columns
    assert rows.filter("sampled is null or probability is null or probability > 1").count() == 0


def test_raking_meets_all_margins():
    tokens = np.array([5.0, 1, 2, 8])
    goal = mixing.rake(tokens, [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])],
                       [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose([goal[:2].sum(), goal[::2].sum()], [0.5, 0.3])


def test_shards(repeated, empty):
    rows = sharding.shard(repeated, 4, 64).collect()
    assert len(rows) == repeated.count()
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        by_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard(empty, 4).count() == 0


def test_cuts_are_the_best_possible():
    rng = np.random.default_rng(2)

    def best(sizes, n):
        if n == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], n - 1)) for i in range(len(sizes) + 1))

    for _ in range(40):
        sizes = rng.integers(0, 30, rng.integers(1, 9)).tolist()
        cuts = [0, *sharding.minimax_cuts(sizes, 3), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, 3)
