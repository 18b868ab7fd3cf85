"""Quality of whole texts: a few plain rules and a log-likelihood ratio.

Every text's overlapping byte trigrams are hashed into buckets. Two
multinomials over the buckets are compared: one of trusted documents, one of
the whole corpus. A text's score is its mean log ratio per trigram, so length
does not matter; texts below a fixed score go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.llm import words as W
from vinca.llm.batches import small_batches

BUCKETS = 1 << 16
TRUSTED_DOCS = 20_000
MIN_SCORE = -0.3
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

_SYMBOLS = bytes(b in b"#*$%&|<>" for b in range(256))
_BEGINS_CHARACTER = bytes(b & 0xC0 != 0x80 for b in range(256))


def _grams(w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams and the bounds of each text's part. Trigrams do
    not cross from one text into the next; texts under three bytes have none."""
    data = w.data.astype(np.uint64)
    n = max(0, len(data) - 2)
    code = data[:n] << np.uint64(16) | data[1:n + 1] << np.uint64(8) | data[2:n + 2]
    buckets = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    inside = np.ones(n + 2, bool)
    for back in (1, 2):
        at = w.edges[1:] - back
        inside[at[at >= 0]] = False
    inside = inside[:n]
    kept = np.concatenate([[0], np.cumsum(inside)])
    return buckets[inside], kept[np.minimum(w.edges, n)]


def _sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each part of ``values``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once within their owner, and which of these
    are not the first."""
    keys = W.mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, again


def measures(w: W.Words) -> dict[str, np.ndarray]:
    """The plain counts of every text; see ``judge``."""
    n_words = np.diff(w.first)
    raw = w.data.tobytes()
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(raw.translate(_BEGINS_CHARACTER), np.uint8),
                                                dtype=np.int64)])
    symbols = np.frombuffer(raw.translate(_SYMBOLS), np.uint8)

    cuts = np.flatnonzero(w.data == 10)
    starts = np.union1d(w.edges[:-1], cuts + 1)
    starts = starts[starts < len(w.data)]
    stops = np.append(starts[1:], len(w.data))
    stops = stops - ((stops > starts) & (w.data[stops - 1] == 10))
    with_word = np.searchsorted(w.starts, stops) > np.searchsorted(w.starts, starts)
    starts, stops = starts[with_word], stops[with_word]
    line_owner = np.searchsorted(w.edges, starts, side="right") - 1
    _, again = _repeated(w.spans(starts, stops), line_owner)

    windows, bounds = W.shingles(w.hashes, w.first, WINDOW)
    owner = np.repeat(np.arange(len(n_words)), np.diff(bounds))
    several, _ = _repeated(windows, owner)
    begin = (np.arange(len(windows)) - bounds[owner] + w.first[owner])[several]
    cover = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + WINDOW, -1)
    return {"n_words": n_words,
            "word_chars": _sum(characters[w.stops] - characters[w.starts], w.first),
            "n_symbols": _sum(symbols.astype(np.int64), w.edges),
            "n_dup_lines": np.bincount(line_owner[again], minlength=len(n_words)),
            "n_repeat_words": _sum((np.cumsum(cover)[:-1] > 0).astype(np.int64), w.first)}


def log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = TRUSTED_DOCS) -> np.ndarray:
    """The log ratio of every bucket, trusted documents over the whole corpus.

    ``trusted`` names documents by ``doc_id``; those first by a hash of the id
    are used, ``max_trusted`` at most. The corpus counts cover every document.
    """
    chosen = (trusted.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
              .select(F.col("doc_id").alias("trusted_id")))
    rows = (docs.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
            .select("text", F.col("trusted_id").isNotNull().alias("trusted")))

    def run(batches):
        whole, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            flags = batch.column("trusted").to_numpy(zero_copy_only=False)
            for at, texts in W.runs(batch.column("text")):
                grams, bounds = _grams(W.words(texts))
                whole += np.bincount(grams, minlength=BUCKETS)
                picked = np.repeat(flags[at:at + len(texts)], np.diff(bounds))
                target += np.bincount(grams[picked], minlength=BUCKETS)
        seen = np.flatnonzero(whole)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int32()), pa.array(whole[seen]), pa.array(target[seen])],
            names=["bucket", "whole", "target"])

    whole, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in (small_batches(rows).mapInArrow(run, "bucket int, whole long, target long").groupBy("bucket")
              .agg(F.sum("whole").alias("whole"), F.sum("target").alias("target")).collect()):
        whole[r["bucket"]], target[r["bucket"]] = r["whole"], r["target"]
    if not target.sum():
        return np.zeros(BUCKETS)
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((whole + 1) / (whole.sum() + BUCKETS))


def judge(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns one row per input row: ``doc_id``; ``n_words``; ``word_chars`` (code
    points in words); ``n_symbols`` (characters of ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that repeat an earlier one);
    ``n_repeat_words`` (words inside runs of eight words found twice or more);
    ``base_failed`` (too few words, or too many in repeated runs); ``score``
    (mean log ratio per trigram, 0 for texts without one); and ``kept``. A null
    text has no words and fails. Other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            for at, texts in W.runs(batch.column("text")):
                w = W.words(texts)
                found = measures(w)
                grams, bounds = _grams(w)
                score = _sum(ratios[grams], bounds) / np.maximum(np.diff(bounds), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)),
                     *[pa.array(found[c], pa.int64()) for c in counts], pa.array(score)],
                    names=["doc_id", *counts, "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = ", ".join(f"{c} long" for c in counts)
    failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (small_batches(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {kinds}, score double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))
