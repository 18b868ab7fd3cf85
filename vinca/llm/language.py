"""Language identification by cross-parsing.

For every language a bounded sample of labelled text is compiled into a suffix
automaton, which accepts every string that occurs in the sample. A text is then
parsed from left to right into the longest phrases each automaton accepts. The
language that needs the fewest phrases for the text's length wins.

Texts are parsed in blocks of equal length, thousands at a time, by table
lookups in numpy. A phrase ends at the end of its block for every language
alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinca.llm.batches import small_batches, worker_table
from vinca.llm.pretokens import text_runs

CHARS_PER_LANGUAGE = 30_000
DRAWN_DOCS = 140     # documents of a language that a sample is put together from, on average
BLOCK = 256
MAX_LETTERS = 120    # with a code of their own
DIGITS = 16          # codes that spell all other letters
SPELLED = 5          # digits of a spelled letter
UNKNOWN = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("phrase_rate", T.DoubleType())])


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring."""
    edges, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            to = edges[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(edges)
                edges.append(dict(edges[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and edges[at].get(code) == to:
                    edges[at][code] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return edges


class CrossParser:
    """Parsers of several languages over one alphabet."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        seen = np.zeros(0x110000, np.int64)
        for _, text in samples:
            np.add.at(seen, np.frombuffer(text.lower().encode("utf-32-le"), np.uint32), 1)
        letters = [c for c in np.argsort(-seen, kind="stable")[:MAX_LETTERS + 64].tolist()
                   if seen[c] and chr(c).isalpha()][:MAX_LETTERS]
        # Code 0 is a gap between words, 1 a letter that is spelled in digits.
        self.codes, self.lower = np.zeros(0x110000, np.uint8), np.arange(0x110000)
        alphabet = [c for c in range(0x110000) if chr(c).isalpha()]
        self.codes[alphabet] = 1
        self.lower[alphabet] = [ord(form) if len(form := chr(c).lower()) == 1 else c for c in alphabet]
        self.codes[letters] = np.arange(len(letters)) + 2
        self.digits = len(letters) + 2
        self.width = self.digits + DIGITS + 1  # the last code pads blocks
        self.tables = [self._table(self.encode([text])[0].tolist()) for _, text in samples]

    def _table(self, codes: list[int]) -> np.ndarray:
        """Next state (times the width) and, in the lowest bit, whether a new
        phrase begins, for every state and code."""
        edges = suffix_automaton(codes)
        first = np.ones(self.width, np.int32)
        for code, to in edges[0].items():
            first[code] = to * self.width << 1 | 1
        table = np.tile(first, (len(edges), 1))
        for state, out in enumerate(edges):
            for code, to in out.items():
                table[state, code] = to * self.width << 1 | (state == 0)
        table[:, -1] = np.arange(len(edges)) * self.width << 1
        return table.ravel()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter codes of all texts with single gaps between words, and the
        number of codes of each text. No two letters are written alike."""
        letters = self.lower[np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)]
        codes = self.codes[letters]
        ends = np.cumsum([len(t) + 1 for t in texts])
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        sizes = np.where(codes == 1, SPELLED, keep)
        done = np.concatenate([[0], np.cumsum(sizes)])
        written = np.repeat(codes, sizes)
        rare = np.flatnonzero(codes == 1)
        for i in range(SPELLED):
            written[done[rare] + i] = self.digits + letters[rare] // DIGITS ** i % DIGITS
        return written, np.diff(done[np.concatenate([[0], ends])])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of every text in every language, and the texts' lengths."""
        codes, sizes = self.encode(texts)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        ends = np.cumsum(sizes)
        start = np.repeat(ends - sizes, blocks) + BLOCK * (
            np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        at = start[:, None] + np.arange(BLOCK)
        grid = np.append(codes, np.uint8(self.width - 1))[np.where(at < ends[owner][:, None], at, len(codes))]
        grid = np.ascontiguousarray(grid.T)
        found = np.zeros((len(texts), len(self.tables)), np.int64)
        for i, table in enumerate(self.tables):
            state, count = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
            for row in grid:
                step = table[state + row]
                count += step & 1
                state = step >> 1
            found[:, i] = np.bincount(owner, count, len(texts))
        return found, sizes


def load_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser for these samples, compiled once per worker."""
    return worker_table(CrossParser, samples)


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their id, never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def learn(docs: DataFrame, chars_per_language: int = CHARS_PER_LANGUAGE,
          drawn: int = DRAWN_DOCS) -> tuple[tuple[str, str], ...]:
    """A sample of labelled text per language, for ``identify``.

    A sample has whole texts of up to ``chars_per_language`` characters together;
    only the one that reaches this bound is cut. They come from about ``drawn``
    documents of the language, chosen by a hash of id and text, so rows without
    an id and repeated ids are drawn like all others, and equal rows count once.
    Texts of over a tenth of the bound come last. Rows without a text or a
    language are passed over.
    """
    rows = docs.filter("text is not null and lang is not null").filter(~held_out()) \
        .select("lang", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)).alias("rank"), "text")
    sizes = {r["lang"]: max(r["n"], 1) for r in
             rows.groupBy("lang").agg(F.approx_count_distinct("rank").alias("n")).collect()}
    if not sizes:
        return ()
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen |= (F.col("lang") == lang) & (F.col("rank") < int(min(1.0, drawn / n) * (1 << 40)))
    texts: dict[str, list] = {lang: [] for lang in sizes}
    for r in (rows.filter(chosen).withColumn("text", F.substring("text", 1, chars_per_language))
              .dropDuplicates(["lang", "rank"]).collect()):
        texts[r["lang"]].append((len(r["text"]) * 10 > chars_per_language, r["rank"], r["text"]))
    return tuple((lang, "\n".join(text for *_, text in sorted(texts[lang]))[:chars_per_language])
                 for lang in sorted(texts) if texts[lang])


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Predict the language of every whole text from its text alone.

    Adds to each row ``prediction``, a struct of ``lang`` (``und`` for a null
    text or one without letters, or when nothing was learned), ``score`` (how
    far the next best language falls behind, 0 to 1) and ``phrase_rate``
    (phrases for each letter or gap; 1 when nothing of the text was seen in the
    language). Of languages with equal counts the first by name wins. The input
    columns come back as the struct ``doc``, so no name can clash.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = load_parser(samples) if samples else None
        for column in columns:
            names, scores, rates = [], [], []
            for texts in text_runs(column):
                if parser is None:
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    rates += [1.0] * len(texts)
                    continue
                found, sizes = parser.phrases(texts)
                order = np.sort(found, axis=1)
                second = order[:, 1] if found.shape[1] > 1 else sizes + 1
                known = sizes > 0
                score = 1 - order[:, 0] / np.maximum(second, 1)
                names += [parser.languages[i] if k else UNKNOWN for i, k in zip(found.argmin(axis=1), known)]
                scores += np.where(known, score, 0.0).tolist()
                rates += np.where(known, order[:, 0] / np.maximum(sizes, 1), 1.0).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())],
                PREDICTION.names)

    return small_batches(docs).select(F.struct("*").alias("doc"),
                                      F.arrow_udf(run, PREDICTION)("text").alias("prediction"))
