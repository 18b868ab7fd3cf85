"""Count a text's byte-level BPE tokens without building them.

The vocabulary is compiled into a deterministic transducer over bytes. Each
transition carries the number of tokens by which the count of the bytes read so
far changes, so a pre-token's count is the sum along its path. Two facts make
this possible: the tokens of a prefix are a prefix-wise function of the text,
and two tokens may stand side by side exactly when no merge across their border
comes before the merges that made them.

States and transitions are compiled when a text first needs them. Pre-token
borders come from the scan in ``vinca.llm.pretokens``, where the state maps of
chunks of text are composed by a parallel prefix scan.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinca.llm import pretokens
from vinca.llm.batches import small_batches

# Kept pre-token counts and compiled transitions per worker (about 100 and 300
# bytes each); beyond it they start anew.
KEPT_PIECES = 1_000_000
KEPT_TRANSITIONS = 500_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, other bytes for 256 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountTransducer:
    """The transducer of one tokenizer file (byte-level BPE, JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, letters = spec["model"]["vocab"], _byte_letters()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self.merges, made = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocabulary[left], vocabulary[right]
            self.merges[a, b] = rank
            made.setdefault(vocabulary[left + right], (a, b, rank))
        # What lies along a token's right and left edge, with the rank of the
        # merge that uses it up.
        self.right_edge, self.left_edge = {}, {}
        for token in vocabulary.values():
            for edge, side in ((self.right_edge, 1), (self.left_edge, 0)):
                part, used, parts = token, len(self.merges), []
                while True:
                    parts.append((part, used))
                    if part not in made:
                        break
                    used, part = made[part][2], made[part][side]
                edge[token] = parts
        # The tokens as a tree of bytes: (node, byte) to node; node to token.
        self.children: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        for text, token in vocabulary.items():
            if text in special:
                continue
            node = 0
            for letter in text:
                self.inner.add(node)
                node = self.children.setdefault((node, letters[letter]), len(self.children) + 1)
            self.token_at[node] = token
        self.borders: dict[tuple[int, int], bool] = {}
        self.kept: dict[str, int] = {"": 0}
        self._restart()

    def _restart(self) -> None:
        first = ((0, -1, 0),)
        self.states, self.numbers = [first], {first: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged together.
        At equal rank the pair further left merges first."""
        known = self.borders.get((left, right))
        if known is None:
            known = not any(
                (rank := self.merges.get((a, b))) is not None and rank < used_a and rank <= used_b
                for a, used_a in self.right_edge[left] for b, used_b in self.left_edge[right])
            self.borders[left, right] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: next state and change of
        the count. A state lists the places where a token may have begun: its
        node in the tree, the token before it, and the count up to there,
        relative to the count of all bytes read."""
        open_at, last, change = [], None, 0
        for node, before, count in self.states[state]:
            child = self.children.get((node, byte))
            if child is None:
                continue
            token = self.token_at.get(child)
            if last is None and token is not None and \
                    (before < 0 or self._border_holds(before, token)):
                last, change = token, count + 1
            if child in self.inner:
                open_at.append((child, before, count))
        following = (*((node, before, count - change) for node, before, count in open_at),
                     (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        step = self.steps[state << 8 | byte] = (number, change)
        return step

    def count_piece(self, piece: bytes) -> int:
        """Tokens of one pre-token."""
        steps, state, total = self.steps, 0, 0
        for byte in piece:
            state, change = steps.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text. Special tokens' strings count as one each."""
        totals, parts, owner = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            between = self.special.split(text) if self.special else [text]
            totals[i] = len(between) - 1
            parts += between
            owner += [i] * len(between)
        if len(self.kept) > KEPT_PIECES:
            self.kept = {"": 0}
        if len(self.steps) > KEPT_TRANSITIONS:
            self._restart()
        kept, cut = self.kept, pretokens.cut(parts)
        for piece in set().union(*cut).difference(kept):
            kept[piece] = self.count_piece(piece.encode())
        for i, pieces in zip(owner, cut):
            totals[i] += sum(map(kept.__getitem__, pieces))
        return totals


@lru_cache(maxsize=2)
def load_transducer(path: str) -> CountTransducer:
    """The transducer of the file at ``path``, made once per worker."""
    return CountTransducer(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Token counts of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row. A null text counts as
    empty: no bytes, no tokens. Other columns are neither read nor returned.
    ``tokenizer_path`` is read by the workers.
    """
    def run(batches):
        transducer = load_transducer(tokenizer_path)
        for batch in batches:
            counts = [n for texts in pretokens.text_runs(batch.column("text"))
                      for n in transducer.count(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                        .cast("long").alias("n_bytes"))
    return (small_batches(texts).mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
