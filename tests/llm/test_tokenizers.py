"""Token operators against the tokenizer libraries, on whole texts."""

import base64
import os
import random
import tracemalloc
import unicodedata
import weakref
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import awkward_texts
from vinca.llm import byte_bpe, language, pretokens, token_counts, token_files
from vinca.llm.queries import tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
COUNTED = tokenizer_file("byte_bpe_50k.json")
WORDED = tokenizer_file("word_bpe_49k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n=4000):
    rng = random.Random(3)
    parts = [*"ab1'' srelvtdm.,\n\t é€😀!Σ", "<|endoftext|>", "aaa", "the", "    ", " ", "é", "ABC"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_character_classes_take_little_memory():
    tracemalloc.start()
    classes = pretokens.character_classes.__wrapped__()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6
    kinds = [classes[ord(c)] for c in "aé\U0001d400१5\u3000 .\uffff\U0010ffff"]
    assert kinds == [pretokens.LETTER] * 3 + [pretokens.NUMBER] * 2 + [pretokens.SPACE_RUN] * 2 + [pretokens.OTHER] * 3


def test_pretokens_join_to_the_text():
    texts = random_texts() + [t or "" for t in awkward_texts()]
    assert ["".join(p) for p in pretokens.cut(texts)] == texts


def test_byte_bpe_ids_and_round_trip(spark, awkward):
    ranks, own = byte_bpe.load_ranks(RANKS), library()
    texts = random_texts()
    assert [i.tolist() for i in ranks.encode(texts)] == [own.encode_ordinary(t) for t in texts]
    rows = byte_bpe.decode(byte_bpe.encode(awkward, RANKS), RANKS).collect()
    for r in rows:
        text = awkward_texts()[r["doc_id"]] or ""
        assert r["ids"] == own.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
        assert [text.encode()[a:b] for a, b in zip([0, *r["ends"]], r["ends"])] == \
            [own.decode_single_token_bytes(i) for i in r["ids"]]
    assert len(rows) == len(awkward_texts())
    at_once = byte_bpe.round_trip(awkward, RANKS)
    assert sorted(at_once.collect()) == sorted(rows)
    assert at_once.schema == byte_bpe.decode(byte_bpe.encode(awkward, RANKS), RANKS).schema


def test_token_counts(awkward):
    own = Tokenizer.from_file(COUNTED)
    texts = random_texts()
    want = [len(e.ids) for e in own.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.load_transducer(COUNTED).count(texts) == want
    for r in token_counts.count_tokens(awkward, COUNTED).collect():
        text = awkward_texts()[r["doc_id"]] or ""
        n = len(own.encode(text, add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len(text.encode()), n, n > 512)


def test_letters_that_python_does_not_know():
    """Both libraries know more letters and numbers than Python does."""
    texts = [f"a{chr(c)}'s {chr(c)}1" for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"
             and pretokens.character_classes()[c] != pretokens.OTHER]
    assert len(texts) > 4000
    own, counted = library(), Tokenizer.from_file(COUNTED)
    assert [i.tolist() for i in byte_bpe.load_ranks(RANKS).encode(texts)] == [own.encode_ordinary(t) for t in texts]
    assert token_counts.load_transducer(COUNTED).count(texts) == [
        len(e.ids) for e in counted.encode_batch(texts, add_special_tokens=False)]


def test_sequence_files(repeated, tmp_path):
    own = Tokenizer.from_file(WORDED)
    index = token_files.write_sequences(repeated, WORDED, str(tmp_path / "ids"), length=64)
    rows = sorted(token_files.read_documents(index).collect(), key=lambda r: r["start"])
    assert len(rows) == repeated.count()
    assert [r["doc_id"] for r in rows if r["doc_id"] is not None] == sorted([*range(20)] * 2)
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
        if r["doc_id"] is not None:
            ids = own.encode(awkward_texts()[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    for row in index.select("file").distinct().collect():
        with pa.memory_map(row["file"]) as source:
            batches = list(pa.ipc.open_stream(source))
            assert all(b.schema.field("ids").type.list_size == 64 for b in batches)


def test_word_tokenizer_equals_library():
    texts, tokenizer = random_texts(), token_files.WordTokenizer(WORDED)
    plain = [t.replace("<|", "") for t in texts]
    for part in (plain, texts):
        ids, sizes = tokenizer.encode(pa.array(part, pa.large_string()))
        got = [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])]
        assert got == [e.ids for e in tokenizer.library.encode_batch(part, add_special_tokens=False)]


def test_empty_tables(empty):
    assert byte_bpe.decode(byte_bpe.encode(empty, RANKS), RANKS).count() == 0
    assert byte_bpe.round_trip(empty, RANKS).count() == 0
    assert token_counts.count_tokens(empty, COUNTED).count() == 0
    assert token_files.read_documents(token_files.write_sequences(empty, WORDED)).count() == 0


def test_tokenizer_folder_is_named_by_the_environment():
    assert RANKS.startswith(os.environ["TOKENIZER_DIR"])


def test_a_worker_drops_the_tables_of_the_step_before():
    parser = weakref.ref(language.load_parser((("en", "some words to learn from"),)))
    assert parser() is language.load_parser((("en", "some words to learn from"),))
    ranks = byte_bpe.load_ranks(RANKS)
    assert parser() is None and byte_bpe.load_ranks(RANKS) is ranks
