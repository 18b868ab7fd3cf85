"""The jobs' digest columns against hashlib, zlib and the tokenizer library."""

import hashlib
import re
import zlib

import pytest

from tests.llm.conftest import awkward_texts
from tests.llm.test_tokenizers import library
from vinca.llm import queries


@pytest.fixture(scope="module")
def folder(awkward, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    awkward.write.parquet(f"{path}/documents.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_digests_of_equal_texts(spark, folder):
    plain = [re.sub("[\x20\x09-\x0D]+", " ", text or "") for text in awkward_texts()]
    rows = queries.equal_texts(spark, folder).collect()
    assert len(rows) == len(plain)
    for r in rows:
        same = [i for i, text in enumerate(plain) if text == plain[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == \
            (same[0], len(same), r["doc_id"] == same[0], sha256(plain[r["doc_id"]]))


def test_sizes_and_checksums_of_shards(spark, folder):
    rows = queries.balanced_shards(spark, folder).collect()
    assert len(rows) == len(awkward_texts())
    for r in rows:
        raw = (awkward_texts()[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(raw) + 1, zlib.crc32(raw), "bytes")
        assert 0 <= r["shard"] < 16


def test_token_digests(spark, folder):
    encoder = library()
    rows = queries.byte_bpe_round_trip(spark, folder).collect()
    assert len(rows) == len(awkward_texts())
    for r in rows:
        text = awkward_texts()[r["doc_id"]] or ""
        ids = encoder.encode_ordinary(text)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == \
            (len(ids), sha256(",".join(map(str, ids))), sha256(text))
