"""Token ids, token files, packing, piece counts and sharding against the tokenizers and plain sums."""

from __future__ import annotations

import os
import random
import struct
import uuid
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from cabflow.llm import packing, sharding, token_counts, token_files
from cabflow.llm.token_counts import SPACE, PieceCounter, count_tokens, unigram_vocabulary
from cabflow.llm.word_tokens import tokenizer_path

ODD = [None, "", " ", "\n\n", "Don't, WE'LL... ok.", "É. ß, ªº µ Ÿ", "İ ΑΣ \x1c x́", "ANKARA ÜNİVERSİTESİ, 1946 İ.", "<|endoftext|> a", "1,2. ,, x.,", "y" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    letters = "etaoinshrdlu"
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(draw.choice([3, 60, 900]))) for _ in range(80)]
    rows = list(enumerate(ODD + texts + texts[:3]))
    draw.shuffle(rows)
    return spark.createDataFrame([(i, t, 7, "s") for i, t in rows], "doc_id long, text string, start int, shard string").repartition(3)


@pytest.fixture(scope="module")
def ids(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_id_coding_round_trip():
    draw = np.random.default_rng(0)
    for size in (1, 3, 4, 5, 70_000):
        values = draw.integers(0, 2**32, size, dtype=np.uint32) >> draw.integers(0, 32, size, dtype=np.uint32)
        assert (token_files.decode_ids(*token_files.encode_ids(values), size) == values).all()


def test_ids_of_a_vocabulary_are_stored_without_sorting_them(monkeypatch):
    values = np.random.default_rng(3).integers(0, 50_000, 9_999).astype("<u4")
    expected = token_files.encode_ids(np.append(values, np.uint32(1 << 31)))[2][: len(values)]
    monkeypatch.setattr(np, "unique", None)
    stored = token_files.encode_ids(values)
    assert (token_files.decode_ids(*stored, len(values)) == values).all() and stored[2][: len(values)] == expected


def test_token_files(spark, docs, ids, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        expected = np.array([*ids[row.doc_id], 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    assert start == sum(len(x) + 1 for x in ids.values())
    token_files.write_token_files(docs.limit(0), path + "-empty", tokenizer_path(), end_id=2)
    assert token_files.read_token_files(spark, path + "-empty").count() == 0
    token_files.write_token_files(docs.selectExpr("nullif(doc_id, 20) doc_id", "text"), path + "-null", tokenizer_path(), 2)
    first = token_files.read_token_files(spark, path + "-null").where("start = 0").first()
    assert (first.doc_id, first.n_tokens) == (None, len(ids[20]) + 1)


@pytest.mark.parametrize("length", [2048, 64, 1])
def test_packing(docs, ids, length):
    pieces = packing.pack(docs, tokenizer_path(), end_id=1, length=length, open_windows=4).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        expected = np.array([*ids[doc_id], 1], "<u4")
        assert b"".join(own.ids) == expected.tobytes() and (own.doc_tokens == len(expected)).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    assert set(pieces.doc_id) == set(ids)
    sizes = pieces.groupby("sequence_id").length.sum()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
    padding = sum(length - n for n in sizes if n & (n - 1))
    assert sizes.max() <= length and padding <= packing.SMALL_GAP * len(sizes)
    assert packing.pack(docs.limit(0), tokenizer_path(), 1).count() == 0


def test_piece_counts_follow_the_tokenizer():
    draw = random.Random(1)
    for i in range(3000):
        vocabulary = {"".join(draw.choices("ab▁c", k=draw.randint(1, 4))): -float(draw.randint(1, 4)) for _ in range(9)}
        if i % 2:  # pieces of spaces, and none that goes on from one word to the next
            vocabulary = {"".join(sorted(piece, key=SPACE.__ne__)): score for piece, score in vocabulary.items()}
            vocabulary |= {SPACE * k: -float(draw.randint(1, 4)) for k in (1, 2, 4)}
        worst = min(vocabulary.values())
        exact = Tokenizer(models.Unigram([("<unk>", worst), *vocabulary.items()], 0, False))
        text = "".join(draw.choices("abc  d", k=draw.randint(0, 14)))
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        assert PieceCounter(list(vocabulary.items())).count(text) == len(exact.encode(spaced, add_special_tokens=False).ids)


def test_spaces_in_a_row_are_pieces():
    counter = PieceCounter(unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert [counter.count(text) for text in ("a b", "a    b", " foo", "foo ", " ")] == [2, 3, 2, 2, 1]


def unigram_file(pieces: list[tuple[str, float]]) -> bytes:
    """A SentencePiece unigram model with these pieces, as the file format's fields one by one."""

    def field(number: int, value: bytes) -> bytes:
        return bytes([number << 3 | 2, len(value)]) + value

    rows = [("<unk>", 0.0, b"\x18\x02"), *((piece, score, b"") for piece, score in pieces)]
    found = b"".join(field(1, field(1, piece.encode()) + b"\x15" + struct.pack("<f", score) + kind) for piece, score, kind in rows)
    return found + field(2, b"\x18\x01") + field(3, field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01")


def test_counts_equal_those_of_a_unigram_file(spark, tmp_path):
    pieces = [(SPACE, -2.5), ("a", -3.25), ("b", -3.5), ("c", -4.0), ("ab", -4.75), (SPACE + "a", -3.75), ("bca", -6.0), ("cab", -5.5), (SPACE + "ab", -7.25)]
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_file(pieces))
    assert unigram_vocabulary(str(path)) == pieces
    draw = random.Random(4)
    texts = ["".join(draw.choices("abc d", k=draw.randint(0, 20))) for _ in range(400)]
    exact = SentencePieceProcessor(model_file=str(path))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = count_tokens(docs, str(path)).collect()
    assert [r.n_tokens for r in sorted(counted)] == [len(exact.encode(text)) for text in texts]
    assert count_tokens(docs.limit(0), str(path)).count() == 0


def test_counts_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    counter = PieceCounter([(SPACE, -1.0), ("a", -2.0), ("b", -2.0), ("ab", -2.5)])
    texts = ["a b ab", "ba bb aab abb", "a b ab", "abab a", "ba"]
    assert [counter.count(t) for t in texts * 2] == [PieceCounter([(SPACE, -1.0), ("a", -2.0), ("b", -2.0), ("ab", -2.5)]).count(t) for t in texts * 2]
    assert len(counter) <= 3 and len(counter.older) <= 3


def test_counts_of_odd_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert len(counts) == docs.count() and counts[0] == counts[1] == 0 and min(counts.values()) >= 0


def test_shards(spark, docs):
    hot = spark.range(1000, 9000).selectExpr("id doc_id", "'the same text' text", "1 start", "'s' shard")
    rows = sharding.shard(docs.unionAll(hot), 5).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts) + 8000 and rows.doc_id.is_unique
    for row in rows[rows.doc_id < 1000].itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 5 and loads.max() - loads.min() < 0.05 * loads.mean()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sharding.shard(docs.limit(0), 5).count() == 0
