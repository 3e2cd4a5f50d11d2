import hashlib
import os
import random
import sys
import time
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from wardline.llm import pieces, simple8b
from wardline.llm.bpe_automaton import Automaton, WordCodec, encode_and_decode, read_tokenizer
from wardline.llm.pieces import AGREED, Splitter
from wardline.llm.token_files import BYTE_LEVEL, read_token_files, write_token_files


def byte_level():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def rows_of(texts):
    pick = random.Random(4)
    mixed = ["".join(pick.choice("aehlnst' \n!é中9") for _ in range(pick.randrange(400))) for _ in range(50)]
    return [(3 * i % 70, t, "src") for i, t in enumerate([*texts, *mixed])] + [(None, "no id", None)]


@pytest.mark.parametrize("numbers", [
    [], [0], [2**64 - 1], [2**60 - 1, 2**60, 0, 2**64 - 1] * 70, [0] * 1000, [1] * 129,
    [2**(i % 64) for i in range(1000)], [50256, 3, 11, 262] * 100])
def test_packed_numbers_come_back(numbers):
    values = np.array(numbers, np.uint64)
    words, starts = simple8b.pack(values)
    assert simple8b.unpack(words, starts, len(values)).tolist() == numbers


def test_small_numbers_share_words():
    assert len(simple8b.pack(np.ones(120, np.uint64))[0]) == 2
    assert len(simple8b.pack(np.full(128, 50256, np.uint64))[0]) == 43


def test_token_files_hold_the_librarys_ids(spark, scratch, odd_texts):
    rows, tokenizer = rows_of(odd_texts), Tokenizer.from_str(byte_level())
    out = f"{scratch}/token-files"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), byte_level(), out)
    got = sorted(map(tuple, read_token_files(spark, out).collect()), key=lambda r: r[1])
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_token_files_of_an_empty_table(spark, scratch):
    out = f"{scratch}/no-token-files"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), byte_level(), out)
    assert read_token_files(spark, out).count() == 0


def test_word_codec_equals_the_library(spark, odd_texts):
    rows, tokenizer = rows_of(odd_texts), Tokenizer.from_str(read_tokenizer())
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = [tuple(r) for r in encode_and_decode(docs, read_tokenizer()).collect()]
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         tokenizer.decode(ids, skip_special_tokens=False)))
    key = lambda r: (str(r[0]), r[2])
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_automaton_merges_in_order():
    """Made-up merges with equal neighbours, against merging one pair after another."""
    vocab = {t: i for i, t in enumerate(["a", "b", "aa", "ab", "aab", "ba", "aaaa", "bab"])}
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "a"), ("aa", "aa"), ("b", "ab")]
    automaton = Automaton(vocab, merges)
    for number in range(1, 1 << 11):
        word = bin(number)[3:].replace("0", "a").replace("1", "b")
        parts = list(word)
        for a, b in merges:
            at = 0
            while at < len(parts) - 1:
                if (parts[at], parts[at + 1]) == (a, b):
                    parts[at:at + 2] = [a + b]
                at += 1
        assert [automaton.labels[i] for i in automaton.encode(word)] == parts


def test_arcs_met_before_are_not_worked_out_again():
    """Made-up words of common syllables: once their arcs are known, reading them is a single call."""
    pick, codec, calls = random.Random(5), WordCodec(read_tokenizer()), []
    words = ["".join(pick.choices(["the", "ing", "tion", "re", "an", "es", "qu", "ou", "b"], k=6)) for _ in range(5000)]
    first = [codec.automaton.encode(w) for w in words]
    sys.setprofile(lambda frame, event, _: calls.append(frame.f_code.co_name) if event == "call" else None)
    try:
        again = list(map(codec.automaton.encode, words))
    finally:
        sys.setprofile(None)
    assert again == first and calls == ["encode"] * len(words)


def test_a_long_word_equals_the_library():
    """A made-up word of 200,000 letters, against the library."""
    word, tokenizer = "ththeinganaaaesx" * 12_500, Tokenizer.from_str(read_tokenizer())
    ids, _ = WordCodec(read_tokenizer()).encode([word])
    assert ids.tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_agreed_characters_split_and_fold_as_in_the_library():
    words, plain = Tokenizer.from_str(read_tokenizer()), Tokenizer.from_str(byte_level())
    split = Splitter(plain, BYTE_LEVEL)
    for char in regex.findall(f"[{AGREED}]", "".join(chr(c) for c in range(0x1FFFF) if not 0xD800 <= c < 0xE000)):
        text = f"a{char}a1{char}1!{char}!"
        assert split(text) == [text[a:b] for _, (a, b) in plain.pre_tokenizer.pre_tokenize_str(text)], hex(ord(char))
        assert words.normalizer.normalize_str(text) == WordCodec._normalize(text), hex(ord(char))


def test_a_worker_lets_go_of_tables_that_no_task_uses(monkeypatch):
    monkeypatch.setattr(pieces, "IDLE", 0.2)
    made = []
    make = lambda: made.append(1) or [1, 2]
    for _ in range(3):
        with pieces.worker_table("numbers", make) as table:
            assert table == [1, 2]
    assert len(made) == 1 and "numbers" in pieces._workers
    with pieces.worker_table("numbers", make):
        time.sleep(0.5)
    assert len(made) == 1 and "numbers" in pieces._workers
    time.sleep(1)
    assert "numbers" not in pieces._workers


def test_a_worker_hands_back_unused_memory_before_it_makes_a_table(monkeypatch):
    steps = []
    monkeypatch.setattr(pieces, "_hand_back", lambda: steps.append("hand back"))
    for _ in range(2):
        with pieces.worker_table("steps", lambda: steps.append("make") or [1]):
            pass
    assert steps == ["hand back", "make", "hand back"]
