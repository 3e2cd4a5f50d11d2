import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardline.llm.packing import choose_cuts, pack_documents, packed_documents

SCHEMA = "doc_id long, text string, ids string, start string"


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def padding(length, window):
    return 0 if length & (length - 1) == 0 else window - length


def test_cuts_cost_as_little_as_possible():
    """Against trying every place before each one."""
    pick = random.Random(5)
    for window in (8, 20, 64):
        for _ in range(60):
            places = [0]
            while len(places) < 50:
                places.append(places[-1] + pick.randrange(1, pick.choice([3, window + 1])))
            prices = [pick.choice([0, 1, 5]) for _ in places]
            costs = [0]
            for i in range(1, len(places)):
                costs.append(prices[i] + min(costs[j] + padding(places[i] - places[j], window)
                                             for j in range(i) if places[i] - places[j] <= window))
            cuts = choose_cuts(np.array(places), np.array(prices), window)
            ends = [0, *[places[i] for i in cuts]]
            assert ends[-1] == places[-1] and max(np.diff(ends)) <= window
            assert sum(padding(b - a, window) for a, b in zip(ends, ends[1:])) + sum(prices[i] for i in cuts) == costs[-1]


@pytest.mark.parametrize("window, parts", [(2048, 1), (64, 3), (1, 2)])
def test_every_token_lies_in_one_piece(spark, odd_texts, window, parts):
    pick, tokenizer = random.Random(window), Tokenizer.from_str(definition())
    texts = odd_texts if window > 1 else odd_texts[:12]
    texts = [*texts, *[" ".join(pick.choice(["Beds are full.", "Why?", "3.14", "no", "end\n", "好。"]) for _ in range(pick.randrange(99))) for _ in range(40)]]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(parts), definition(), window).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in found:
        assert len(piece.ids) == 4 * piece.length > 0
        documents[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert len(documents) == len(rows)
    for doc_id, text, *_ in rows:
        own = sorted(documents[doc_id], key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own]).tolist()[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window


def test_little_padding_and_few_cuts(spark, sf0001):
    pieces = packed_documents(spark, sf0001).collect()
    assert {p.ids_crc32 for p in pieces if p.length == 1 and p.start == p.doc_tokens - 1} <= {zlib.crc32(b"\x01\0\0\0")}
    filled = defaultdict(int)
    for p in pieces:
        filled[p.sequence_id] += p.length
    tokens = sum(filled.values())
    assert sum(padding(n, 2048) for n in filled.values()) < 0.01 * tokens
    assert len(filled) < 1.1 * tokens / 2048 + 8


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), definition()).count() == 0
