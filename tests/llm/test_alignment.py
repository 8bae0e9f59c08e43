"""Token alignment against whole texts encoded by the tokenizer libraries; all texts are made up for the test."""

import os
from collections import Counter

import numpy as np
import pytest

from surveyweave.llm.alignment import PairIndex, align_tokens, byte_tokens, piece_tokens, possible_pairs


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as source, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        return source.read(), model.read()


def test_pair_index_numbers_members_only():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 50, 20_000))
    index = PairIndex(keys)
    assert sorted(index(keys)) == [*range(len(keys))] and (index(keys + (1 << 51)) == -1).all()
    assert PairIndex(keys[:0])(keys[:3]).tolist() == [-1] * 3


def test_possible_pairs_end_alike():
    first, second = [b"ab", b"b", b"", b"cab"], [b"b", b"ab", b"xab", b"", b"b"]
    expected = [a * 5 + b for a, s in enumerate(first) for b, t in enumerate(second) if s and t and (s.endswith(t) or t.endswith(s))]
    assert possible_pairs(first, second).tolist() == expected


def test_alignment_equals_whole_texts(spark, files):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    one, two = tokenizers.Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    one.encode_special_tokens = True
    first, second = byte_tokens(files[0]), piece_tokens(files[1])
    texts = [None, "", " ", "a  b", "  lead", "trail \n ", " \n x", "x▁y z", "\xa0 b\xa0 b", "中文 １２ 3 的 。 x", "<|endoftext|> </s> <s> <0x41>", "é\x85 q", "\x00 a", "👍🏽 x　 y", "don't 's"]
    texts += ["the cat sat on the mat. " * 9, "the cat sat on the mat. " * 9, "word " * 40_000, "z" * 3000]
    texts += ["".join(map(chr, np.random.default_rng(i).choice([32, 32, 97, 101, 116, 104, 10, 160, 233, 0x3042, 0x2028], 60))) for i in range(200)]

    expected, count = [], Counter()
    for text in texts:
        a, b = one.encode(f" {text or ''}", add_special_tokens=False).ids, two.encode(text or "")
        spelled = [b"".join(table[i] for i in ids) for table, ids in ((first, a), (second, b))]
        if not text or spelled != [f" {text}".encode()] * 2:
            expected.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((first, a), (second, b))]
        shared = sorted(set(ends[0]) & set(ends[1]))
        links = [(a[ends[0].index(e)], b[ends[1].index(e)]) for e in shared] if len(text) < 3001 else [*zip(a, b)]
        cut = [np.searchsorted(own, [0, *shared], "right") for own in ends]
        groups = ["|".join(",".join(map(str, ids[c[k] : c[k + 1]])) for ids, c in zip((a, b), cut)) for k in range(len(shared))]
        expected.append((a, b, links, groups))
        count.update(links)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id bigint, text string, groups string").repartition(20)
    got = align_tokens(docs, *files).orderBy("doc_id").collect()
    for row, (a, b, links, groups) in zip(got, expected, strict=True):
        best = sum(count[pair] == top[pair[1]] for pair in links)
        assert tuple(row)[1:] == (len(a), len(b), len(groups), len(links), best, sum(count[pair] for pair in links), ";".join(groups))


def test_no_texts(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *files).count() == 0
