"""Token alignment against a plain merge of both tokenizers' own output."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quayline.llm.token_alignment import aligned_tokens, merge_path
from tests.llm.made_up import SCHEMA, odd_rows, words

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def _brute_force(texts):
    """Groups and counts of every text by walking along its bytes."""
    first = Tokenizer.from_file(FILES[2])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    # The 256 characters that stand for bytes in a byte-level vocabulary.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a.ids]
        b = second.encode(text or "", num_threads=1)
        bytes_b = [bytes([int(second.IdToPiece(i)[3:5], 16)]) if second.IsByte(i)
                   else second.IdToPiece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out.append(([], [], []))
            continue
        groups, i, j, at_a, at_b, own = [], 0, 0, 0, 0, ([], [])
        while i < len(a.ids) or j < len(b):
            if at_a <= at_b:
                own[0].append(a.ids[i])
                at_a, i = at_a + len(bytes_a[i]), i + 1
            else:
                own[1].append(b[j])
                at_b, j = at_b + len(bytes_b[j]), j + 1
            if at_a == at_b:
                groups.append(own)
                own = ([], [])
        out.append((a.ids, b, groups))
    links = Counter((g[0][-1], g[1][-1]) for *_, groups in out for g in groups)
    highest = {}
    for (_, b), n in links.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for a, b, groups in out:
        counts = [(links[g[0][-1], g[1][-1]], g[1][-1]) for g in groups]
        rows.append((len(a), len(b), len(groups), len(groups), sum(n == highest[b] for n, b in counts),
                     sum(n for n, _ in counts),
                     ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    return rows


@pytest.mark.parametrize("work", [7, 1 << 16])
def test_groups_match_a_plain_merge(spark, work):
    rng = random.Random(work)
    texts = ["x", " leading  and trailing ", "tab\tand\r\n\nlines", "été façade <|endoftext|> <s> ▁ odd",
             "été façade <|endoftext|> <s> </s>", "漢字 \U0001F600\U0001F601 ﬁ", "a\u0000b", "<0x41>", None, "",
             *[" ".join(words(rng, rng.randrange(1, 60))) for _ in range(20)], "x" * 3000, "na " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in aligned_tokens(docs, *FILES[:2], work=work).collect())
    assert [r[1:] for r in found] == _brute_force(texts)


def test_odd_and_empty_tables(spark):
    rows = aligned_tokens(spark.createDataFrame(odd_rows(), SCHEMA), *FILES[:2]).collect()
    assert len(rows) == len(odd_rows())
    assert all(not any(r[1:]) for r in rows if r.doc_id in (4, 5, 12))
    assert aligned_tokens(spark.createDataFrame([], SCHEMA), *FILES[:2]).collect() == []


def test_pieces_hold_equal_work_and_keep_equal_values_together():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 50))) for _ in range(2))
        work = int(rng.integers(1, 9))
        i, j = merge_path(a, b, work)
        assert (i[0], j[0], i[-1], j[-1]) == (0, 0, len(a), len(b))
        assert (np.diff(i + j) <= work + 1).all() and (np.diff(i) >= 0).all() and (np.diff(j) >= 0).all()
        for n, m in zip(i, j):
            assert not len(a[:n]) or not len(b[m:]) or a[:n].max() < b[m:].min()
            assert not len(b[:m]) or not len(a[n:]) or b[:m].max() < a[n:].min()
