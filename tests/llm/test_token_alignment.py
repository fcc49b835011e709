"""Alignments equal those of whole texts, encoded by the tokenizers' own libraries and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstep.llm import token_alignment as ta

ODD = [None, "", " ", "  ", "\n", " x", "x ", "x  \n ", "a  b", "a   b　 c", "▁", "so ▁ far", "<|endoftext|> </s><s>", "don't  we'll\tgo\r\n on",
       "漢字 かな 한글 漢", "“quoted” … ½ ﬁ", "\U0001f600 \U0001f469‍\U0001f4bb ok", "a\x00b \x1c c\x85 d", "1234567 89,0.5", "é ́x", "word " * 3000, "x" * 5000, " " * 3000]


def reports(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text, worked out link by link."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    enc = ta.encoders(ta.tokenizer_files())
    rows, counts = [], Counter()
    for text in texts:
        sides = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[tokens[i].as_py() for i in ids] for ids, tokens in zip(sides, (enc.a_bytes, enc.b_bytes))]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            sides = parts = [[], []]
        owners = [[k for k, token in enumerate(p) for _ in token] for p in parts]
        links = dict.fromkeys(zip(*owners))
        ends = [list(accumulate(map(len, p))) for p in parts]
        groups, begun = [], [0, 0]
        for x, y in links:
            if ends[0][x] == ends[1][y]:
                groups.append("|".join(",".join(map(str, side[s:e + 1])) for side, s, e in zip(sides, begun, (x, y))))
                begun = [x + 1, y + 1]
        pairs = [(sides[0][x], sides[1][y]) for x, y in links]
        counts.update(pairs)
        rows.append((len(sides[0]), len(sides[1]), groups, pairs))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, len(groups), len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, pairs in rows]


@pytest.mark.parametrize("most", [0, 10 ** 6])
def test_alignment_equals_whole_texts(spark, documents, prose, most):
    rng = random.Random(2)
    made_up = ["".join(rng.choice(["é", "un", "the", " ", " ", "  ", "\n", "s'", "ing", "7", "漢", " ", "."]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts = ODD + made_up + [prose(k, 80) for k in range(20)] + ["twice over"] * 2
    docs = documents(list(enumerate(texts))).repartition(3).withColumn("row", F.lit(1)).withColumn("counts", F.lit(2))
    got = {r[0]: tuple(r)[1:] for r in ta.alignment_report(spark, docs, ta.tokenizer_files(), broadcast_rows=most).collect()}
    wrong = [(texts[i], got[i], row) for i, row in enumerate(reports(texts)) if got[i] != row]
    assert not wrong


def test_empty_table(spark, documents):
    assert ta.alignment_report(spark, documents([]), ta.tokenizer_files()).collect() == []
