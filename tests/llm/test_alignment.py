"""Token links of two vocabularies against a plain version that encodes each text in one go."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm import alignment
from reelstats.llm.alignment import FIRST_VOCABULARY, SECOND_VOCABULARY, aligned, cuts, token_links

# Made-up texts; the last ones hold characters that one vocabulary alone writes in its own way.
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "The  cat,\n\n sat on   the mat.  ", " lead", "trail ",
         None, "", " ", "\n", "x" * 3000, "naïve café — 東京都 😀😀 привет", "<|endoftext|> <s> </s>", "tab\there\x00\x1c y",
         "a b 　 c", "half ▁ piece", "▁", "é ﬁ", "0123 456 7,890", "word " * 700, "'s 't don't I'll"]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, FIRST_VOCABULARY))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, SECOND_VOCABULARY))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(v): v for v in visible} | {chr(256 + i): v for i, v in enumerate(sorted({*range(256)} - {*visible}))}
    a_bytes = lambda i: bytes(table[c] for c in a.id_to_token(i))
    b_bytes = lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace("▁", " ").encode())
    docs = []
    for text in texts:
        x, y = (a.encode(" " + text).ids, b.encode(text)) if text else ([], [])
        if any(b"".join(map(to, ids)) != (" " + text).encode() for to, ids in ((a_bytes, x), (b_bytes, y)) if text):
            x, y = [], []
        groups, i, j = [], 0, 0
        while i < len(x):
            gx, gy = [x[i]], [y[j]]
            nx, ny = len(a_bytes(x[i])), len(b_bytes(y[j]))
            while nx != ny:
                if nx < ny:
                    i += 1
                    gx.append(x[i])
                    nx += len(a_bytes(x[i]))
                else:
                    j += 1
                    gy.append(y[j])
                    ny += len(b_bytes(y[j]))
            groups.append((gx, gy))
            i, j = i + 1, j + 1
        docs.append((x, y, groups, Counter((p, q) for gx, gy in groups for p in gx for q in gy)))
    holders = Counter(pair for *_, links in docs for pair in links)
    most = Counter()
    for (p, _), n in holders.items():
        most[p] = max(most[p], n)
    out = []
    for x, y, groups, links in docs:
        text = ";".join(f"{','.join(map(str, gx))}|{','.join(map(str, gy))}" for gx, gy in groups)
        out.append((len(x), len(y), len(groups), sum(links.values()),
                    sum(n for pair, n in links.items() if holders[pair] == most[pair[0]]),
                    sum(n * holders[pair] for pair, n in links.items()),
                    hashlib.sha256(text.encode()).hexdigest() if x else ""))
    return out, holders, most


def test_links_match_whole_encoding(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id int, text string").repartition(5)
    rows, pairs = aligned(docs)
    want, holders, most = plain(TEXTS)
    got = {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert [got[i] for i in range(len(TEXTS))] == want
    assert {(r.a_id, r.b_id): (r.holders, r.best) for r in pairs.collect()} == {
        pair: (n, n == most[pair[0]]) for pair, n in holders.items()}


def test_result_columns_with_null_and_repeated_ids(spark, tmp_path):
    rows = [(None, "one two", 1), (3, "one two", 2), (3, None, 3)]  # made up: a null id and a repeated one
    spark.createDataFrame(rows, "doc_id long, text string, n_links int").write.parquet(f"{tmp_path}/documents.parquet")
    result = token_links(spark, str(tmp_path))
    assert dict(result.dtypes) == dict(doc_id="bigint", n_a="bigint", n_b="bigint", n_groups="bigint", n_links="bigint",
                                       n_best="bigint", count_sum="bigint", groups_sha256="string")
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum, r.groups_sha256 == "") for r in result.collect()) == [
        (0, 2, 4, False), (3, 0, 0, True), (3, 2, 4, False)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_tokens_at_all(spark, rows):
    result, pairs = aligned(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in result.collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]
    assert pairs.count() == 0


def test_cuts_are_common_ends():
    a, b = cuts(np.array([1, 3, 6]), np.array([3, 4, 6]))
    assert (a.tolist(), b.tolist()) == ([2, 3], [1, 3])


def test_a_block_of_texts_is_cut_at_once(monkeypatch):
    held = [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (FIRST_VOCABULARY, SECOND_VOCABULARY)]
    aligner, calls = alignment.Aligner(*held), []
    monkeypatch.setattr(alignment, "cuts", lambda *ends: (calls.append(ends), cuts(*ends))[1])
    block = aligner.block(0, [*range(len(TEXTS))], [aligner.tokens(text) for text in TEXTS])
    assert len(calls) == 1
    assert block["n_groups"][0].as_py() == [row[2] for row in plain(TEXTS)[0]]


def test_long_texts_in_parts(monkeypatch):
    held = [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (FIRST_VOCABULARY, SECOND_VOCABULARY)]
    aligner = alignment.Aligner(*held)
    whole = [[side.tolist() for side in aligner.tokens(text)] for text in TEXTS]
    monkeypatch.setattr(alignment, "PART", 3)
    assert [[side.tolist() for side in aligner.tokens(text)] for text in TEXTS] == whole


def test_blocks_are_spread_over_files(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", 1)
    monkeypatch.setattr(alignment, "FILE_BLOCKS", 2)
    files, kept = [], alignment.stored
    monkeypatch.setattr(alignment, "stored", lambda *args: (files.append(kept(*args)), files[-1])[1])
    aligned(spark.createDataFrame([(i, "one two") for i in range(9)], "doc_id long, text string").coalesce(1))
    assert files[0].count() == 9 and len(files[0].inputFiles()) == 5
