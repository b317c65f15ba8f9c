import base64
import hashlib
import os
import random

import pytest
import tiktoken

from reelstats.llm import tokens
from reelstats.llm.transducer import Transducer


@pytest.fixture(scope="module")
def ranks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _random_text(rng):
    alphabets = ["ab", "aeiou thns", "éàü  ", "漢字かな", "\n\t \x0b\x1c\x85 ", ".-=*#'sreltd", "0127²½", "😀́"]
    return "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 120)))


def test_random_texts_encode_as_the_reference_does(ranks, reference):
    rng = random.Random(5)
    words = tokens._Words(Transducer(ranks, max_states=500))
    for text in [_random_text(rng) for _ in range(3000)] + ["", " ", "a  b ", " \n x", "<|endoftext|>"]:
        expected = reference.encode_ordinary(text)
        got = tokens.encode_text(text, words)
        assert list(memoryview(got).cast("I")) == expected, repr(text)


def test_long_pieces_settle_on_the_way(ranks, reference):
    words = tokens._Words(Transducer(ranks))
    for text in ["a" * 30_000, "ab" * 9000, " " * 10_000, "-=" * 7000 + "x"]:
        assert list(memoryview(tokens.encode_text(text, words)).cast("I")) == reference.encode_ordinary(text)


def test_equal_places_of_states_are_held_once(ranks):
    machine = Transducer(ranks)
    for word in ("unbelievably", "incomprehensibilities", "xqzzjkw", "antidisestablishmentarianism"):
        machine.encode(word.encode())
    places = [place for state in machine.states.values() for place in state.places]
    assert len({id(place) for place in places}) == len(set(places)) < len(places)


def test_decoding_joins_characters_split_over_tokens(ranks, monkeypatch):
    monkeypatch.setattr(tokens, "DECODE_BLOCK", 1)
    table = [t for t, _ in sorted(ranks.items(), key=lambda x: x[1])]
    ids = b"".join(ranks[bytes((b,))].to_bytes(4, "little") for b in "é漢😀".encode())
    assert tokens.decode_text(ids, table) == "é漢😀"


def test_round_trip_keeps_other_columns(spark, reference):
    rows = [(1, None, "x"), (2, "", None), (None, "Là-bas  in the\nhouse's 3rd", "y"), (2, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = tokens.decode(tokens.encode(df)).collect()
    assert [(r.doc_id, r.text, r.decoded) for r in out] == [(i, t, t or "") for i, t, _ in rows]
    assert tokens.encode(df.limit(0)).count() == 0


def test_digests(spark, reference, tmp_path):
    rows = [(1, "One text, and 2 more."), (2, None), (3, "漢字  ")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in tokens.token_digests(spark, str(tmp_path)).collect():
        text = dict(rows)[row.doc_id] or ""
        ids = reference.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
