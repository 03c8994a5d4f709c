import random

import pytest

from skyledger.llm import bpe
from tests.llm.plain import collect_by_id
from tests.support.plans import explain_plan

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark, rank_file):
    return bpe.Vocabulary.read(spark, str(rank_file))


def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, tokenizer, odd_texts
):
    # Fuzz the characters that affect the split pattern, and word lengths around the heap-merge threshold.
    rng = random.Random(1)
    characters = " \n\t\r\x0b\x1c\x85  ​'sdt.,!1²éß漢́\U0001f600"
    fragments = [*characters, "  ", "'re", "'LL", "the", "<|endoftext|>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    repetitive_texts = [
        unit * count
        for unit in ("a", " ", "ab", "é", "=", "0")
        for count in (2, 3, 7, 63, 64, 65, 512, 513, 1025)
    ]
    random_words = [
        "".join(rng.choices("etaoinshr", k=length))
        for length in (128, 1024, 1025, 5000)
    ]
    texts = [*odd_texts, *fuzz_texts, *repetitive_texts, *random_words]
    docs = spark.createDataFrame(
        [(*item, "old") for item in enumerate(texts)],
        "doc_id int, text string, ids string",
    )
    actual = collect_by_id(bpe.round_trip(docs.coalesce(2), vocabulary))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == tokenizer.encode_ordinary(text or ""), repr(text)[
            :200
        ]
        assert actual[doc_id].decoded == (text or "").encode()


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark):
    vocabulary = bpe.Vocabulary.of(
        {**BYTE_VOCAB, b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    docs = spark.createDataFrame(
        [("abc",), ("aaa",), ("aaab",), ("xyz",), ("xyzx",)], "text string"
    ).coalesce(1)
    expected = [[97, 256], [258, 97], [258, 257], [259], [120, 121, 122, 120]]
    assert [row.ids for row in bpe.encode(docs, vocabulary).collect()] == expected


def test_decode_handles_null_empty_and_invalid_ids(spark):
    id_lists = [[104, 105], [0xC3], [], None, [104, 999], [None], [-1], [2**40]]
    docs = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<bigint>"
    ).coalesce(1)
    decoded = [
        row.decoded for row in bpe.decode(docs, bpe.Vocabulary.of(BYTE_VOCAB)).collect()
    ]
    assert decoded == [b"hi", b"\xc3", b"", b"", None, None, None, None]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_handles_empty_input_without_shuffle(spark, texts):
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    result = bpe.round_trip(docs, bpe.Vocabulary.of(BYTE_VOCAB))
    assert [(row.ids, row.decoded) for row in result.collect()] == [([], b"")] * len(
        texts
    )
    assert "Exchange" not in explain_plan(result)
