import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bursalens.llm import bpe
from bursalens.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_doc_id, corpus

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "It's THEY'LL   we'd ''s 3.14 x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} ǅ 한국어 漢字 \x1c\x85\N{EM SPACE}.",
    *["a" * length for length in (2, 3, 63, 64, 65, 66)],
    "thethe" * 500 + "!?" * 100,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_reference_tokenizer(spark, name):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 10)]
    tokenizer = Tokenizer.from_file(path(name))
    actual = bpe.round_trip(
        corpus(spark, rows), bpe.load_vocabulary(path(name)), ["doc_id", "text"]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_matches_reference_on_code_points_and_random_strings(name):
    rng = random.Random(0)
    code_points = [*range(0x3000), *range(0xE000, 0x20000, 37)]
    texts = [f"A{chr(code)}b {chr(code)}. 1{chr(code)}" for code in code_points]
    for alphabet in ("aeinrst", "ab' sT\n.1é", [chr(code) for code in range(0x250)]):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(500)
        ]

    expected = Tokenizer.from_file(path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = bpe.load_vocabulary(path(name)).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = bpe.load_vocabulary(path(TOKENIZER_FILES[1]))
    decoded_df = bpe.decode(
        bpe.encode(corpus(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    assert collect_by_doc_id(decoded_df, "decoded") == {
        doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS
    }

    invalid_ids_df = literal_table(
        spark, [(1, None), (2, [None, -1, 0, 10**6])], "doc_id bigint, ids array<int>"
    )
    assert collect_by_doc_id(bpe.decode(invalid_ids_df, vocabulary), "decoded") == {
        1: "",
        2: "!",
    }
    assert bpe.round_trip(corpus(spark, []), vocabulary).count() == 0
    assert vocabulary.encode(pa.array([""])).to_pylist() == [[]]


def test_rejects_unsupported_vocabulary_type(tmp_path):
    spec = {
        "model": {"type": "WordPiece"},
        "pre_tokenizer": None,
        "decoder": None,
        "added_tokens": [],
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))
