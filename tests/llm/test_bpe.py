import hashlib
import random
import struct
import subprocess
import sys

import pyarrow as pa
import pytest
import tiktoken

from stationflow.llm import plans
from stationflow.llm.bpe import SPLIT_PATTERN, Tokenizer, Vocabulary
from stationflow.llm.runtime import broadcast
from stationflow.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_sorted_tuples, generate_text

# Synthetic edge cases for splitting: contractions, whitespace, long runs and multi-byte characters.
FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "e",
    " ",
    "  ",
    "\n",
    " \n",
    "\x1c",
    "\xa0",
    "!",
    "12",
    "é",
    "漢字",
    "😀",
    " the",
]
FRAGMENTS += ["a" * 40, " " * 30, "?" * 25, "<|endoftext|>", "\U000e0080", "\0"]


@pytest.fixture(scope="module")
def whole(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("chunk, overlap", [(5, 5), (24, 9)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, whole, chunk, overlap
):
    rng = random.Random(chunk)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(300)]
    tokenizer = Tokenizer(spark, vocabulary, chunk, overlap)
    encoded_df = tokenizer.encode(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    rows = sorted(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    )
    assert [row.token_ids for row in rows] == [
        whole.encode_ordinary(text) for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == texts


def test_splits_prose_per_chunk_and_keeps_long_word_intact(spark, vocabulary):
    docs_df = spark.createDataFrame(
        [(1, generate_text(1, 400)[:1000]), (2, "z" * 1000)], DOCUMENTS_SCHEMA
    )
    pieces_df = Tokenizer(spark, vocabulary, 100, 20).pieces(docs_df)
    assert dict(pieces_df.groupBy("document.doc_id").count().collect()) == {1: 10, 2: 1}


@pytest.mark.parametrize(
    "text",
    [
        "ab" * 60_000 + "\u0558's",
        *(
            f"a{gap * 20_000}{end}"
            for gap in (" ", "\n\xa0")
            for end in ("", "b", " \x1c")
        ),
    ],
    ids=range(7),
)
def test_long_piece_encoding_matches_reference(vocabulary, whole, text):
    assert vocabulary.encode(text).tolist() == whole.encode_ordinary(text)


def test_broadcast_vocabulary_unpickles_without_package(spark, vocabulary, whole):
    broadcast_vocabulary = broadcast(spark, Vocabulary(vocabulary.ranks))
    script = "import pickle, sys; sys.modules['stationflow'] = None; print(*pickle.load(sys.stdin.buffer).encode('a'))"
    with open(broadcast_vocabulary._path, "rb") as pickle_file:
        assert (
            int(
                subprocess.check_output(
                    [sys.executable, "-c", script], stdin=pickle_file
                )
            )
            == whole.encode("a")[0]
        )


def test_handles_edge_case_rows(spark, vocabulary, whole):
    long_text = generate_text(2, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (3, long_text + "!"),
        (4, " " * 1_100_000 + "x"),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 as token_ids", "2 as chunk"
    )
    tokenizer = Tokenizer(spark, vocabulary)
    encoded_rows = (
        tokenizer.encode(docs_df)
        .withColumn("decoded", tokenizer.decode("token_ids").cast("string"))
        .collect()
    )
    assert to_sorted_tuples(
        (r.doc_id, r.decoded) for r in encoded_rows
    ) == to_sorted_tuples((doc_id, text or "") for doc_id, text in rows)
    assert all(
        row.token_ids == whole.encode_ordinary(row.decoded)
        for row in encoded_rows
        if row.doc_id != 4
    )
    assert tokenizer.encode(docs_df.limit(0)).collect() == []


def test_decode_returns_raw_bytes(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([vocabulary.ranks[b"\xc3"]],), (None,), ([10**6],), ([-1],)], "ids array<int>"
    )
    decoded_rows = ids_df.select(Tokenizer(spark, vocabulary).decode("ids")).collect()
    assert [row[0] for row in decoded_rows] == [b"\xc3", b"", None, None]


def test_round_trip_plan(spark, data_root, whole):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for doc in plans.read(spark, data_dir).collect():
        ids = whole.encode_ordinary(doc.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(b).hexdigest() for b in (packed, doc.text.encode())),
            )
        )
    assert to_sorted_tuples(
        plans.bpe_round_trip(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_histogram_statistics_match_raw_lengths(spark, vocabulary, whole):
    texts = [
        None,
        "",
        "same",
        "same",
        generate_text(0, 9000),
        *(generate_text(n, n) for n in range(1, 96)),
    ]
    lengths = sorted(len(whole.encode_ordinary(text or "")) for text in texts)
    docs_df = spark.createDataFrame(
        [(None, text) for text in texts], DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 as n_tokens")
    histogram_df = length_histogram(docs_df, Tokenizer(spark, vocabulary))
    histogram_df = spark.createDataFrame(histogram_df.collect(), histogram_df.schema)

    def build_expected_row(n: int) -> tuple:
        cumulative_count = sum(x <= n for x in lengths)
        tail = [x for x in lengths if x >= n]
        return (
            n,
            lengths.count(n),
            cumulative_count,
            len(tail),
            sum(tail),
            cumulative_count / 100,
            sum(min(x, n) for x in lengths),
        )

    assert sorted(histogram_df.collect()) == [
        build_expected_row(n) for n in sorted(set(lengths))
    ]
    quantiles = dict(length_quantiles(histogram_df, [0, 0.07, 0.5, 0.505, 1]).collect())
    assert quantiles == {
        0: 0,
        0.07: lengths[6],
        0.5: lengths[49],
        0.505: lengths[50],
        1: lengths[-1],
    }
    assert sorted(truncation_report(histogram_df, [0, 101, 10**10]).collect()) == [
        (
            n,
            sum(x > n for x in lengths),
            sum(max(x - n, 0) for x in lengths),
            sum(min(x, n) for x in lengths),
        )
        for n in (0, 101, 10**10)
    ]


def test_empty_input_produces_empty_histogram(spark, vocabulary):
    histogram_df = length_histogram(
        spark.createDataFrame([], DOCUMENTS_SCHEMA), Tokenizer(spark, vocabulary)
    )
    assert (
        histogram_df.collect() == length_quantiles(histogram_df, [0.5]).collect() == []
    )


def test_batch_encoding_matches_per_text_encoding(vocabulary):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x1f",
        "a",
        "the",
        "'s",
        "'",
        "7",
        "!",
        "é",
        "😀",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)),
    ]
    for batch in (texts, texts[:2], [" "], []):
        actual = vocabulary.encode_batch(
            pa.array(["sliced off", *batch], pa.string())[1:]
        )
        assert actual.to_pylist() == [
            vocabulary.encode(text or "").tolist() for text in batch
        ]
