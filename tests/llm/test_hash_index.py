import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from stationflow.llm.hash_index import HashIndex, exact_duplicates
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_sorted_tuples, generate_text

# A third of the rows are duplicates of one text.
ROWS = [(n, generate_text(n % 400 if n % 3 else -1000, 20)) for n in range(900)]


def expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    return to_sorted_tuples(
        (
            member_id,
            max(ids),
            len(ids),
            member_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for member_id in ids
    )


def test_buckets_split_and_hot_key_uses_overflow_pages(spark, folder):
    index = HashIndex.build(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA), folder / "index", page_bytes=8000
    )
    assert to_sorted_tuples(HashIndex(folder / "index").groups().collect()) == expected(
        ROWS
    )

    slots = index.directory().collect()
    global_depth = max(slot.local_depth for slot in slots)
    assert len({slot.local_depth for slot in slots}) > 1
    assert len({slot.slot for slot in slots}) == len(slots)
    assert all(
        s.bucket
        == s.slot >> (global_depth - s.local_depth) << (global_depth - s.local_depth)
        for s in slots
    )
    assert (
        index.entries().groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 80
    )


def test_hash_collisions_are_chained_by_content(spark, folder):
    index = HashIndex.build(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA),
        folder / "index",
        8000,
        length("text") % 3,
    )
    assert index.entries().agg(F.max("chain")).first()[0] > 1
    assert to_sorted_tuples(index.groups().collect()) == expected(ROWS)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (5, "a "),
        (None, "b"),
        (6, long_text),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (7, long_text + "y")], DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 as key", "2 as kept")
    assert to_sorted_tuples(
        exact_duplicates(docs_df).drop("text_sha256").collect()
    ) == to_sorted_tuples(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 3, True),
            (3, 3, 3, False),
            (None, 3, 3, False),
            *((n, n, 1, True) for n in (4, 5, None, 6, 7)),
        ]
    )
    assert exact_duplicates(docs_df.limit(0)).collect() == []
