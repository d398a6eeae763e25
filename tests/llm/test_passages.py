import random

from pyspark.sql.functions import col

from stationflow.llm import plans
from stationflow.llm.passages import PARAGRAPH_SEPARATOR, remove_repeated_passages
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_sorted_tuples, generate_text


def test_matches_sequential_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            generate_text(rng.choice([0, rng.randrange(150)]), 4) + "\n"
            for _ in range(8)
        )
        for _ in range(60)
    ]
    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        start, deduped_text, removed_spans = 0, "", []
        for line in text.splitlines(keepends=True):
            if first_seen.setdefault(line, (doc_id, start)) == (doc_id, start):
                deduped_text += line
            else:
                removed_spans.append((start, start + len(line), *first_seen[line]))
            start += len(line)
        expected.append(
            (doc_id, deduped_text, len(text) - len(deduped_text), removed_spans)
        )
    assert (
        sorted(
            remove_repeated_passages(
                spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
            ).collect()
        )
        == expected
    )


def test_matches_normalised_text_and_reports_original_offsets(spark):
    docs = spark.createDataFrame(
        [(1, "😀\n\n The  ﬁrst\tLINE \r\n\nend"), (2, "own\nthe first line")],
        DOCUMENTS_SCHEMA,
    )
    assert sorted(remove_repeated_passages(docs, rank=-col("doc_id")).collect()) == [
        (1, "😀\n\nend", 19, [(3, 22, 2, 4)]),
        (2, "own\nthe first line", 0, []),
    ]


def test_short_lines_are_removed_only_within_long_passages(spark):
    docs = spark.createDataFrame(
        [(1, "a b\nc d\ne"), (2, "e\nx\na b\n\nc d\ny")], DOCUMENTS_SCHEMA
    )
    assert (
        remove_repeated_passages(docs, min_words=4).filter("doc_id = 2").first().text
        == "e\nx\ny"
    )


def test_plan_removes_inline_passages_and_full_duplicates_but_keeps_short_boilerplate(
    spark, tmp_path
):
    passage = (
        f'{generate_text(1, 20)}. "{generate_text(2, 15)}?" {generate_text(3, 20)}! '
    )
    boilerplate = "All rights reserved.\n"
    texts = [
        f"{boilerplate}One. {passage}Two.",
        f"{boilerplate}Three 😀. {passage}Four.",
        "Brief. Note",
        "brief.\nnote",
    ]
    spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = sorted(plans.passage_dedup(spark, str(tmp_path)).collect())
    assert [row.text for row in result] == [
        texts[0],
        f"{boilerplate}Three 😀. Four.",
        texts[2],
        "",
    ]
    first_span, *_, last_span = result[1].removed
    assert texts[1][first_span.start : last_span.end] == passage
    assert (first_span.kept_id, first_span.kept_start) == (0, texts[0].index(passage))


def test_paragraph_matching_ignores_line_wrapping(spark):
    docs = spark.createDataFrame(
        [(1, "a b\nc\n\nd"), (2, "a\nb c\n \nd\ne")], DOCUMENTS_SCHEMA
    )
    assert (
        remove_repeated_passages(docs, PARAGRAPH_SEPARATOR)
        .filter("doc_id = 2")
        .first()
        .text
        == "d\ne"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "a\nc"),
        (5, "d\n" * 50_000),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 as removed", "2 as document", "3 as `a.b`"
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "n_removed_chars"]
    assert to_sorted_tuples(
        result.select("doc_id", "text").collect()
    ) == to_sorted_tuples([*rows[:6], (None, "c"), (5, "d\n")])
    assert remove_repeated_passages(docs.limit(0)).collect() == []
