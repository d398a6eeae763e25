import hashlib

import pytest

import corpus_pipeline
from stationflow.sources.workspace import materialize
from tests.llm.corpus import replace_random_words, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def wrap_text(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.range(100).selectExpr("id as doc_id", "1 as quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_rows_and_preserves_columns(spark, data_dir):
    texts = {n: generate_text(n, 60) for n in range(100)}
    texts |= {100: None, 101: "", 102: generate_text(102, 60).replace(" ", "### ")}
    texts |= {
        103: texts[0],
        104: f"{replace_random_words(texts[1], 0, 1)}\n{generate_text(104, 60)}",
    }
    texts |= {
        105: wrap_text(texts[2], 7),
        106: generate_text(106, 8000),
        None: generate_text(107, 60),
    }
    texts |= {
        108: f"{texts[4]}\n{generate_text(108, 19)}",
        109: f"{texts[4]}\n{generate_text(109, 20)}",
    }
    rows = [
        (n, text, None if n == 5 else "en", "web" if (n or 0) % 3 else None, None)
        for n, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[3]], DOCUMENTS_SCHEMA).selectExpr(
        "*", "'mine' as kept", "7 as topic", "8 as row"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), "stage")
        stage_outputs.append(docs.collect())
    filtered, trimmed, deduplicated, mixed, encoded = stage_outputs
    ids = [{row.doc_id for row in stage} for stage in stage_outputs]

    assert [set(texts) - ids[0], ids[0] - ids[1], ids[1] - ids[2]] == [
        {100, 101, 102},
        {103, 108},
        {105},
    ]
    assert (104, generate_text(104, 60), len(generate_text(104, 60))) in {
        (row.doc_id, row.text, row.n_chars) for row in trimmed
    }
    assert len(deduplicated) == len(ids[2])
    assert set() < ids[3] < ids[2]
    assert {row[5:] for row in filtered + trimmed + deduplicated + mixed} == {
        ("mine", 7, 8)
    }
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in mixed
    }


def test_empty_corpus_returns_no_rows(spark, data_dir):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
