import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from stationflow.llm import mixing, plans
from stationflow.llm.mixing import rake, tempered_targets
from stationflow.llm.topics import Topics, profile
from stationflow.sources.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.6},
    "topic": {"0": 0.3, "1": 0.2, "2": 0.5},
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(30_000).selectExpr(
        "id as doc_id",
        "case when id % 10 < 6 then 'web' when id % 10 < 8 then 'books' end as source",
        "if(id % 7 < 3 or id % 10 < 2, 'en', if(id % 2 = 0, 'de', 'fr')) as lang",
        "id % 3 as topic",
        "1 + id % 101 + 50 * (id % 3) as n_tokens",
        "'clash' as probability",
    )


def sum_tokens_by(df, column, weight):
    return dict(
        df.groupBy(col(column).cast("string"))
        .agg(F.sum(col("n_tokens") * weight))
        .collect()
    )


def test_rake_matches_all_target_marginals(docs):
    mixture = rake(docs, TARGETS, 0.4)
    token_budget = 0.4 * docs.agg(F.sum("n_tokens")).first()[0]
    assert mixture.miss < 1e-6
    for column, shares in TARGETS.items():
        expected_tokens = sum_tokens_by(
            mixture.sample(docs), column, col("probability")
        )
        sampled_tokens = sum_tokens_by(
            mixture.sample(docs), column, col("sampled").cast("int")
        )
        for value, share in shares.items():
            assert expected_tokens[value] == pytest.approx(
                share * token_budget, rel=1e-5
            )
            assert sampled_tokens[value] == pytest.approx(
                share * token_budget, rel=0.05
            )


def test_probabilities_match_per_document_raking(docs):
    df = docs.filter("doc_id < 420")
    rows = df.collect()
    token_budget, weights = 0.45 * sum(row.n_tokens for row in rows), {
        row.doc_id: 1.0 for row in rows
    }
    targets = TARGETS | {"lang": {"en": 0.5, "de": 0.25, "fr": 0.25}}
    for _ in range(300):
        for column, shares in targets.items():
            for value, share in shares.items():
                group = [row for row in rows if str(row[column]) == str(value)]
                factor = (
                    share
                    * token_budget
                    / sum(row.n_tokens * min(weights[row.doc_id], 1) for row in group)
                )
                weights |= {row.doc_id: weights[row.doc_id] * factor for row in group}
    assert max(weights.values()) > 1
    actual = dict(
        rake(df, targets, 0.45).sample(df).select("doc_id", "probability").collect()
    )
    assert actual == pytest.approx(
        {doc_id: min(weight, 1) for doc_id, weight in weights.items()}, rel=1e-5
    )


def test_sampling_depends_only_on_seed_and_doc_id(docs):
    mixture = rake(docs, TARGETS, 0.4)
    baseline, repartitioned, reseeded = (
        set(mixture.sample(df, seed).filter("sampled").select("doc_id").collect())
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_class_smaller_than_its_target_is_fully_sampled(docs):
    mixture = rake(docs, {"source": {"books": 0.9, "web": 0.1}}, 0.5)
    probabilities = dict(
        mixture.sample(docs).select("source", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx({"books": 1, "web": 0.5, None: 0}, abs=0.005)
    assert mixture.miss == pytest.approx(0.5, abs=0.005)


@pytest.mark.parametrize("local_cells", [0, 10])
def test_nearly_saturated_class_converges_quickly(spark, monkeypatch, local_cells):
    """Once German books reach probability 1, only 1% of book tokens can still be upweighted."""
    rows = [
        ("books", "de", 990),
        ("books", "en", 10),
        ("web", "de", 1000),
        ("web", "en", 8000),
    ]
    df = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    monkeypatch.setattr(mixing, "_MAX_SWEEPS", 30)
    targets = {"lang": {"de": 0.45, "en": 0.55}, "source": {"books": 0.25, "web": 0.75}}
    assert rake(df, targets, 0.4, local_cells).miss < 1e-6


def test_tempered_targets_pool_small_classes(spark):
    rows = [("a", 900), (None, 400), ("c", 60), ("d", 40), ("e", None)]
    df = spark.createDataFrame(rows, "s string, n_tokens long")
    assert tempered_targets(df, {"s": 0.5}, named=2)["s"] == pytest.approx(
        {"a": 3 / 6, None: 2 / 6}
    )


def test_many_equal_sized_sources_are_sampled_uniformly(spark, tmp_path):
    df = spark.range(1000).selectExpr(
        "id as doc_id", "'a b' as text", "'en' as lang", "string(id) as source"
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    result = plans.source_mix(spark, str(tmp_path)).collect()
    assert [row.probability for row in result] == pytest.approx([0.5] * 1000)
    mixed = corpus_pipeline.mix_sources(spark, df, str(tmp_path)).collect()
    assert {row.doc_id for row in mixed} == {
        row.doc_id for row in result if row.sampled
    }


def test_distributed_raking_meets_marginals_and_matches_local_raking(spark):
    df = spark.range(3000).selectExpr(
        "id as doc_id",
        "nullif(id % 300, 0) as source",
        "id % 7 < 3 as lang",
        "100 + id % 300 as n_tokens",
    )
    targets = tempered_targets(df, {"lang": 0.5, "source": 0.5})
    local_df = rake(df, targets, 0.3).sample(df)
    distributed_df = rake(df, targets, 0.3, local_cells=0).sample(df)
    for column in targets:
        token_counts = sum_tokens_by(df, column, 1)
        scale = (
            0.3
            * sum(token_counts.values())
            / sum(count**0.5 for count in token_counts.values())
        )
        expected = {value: scale * count**0.5 for value, count in token_counts.items()}
        assert sum_tokens_by(
            distributed_df, column, col("probability")
        ) == pytest.approx(expected)
    local_probs, distributed_probs = (
        dict(sample.select("doc_id", "probability").collect())
        for sample in (local_df, distributed_df)
    )
    assert local_probs == pytest.approx(distributed_probs, rel=1e-9)


@pytest.mark.parametrize("local_cells", [0, 10])
def test_handles_small_missing_and_unlisted_classes(spark, local_cells):
    rows = [
        (1, "null", 10),
        (2, None, 100),
        (3, "others", 45),
        (4, "x", 45),
        (5, "empty", 0),
    ]
    df = spark.createDataFrame(rows, "doc_id long, s string, n_tokens long")
    mixture = rake(
        df,
        {"s": {"null": 0.5, None: 0.2, "empty": 0.1, "absent": 0.1}},
        0.5,
        local_cells,
    )
    probabilities = dict(mixture.sample(df).select("s", "probability").collect())
    assert probabilities == pytest.approx(
        {"null": 1, None: 0.6, "others": 1 / 3, "x": 1 / 3, "empty": 0}
    )


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "a?"),
        (3, "a?"),
        (None, " weather" * 3),
        (4, " weather" * 200_000),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "string(null) as lang", "'x' as topic", "1 as mean"
    )
    docs = materialize(profile(docs, vocabulary), "profiles")
    docs = materialize(Topics.fit(docs).assign(docs), "described")
    result = (
        rake(docs, tempered_targets(docs, {"topic": 1}), 1)
        .sample(docs)
        .orderBy("n_tokens")
        .collect()
    )
    assert [row.n_tokens for row in result] == [0, 0, 2, 2, 3, 200_000]
    assert result[3].topic is None and result[4].topic == result[5].topic is not None
    assert all(row.sampled for row in result)
    empty_df = docs.limit(0)
    assert (
        rake(empty_df, tempered_targets(empty_df, {"topic": 1}), 0.5)
        .sample(empty_df)
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "targets, share", [({}, 0.5), (TARGETS, 0), ({"lang": {"en": 0.7, "de": 0.7}}, 0.5)]
)
def test_rejects_invalid_arguments(docs, targets, share):
    with pytest.raises(ValueError):
        rake(docs, targets, share)
