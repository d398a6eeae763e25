import random

import pytest
import tiktoken

from stationflow.llm.bpe import SPLIT_PATTERN
from stationflow.llm.topics import Topics, profile
from stationflow.sources.workspace import materialize

# Each synthetic document combines filler words from one language with words from one topic.
FILLER_WORDS = {
    "en": "however although therefore whether perhaps indeed rather because".split(),
    "de": "jedoch obwohl deshalb vielleicht eigentlich natürlich zwischen während".split(),
}
TOPIC_WORDS = [
    "rain storm cloud thunder forecast humidity drought frost breeze temperature".split(),
    "butter flour garlic recipe oven onion sauce pepper dough kitchen".split(),
    "guitar melody chorus piano concert rhythm violin singer album orchestra".split(),
]
DOCUMENTS_SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark, vocabulary):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        lang = rng.choice(list(FILLER_WORDS))
        length = rng.randint(15, 200)
        words = rng.choices(FILLER_WORDS[lang], k=3 * length) + rng.choices(
            TOPIC_WORDS[doc_id % 3], k=length
        )
        rows.append((doc_id, lang, " ".join(words)))
    return materialize(
        profile(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), vocabulary), "profiles"
    )


def test_token_counts_match_tiktoken(profiles, vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert all(
        row.n_tokens == len(encoding.encode_ordinary(row.text))
        for row in profiles.collect()
    )


def test_held_out_documents_cluster_by_topic_not_language(profiles):
    held_out = (
        Topics.fit(profiles.filter("doc_id < 400"), 3)
        .assign(profiles.filter("doc_id >= 400"))
        .collect()
    )
    assert len(held_out) == 200
    assert (
        len({(row.doc_id % 3, row.topic) for row in held_out})
        == len({row.topic for row in held_out})
        == 3
    )


def test_topics_do_not_depend_on_partitioning(profiles):
    assert (
        Topics.fit(profiles.coalesce(1)).centres
        == Topics.fit(profiles.repartition(5)).centres
    ).all()


def test_fit_on_empty_corpus_assigns_one_topic_to_all_languages(profiles):
    topics = Topics.fit(profiles.limit(0))
    assert topics.assign(profiles.limit(0)).collect() == []
    assert {row.topic for row in topics.assign(profiles).collect()} == {0}
