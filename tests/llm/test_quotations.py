import random

from stationflow.llm import plans
from stationflow.llm.quotations import build_conversations
from tests.llm.corpus import to_sorted_tuples, generate_text

# All messages in this file are synthetic test data.
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_replies_are_threaded_under_quoted_messages(spark):
    texts = [
        "Is the gauge blocked again? It shows no rain since Monday.\nThanks.",
        "Who has the ladder?\nThanks.",
        "On Friday, Ann wrote:\r\n> it shows no rain\r\n> since monday!\r\n> Thanks.\r\n\r\nA spider lives in it.",
        "> Who has the ladder?\nI do.",
        "Leave it be.\n\nBo wrote:\n> Ann wrote:\n> > Is the gauge blocked again?\n> A spider lives in it.",
        "> Is the gauge blocked again?\nNo.\n> It shows no rain since Monday.\nIt has been dry.",
        "> A message that was lost.\n>> I do.\nBring it.",
        "> Nobody ever said anything of the kind. Thanks.\nAs I wrote:\n1 > 0",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "user", "> I do.\nElsewhere.")
    ]
    result = sorted(
        build_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    )
    assert [
        (row.position, row.turn, row.reply_to, row.quote_level, row.depth, row.text)
        for row in result
    ] == [
        (0, 0, None, None, 0, texts[0]),
        (1, 2, 0, 1, 1, "A spider lives in it."),
        (2, 4, 2, 1, 2, "Leave it be."),
        (3, 5, 0, 1, 1, "No.\nIt has been dry."),
        (4, 1, None, None, 0, texts[1]),
        (5, 3, 1, 1, 1, "I do."),
        (6, 6, 3, 2, 2, "Bring it."),
        (7, 7, None, None, 0, "As I wrote:\n1 > 0"),
        (0, 9, None, None, 0, "Elsewhere."),
    ]
    assert result[5].formatted == "<|im_start|>user\nI do.<|im_end|>\n"


def test_handles_multiple_quotes_spaced_attributions_and_code_blocks(spark):
    texts = [generate_text(n, 12) for n in range(6)]
    longest_turn = max(range(6), key=lambda n: len(texts[n]))
    code = "Try:\n```\n>>> 1 + 1\n```"
    texts += [
        "".join(f"> {text}\nNo.\n" for text in texts),
        f"On Monday, Ann wrote:\n\n> {texts[1]}\n{code}\n> Bye.",
    ]
    texts += [f"```\n> {texts[2]}"]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    result = build_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert sorted(
        result.filter("turn >= 6").select("turn", "reply_to", "text").collect()
    ) == [
        (6, longest_turn, "\n".join(["No."] * 6)),
        (7, 1, code),
        (8, 2, "```"),
    ]


def test_partial_quotes_match_brute_force_search(spark):
    rng = random.Random(0)
    bodies = {
        (conv_id, turn): generate_text(rng.randrange(25), 30)
        for conv_id in range(3)
        for turn in range(40)
    }
    rows, expected = [], {}
    for (conv_id, turn), text in bodies.items():
        start = rng.randrange(20)
        excerpt = " ".join(
            generate_text(rng.randrange(25), 30).split()[
                start : start + rng.randint(4, 10)
            ]
        )
        rows.append((conv_id, turn, "user", f"> [...] {excerpt.upper()} ...\n{text}"))
        expected[conv_id, turn] = max(
            (
                prior_turn
                for prior_turn in range(turn)
                if excerpt in bodies[conv_id, prior_turn]
            ),
            default=None,
        )
    result = build_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    assert {(row.conv_id, row.turn): row.reply_to for row in result} == expected
    assert {(row.conv_id, row.turn): row.text for row in result} == bodies


def test_excerpt_of_long_message_takes_precedence_over_nested_quote(spark):
    words = generate_text(1, 100_000).split()
    texts = [
        generate_text(0, 9),
        " ".join(words),
        f">> {generate_text(0, 9)}\n> {' '.join(words[-9:-2])}",
        f"> {' '.join(words[5:8])}",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    result = build_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA)).filter(
        "turn >= 2"
    )
    assert sorted(result.select("turn", "reply_to", "quote_level").collect()) == [
        (2, 1, 1),
        (3, None, None),
    ]


def test_large_skewed_thread_is_ordered_depth_first(spark):
    rng = random.Random(0)
    parents = [
        None,
        *(rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, 1000)),
    ]
    rows = [
        (
            1,
            n,
            "user",
            f"> {generate_text(-5000 if parent is None else parent, 5)}\n{generate_text(n, 5)}",
        )
        for n, parent in enumerate(parents)
    ]

    def get_path(n: int | None) -> list[int]:
        return [] if n is None else [*get_path(parents[n]), n]

    result = sorted(
        build_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    )
    assert [(row.position, row.turn, row.reply_to, row.depth) for row in result] == [
        (position, n, parents[n], len(get_path(n)) - 1)
        for position, n in enumerate(sorted(range(1000), key=get_path))
    ]


def test_plan_builds_threads_from_parquet(spark, tmp_path):
    texts = ["Who has the ladder?", "It is raining.", "> Who has the ladder?\nI do."]
    messages = spark.createDataFrame(
        [(1, turn, "user", text) for turn, text in enumerate(texts)], MESSAGES_SCHEMA
    )
    messages.write.parquet(str(tmp_path / "conversations.parquet"))
    result = plans.quoted_conversations(spark, str(tmp_path)).select(
        "position", "reply_to", "text"
    )
    assert sorted(result.collect()) == [
        (0, None, texts[0]),
        (1, 0, "I do."),
        (2, None, texts[1]),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (None, None, None, f"> {long_text}\nb"),
        (None, 5, "user", long_text),
        (1, 0, "user", None),
        (1, 0, "user", ""),
    ]
    rows += [(2, 0, "user", "x"), (2, 0, "user", "y")]
    messages = spark.createDataFrame(rows * 2, MESSAGES_SCHEMA).selectExpr(
        "*", "1 as id", "2 as position"
    )
    result = build_conversations(messages).collect()
    assert to_sorted_tuples(
        (row.conv_id, row.position, row.turn, row.reply_to, len(row.text))
        for row in result
    ) == [
        (1, 0, 0, None, 0),
        (2, 0, 0, None, 1),
        (2, 1, 0, None, 1),
        (None, 0, 5, None, len(long_text)),
        (None, 1, None, 5, 1),
    ]
    assert "<|im_start|>unknown\nb<|im_end|>\n" in {row.formatted for row in result}
    assert build_conversations(messages.limit(0)).collect() == []
