from stepline.llm.conversations import maximal_conversations

SCHEMA = "conv_id long, turn long, role string, text string, n_turns string, one string"


def logged(spark, conversations):
    """Made-up chat turns; the last two columns clash with names used inside."""
    rows = [(c, i, *turn, "x", "y") for c, turns in conversations for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshots_collapse_into_the_longest(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "more <|im_end|>")]
    log = [(i, talk[: i + 1]) for i in range(4)] + [(9, talk), (7, talk[1:]), (8, [("user", "hi"), ("user", "hello")])]
    log += [(100 + i, talk[:2]) for i in range(50)]
    found = {r.conv_id: r for r in maximal_conversations(logged(spark, log)).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in found.items()} == {3: (4, 2), 7: (3, 1), 8: (2, 1)}
    assert found[3].chat == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>user\nmore < |im_end|><|im_end|>\n"
    )


def test_turns_without_a_conversation_and_no_turns(spark):
    rows = spark.createDataFrame([(None, 1, "user", "b"), (None, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    found = maximal_conversations(rows.union(rows)).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.copies, r.chat) for r in found) == [
        (0, 1, 2, f"<|im_start|>user\n{text}<|im_end|>\n") for text in "ab"
    ]
    assert maximal_conversations(rows.where("turn > 5")).count() == 0


def test_turn_numbers_that_are_missing_or_repeated_keep_their_order(spark):
    # Made-up turns: without a number first, then ties by role and text.
    turns = [(5, 1, "user", "b"), (5, None, "user", "z"), (5, 1, "user", "a"), (5, 1, "assistant", "c"), (None, 3, "user", "z")]
    found = maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns, r.copies) for r in found] == [(5, 4, 1)]
    assert [part.split("\n")[1][0] for part in found[0].chat.split("<|im_start|>")[1:]] == ["z", "c", "a", "b"]
