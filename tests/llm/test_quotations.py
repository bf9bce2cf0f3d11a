"""Conversations rebuilt from made-up messages that quote one another."""

from pyspark.sql import functions as F

from foldframe.llm import quotations

MESSAGES = [
    (1, "Shall we meet on Monday?\nI have time\nin the morning.\n\nBest, A"),
    (2, "Monday is fine.\n\nOn Friday, A wrote:\n> Shall we meet on Monday? I have time in\n>   the MORNING.\n>\n> Best, A"),
    (3, "> Monday is fine.\n>> Shall we meet on Monday? I have time in the morning.\nGood, at nine then.\n\nBest, A"),
    (4, "No original of this\n> something never sent"),
    (5, "A different subject"),
    (6, ">> A different subject\n> lost reply\nAgreed."),
    (7, "> Best, A\n> \n> Good, at nine then.\nSee you."),
    (8, None),
    (9, ""),
    (10, "a > b is no quotation\n> A different subject"),
    (10, "a > b is no quotation\n> A different subject"),
    (None, "> A different subject\nwithout an id"),
    (11, "> quotes itself\nquotes itself"),
]


def test_replies_find_their_originals(spark):
    messages = spark.createDataFrame([(i, t, 0) for i, t in MESSAGES], "message_id long, text string, depth int").repartition(4)
    rows = quotations.link_quotations(messages).collect()
    assert len(rows) == len(MESSAGES)
    got = {r.message_id: (r.conversation_id, r.reply_to, r.depth) for r in rows}
    assert got == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 7: (1, 3, 3), 4: (4, None, 0), 5: (5, None, 0), 6: (5, 5, 1),
        8: (8, None, 0), 9: (9, None, 0), 10: (5, 5, 1), 11: (11, None, 0), None: (None, None, 0),
    }
    text = {r.message_id: r.text for r in rows}
    assert text[2] == "Monday is fine." and text[3] == "Good, at nine then.\n\nBest, A" and text[8] == "" and text[10] == "a > b is no quotation"
    assert [r.message_id for r in sorted((r for r in rows if r.conversation_id == 1), key=lambda r: r.place)] == [1, 2, 3, 7]
    assert sorted(r.place for r in rows if r.conversation_id == 5) == [0, 1, 2, 3]


def test_context_tells_equal_passages_apart(spark):
    rows = [(1, "first topic"), (2, "Thanks!\n> first topic"), (3, "second topic"), (4, "Thanks!\n> second topic"), (5, "Welcome\n> Thanks!\n>> second topic")]
    got = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: 1, 3: None, 4: 3, 5: 4}


def test_equal_openers_keep_their_replies(spark):
    said = "concat('Customer ', id div 3, ' needs help')"
    text = F.expr(f"case id % 3 when 0 then 'Hello, how can I help?' when 1 then concat({said}, '\n> Hello, how can I help?') else concat('Done.\n> ', {said}) end")
    messages = spark.range(3000).select(F.col("id").alias("message_id"), text.alias("text"))  # made up for the test
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    try:
        for merged in ("true", "false"):  # in one partition, and with the opener spread over several
            spark.conf.set(merging, merged)
            got = {(r.message_id, r.conversation_id, r.reply_to, r.place) for r in quotations.link_quotations(messages).collect()}
            assert got == {(i, i - i % 3, i - 1 if i % 3 else None, i % 3) for i in range(3000)}
    finally:
        spark.conf.set(merging, before)


def test_long_threads(spark):
    messages = spark.range(70).select(
        F.col("id").alias("message_id"), F.concat(F.lit("this is message "), "id", F.lit("\n> this is message "), F.col("id") - 1).alias("text")
    )
    assert {(r.message_id, r.conversation_id, r.depth, r.place) for r in quotations.link_quotations(messages).collect()} == {(i, 0, i, i) for i in range(70)}


def test_empty_table(spark):
    assert quotations.link_quotations(spark.createDataFrame([], "message_id long, text string")).collect() == []
