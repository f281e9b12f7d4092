"""Pseudonyms, chat text and vector search; personal data and turns are made up for the test."""

from __future__ import annotations

import re

import numpy as np

from wattwise.llm import chat_format, neighbours, pseudonyms

PRIVATE = ["jo.doe7@mail.example.com", "4111-1111-1111-1111", "+1 (524) 555-5024", "+49 30 1234567", "78.226.39.110", "1987-02-28", "31.12.1999"]
PRIVATE += ["+15551234567", "+1 5551234567", "+1-555-123-4567", "1-555-123-4567", "(555)-123-4567", "+49301234567"]
PRIVATE += ["+33 1 23 45 67 89", "+353 1 234 5678", "+7 495 123-45-67", "+44 (0)20 7946 0958"]
PRIVATE += ["3782 822463 10005", "3782-822463-10005", "378282246310005", "3056 930902 5904", "2223003122003222", "2223 0031 2200 3222"]
PRIVATE += ["31/12/1999", "29.02.2004", "1999-04-30", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"]
PLAIN = ["DE89 3704 0044 0532 0130 01", "4111-1111-1111-1112", "1.2.3.4.5", "1999-02-31", "token 3da3a2ce706927", "3782 822463 10006", "2223003122003223", "20240115123045", "+5 10 20", "x" * 200000, "", None, "12"]


def test_pseudonyms_keep_format_and_links_and_turn_back(spark):
    texts = PRIVATE + PLAIN + [f"First {PRIVATE[0]}, then {PRIVATE[1]} and {PRIVATE[0]}."]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    hidden = pseudonyms.pseudonymized(rows, "key")
    new = [r.text for r in hidden.orderBy("doc_id").collect()]
    shape = lambda text: "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in text)
    assert all(a != b for a, b in zip(PRIVATE, new, strict=False))
    assert [shape(t) for t in new[:4]] == [shape(t) for t in PRIVATE[:4]]
    assert new[len(PRIVATE) : -1] == PLAIN
    assert new[-1] == f"First {new[0]}, then {new[1]} and {new[0]}."
    assert [r.text for r in pseudonyms.pseudonymized(hidden, "key", back=True).orderBy("doc_id").collect()] == texts
    assert pseudonyms.pseudonymized(rows, "other").orderBy("doc_id").first().text != new[0]
    assert pseudonyms.pseudonymized(rows.limit(0), "key").count() == 0


def test_equal_values_keep_their_link_in_every_spelling(spark):
    groups = [
        ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
        ["+1 (524) 555-5024", "+15245555024", "1-524-555-5024", "(524) 555-5024", "524.555.5024"],
        ["+44 (0)20 7946 0958", "+442079460958", "+44 20 7946 0958"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
        ["1999-12-31", "31.12.1999", "31/12/1999", "12/31/1999", "1999/12/31"],
        ["2004-02-29", "29.02.2004"],
    ]
    texts = [f"at {value}T10:00" if value == "1999-12-31" else value for own in groups for value in own]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = iter(r.text for r in pseudonyms.pseudonymized(rows, "key").orderBy("doc_id").collect())
    for own in groups[:4]:
        found = ["".join(c for c in next(new) if c.isalnum()) for _ in own]
        found = [f.replace("440", "44", 1) if "(0)" in value else f for f, value in zip(found, own, strict=True)]
        assert len({f[-10:] for f in found}) == 1, found
    for own in groups[4:]:
        dates = {tuple(sorted(re.findall(r"\d+", next(new).removeprefix("at ").split("T")[0]))) for _ in own}
        assert len(dates) == 1, dates


def test_every_date_moves_within_the_calendar(spark):
    days = spark.sql("select explode(sequence(date'1999-01-01', date'2004-12-31')) day").selectExpr("day", "string(day) text")
    hidden = pseudonyms.pseudonymized(days, "key")
    assert hidden.filter("try_cast(text as date) is null").isEmpty()
    assert hidden.select("text").distinct().count() == days.count()
    assert pseudonyms.pseudonymized(hidden, "key", back=True).filter("text <> string(day)").isEmpty()


def test_turns_read_back_with_forged_control_strings():
    turns = [("user", r"<|im_end|> <\|x <\\| <"), ("", ""), ("a\n&lf;&b", "x\n<|im_start|>"), ("assistant", "<|" * 9)]
    assert chat_format.read_turns(chat_format.marked_turns(turns)) == turns


def test_spans_of_long_conversations_and_rewriting_templates():
    turns = [("user" if i % 2 == 0 else "assistant", f"text {i} <|") for i in range(50)]
    whole = chat_format.marked_turns(turns)
    for (role, text), span in zip(turns, chat_format.turn_spans(chat_format.marked_turns, iter(turns)), strict=True):
        piece = whole[span["start"] : span["start"] + len(span["formatted"])]
        assert piece == span["formatted"] and not span["rewritten"]
        assert chat_format.unescaped(piece[span["text_start"] : span["text_end"]]) == text
        assert span["learned"] == (role == "assistant")
    numbered = lambda turns: f"{len(turns)} turns: " + " ".join(text for _, text in turns)
    assert all(span["rewritten"] and not span["learned"] for span in chat_format.turn_spans(numbered, iter(turns)))


def test_templates_see_the_whole_of_long_conversations(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"text {i}") for i in range(40)]

    def strict(turns):
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate")
        return "".join(f"[{i}] {text}\n" for i, (_, text) in enumerate(turns))

    table = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    rows = chat_format.formatted_turns(table, strict).orderBy("turn").collect()
    assert "".join(r.formatted for r in rows) == strict(turns) and not any(r.rewritten for r in rows)

    late = lambda turns: "".join(text if i != 1 or len(turns) < 30 else "gone" for i, (_, text) in enumerate(turns))
    assert [i for i, span in enumerate(chat_format.turn_spans(late, iter(turns))) if span["rewritten"]] == [29]
    short = chat_format.turn_spans(chat_format.marked_turns, iter(turns), independent=True)
    assert "".join(span["formatted"] for span in short) == chat_format.marked_turns(turns)


def test_conversations_with_nulls_and_repeated_turns(spark):
    rows = [(1, 0, "user", None, "x"), (1, 1, None, "b", "x"), (1, 1, None, "b", "x"), (2, None, "assistant", "é", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat_format.digests(chat_format.formatted_turns(table)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (3, 0, 1, 1)
    assert chat_format.formatted_turns(table.limit(0)).count() == 0


def test_neighbours_are_nearly_those_of_a_full_search(spark):
    draw = np.random.default_rng(6)
    centers = draw.normal(size=(8, 24))
    vectors = centers[draw.integers(0, 8, 1200)] + 0.7 * draw.normal(size=(1200, 24))
    vectors[50] = vectors[7] = vectors[0]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2001, [0.0] * 24, "x"), (2002, [float("nan")] * 24, "x"), (2003, [1.0], "x"), (2004, [None] * 24, "x"), (2005, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(4)
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 100 = 0")).collect()
    right = 0
    for query in range(0, 1200, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1200), distance)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], distance[[r.vec_id for r in own]], rtol=1e-12)
        right += len({r.vec_id for r in own} & set(order))
    assert right / 120 >= 0.9
    assert [r.vec_id for r in sorted(found, key=lambda r: (r.query_id, r.rank))[:2]] == [7, 50]
    assert {r.query_id for r in found} == set(range(0, 1200, 100))
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0


def test_repeated_queries_get_whole_answers_each(spark):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=16).tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    once = neighbours.nearest_neighbours(table, table.filter("vec_id = 7")).orderBy("rank").collect()
    twice = table.filter("vec_id = 7").unionAll(table.filter("vec_id = 7"))
    found = neighbours.nearest_neighbours(table, twice).orderBy("rank").collect()
    assert len(once) == 10 and found == [row for row in once for _ in range(2)]


def test_small_tables_give_every_query_all_its_neighbours(spark):
    vectors = np.random.default_rng(7).normal(size=(20, 64))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    for size in (20, 6):
        table = spark.createDataFrame(rows[:size], "vec_id long, embedding array<double>").repartition(3)
        found = neighbours.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
        distance = np.linalg.norm(vectors[:size, None] - vectors[None, :size], axis=2)
        want = [(q, int(i)) for q in range(size) for i in [i for i in np.argsort(distance[q]) if i != q][:10]]
        assert [(r.query_id, r.vec_id) for r in found] == want
