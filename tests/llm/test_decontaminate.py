from tests.llm.corpus import ODD, documents, rows, words
from vitrine.llm import decontaminate

# Questions made up for this test.
ITEMS = [(1, "A train leaves Paris at 9 with 120 people. After 30 minutes, 45 people get off and the driver Claire counts 120 minus 45. How many stay?"),
         (2, "The farmer buys 7 bags of seed and plants 7 rows of beans before rain reaches the lower field near the old mill."),
         (3, "too short"), (4, None), (5, " ".join(words(40, 1)))]


def _found(spark, texts, odd=()):
    docs = documents(spark, rows(texts) + list(odd))
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    return {(r.doc_id, r.item_id): r.reworded for r in
            decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text").collect()}


def test_exact_changed_and_inconsistent_questions(spark):
    noise = [" ".join(words(60, s)) for s in range(20, 24)]
    changed = "The farmer buys 12 bags of seed and plants 12 rows of beans before rain reaches the lower field near the old mill."
    mixed_up = "The farmer buys 12 bags of seed and plants 15 rows of beans before rain reaches the lower field near the old mill."
    named = ITEMS[0][1].replace("Claire", "Marta").replace("120", "310").replace("45", "88")
    texts = [noise[0], f"{noise[1]} {ITEMS[0][1]} {noise[2]}", f"{noise[3]} {changed}", mixed_up, named,
             ITEMS[4][1].upper() + " end", " ".join(ITEMS[4][1].split()[5:17]), " ".join(ITEMS[4][1].split()[5:18])]
    assert _found(spark, texts, ODD) == {(1, 1): False, (2, 2): True, (3, 2): True, (4, 1): True, (5, 5): False, (7, 5): False}


def test_a_conflict_ends_the_run(spark):
    # Question and copies made up for this test.
    head, tail = " ".join(words(16, 7)), " ".join(words(14, 8))
    question = f"{head} takes 5 {tail} gives 5 back"
    near = f"{' '.join(words(6, 9))} has 5 {' '.join(words(3, 10))} and 5 {' '.join(words(7, 11))}"
    texts = [question.replace("gives 5", "gives 7"), question.replace("5", "7"), near.replace("and 5", "and 7")]
    assert _leaks(spark, [question, near], texts) == [(0, 0, 33, False), (1, 0, 35, True)]


def test_very_short_questions_match_whole_sentences_only(spark):
    assert _leaks(spark, ["Why?"], ["That is why we left.", "Nobody knew. Why? They left", "a line\nwhy\nanother"]) == [
        (1, 0, 1, False), (2, 0, 1, False)]


def test_every_offset_is_found(spark):
    texts = [" ".join(words(n, 50 + n) + ITEMS[4][1].split()[n % 20:n % 20 + 13] + words(9, 90 + n)) for n in range(40)]
    assert {d for d, _ in _found(spark, texts)} == set(range(40))


def _leaks(spark, questions, texts):
    items = spark.createDataFrame(list(enumerate(questions)), "item_id int, text string")
    found = decontaminate.find_leaks(documents(spark, rows(texts)), "doc_id", "text", items, "item_id", "text")
    return sorted((r.doc_id, r.item_id, r.matched_words, r.reworded) for r in found.collect())


def test_short_questions_and_scripts_without_spaces(spark):
    # Questions made up for this test.
    short, chinese = "Who painted Guernica?", "小明有三个苹果，又买了五个，现在他一共有几个苹果？"
    texts = [f"Then they asked: who painted Guernica? {' '.join(words(9, 1))}", "Who painted it? Guernica!",
             f"练习题。{chinese}答案是八。", "小明有三个苹果。", "who Painted guernica"]
    assert _leaks(spark, [short, chinese], texts) == [(0, 0, 3, False), (2, 1, 22, False), (4, 0, 3, False)]


def test_verbatim_questions_dense_with_numbers_and_names(spark):
    # Questions made up for this test.
    sums = "Add up 3 5 8 13 21 34 55 and then 2 4 6 8 10 12 14 now"
    people = "Seats go to Anna Bert Carla Dirk Emil Frida Gustav today"
    texts = [f"{' '.join(words(20, 1))} {q} {' '.join(words(20, 2))}" for q in (sums, people)]
    texts += [sums.replace("5 8", "6 9").replace("6 8 10", "7 9 11"), people.replace("Carla Dirk", "Dora Egon")]
    assert _leaks(spark, [sums, people], texts) == [(0, 0, 19, False), (1, 1, 11, False)]


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert decontaminate.find_leaks(none, "doc_id", "text", items, "item_id", "text").count() == 0
    full = documents(spark, rows([ITEMS[0][1]]))
    assert decontaminate.find_leaks(full, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def test_plan_has_no_python(spark):
    docs, items = documents(spark, rows(["a b"])), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    plan = decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
