"""Benchmark questions in training texts, found even when their numbers or names were changed.

Texts are reduced to templates: numbers, names and units become typed placeholders.
Windows of template words are joined by hash, and a match counts only if the values
behind the placeholders map consistently from the question to the document.  Windows with
few plain words, and questions shorter than a window, must match word for word.  All of
it runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import bind
from vitrine.session import write_and_read

# Measures that become a unit placeholder after a number, in lower case.
UNITS = ("km", "cm", "mm", "m", "kg", "g", "mg", "t", "lb", "oz", "l", "ml", "mph", "kmh", "s", "ms", "h", "hours",
         "minutes", "seconds", "days", "weeks", "months", "years", "miles", "feet", "inches", "pounds", "dollars",
         "euros", "usd", "eur", "percent", "degrees")
NAME_MARK = "\x01"
# A capitalised word that follows another word of its sentence counts as a name.
NAME = r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)"
# Scripts written without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese), whose letters are words of their own.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u31F0-\u31FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN = NAME_MARK + rf"?[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+|\p{{N}}+(?:[.,]\p{{N}}+)*|[\p{{L}}\p{{M}}]"
# Template words compared at once, how many of them must be plain for the others to be
# placeholders, and the shortest run of template words that counts as a leak.
WINDOW = 8
MIN_PLAIN = 4
MIN_RUN = 13
# What parts sentences, for questions too short to be looked for inside them.
SENTENCE_END = r"[:;!?\n\u3002\uFF01\uFF1F]+|\.+(?=\s|$)"
NUMBER_CODE, NAME_CODE, UNIT_CODE = 1, 2, 3


def tokens(text: Column) -> Column:
    """The text's words and numbers in lower case, names marked."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), NAME, NAME_MARK + "$1")
    return F.regexp_extract_all(F.lower(marked), F.lit(TOKEN), F.lit(0))


def exact_tokens(text: Column) -> Column:
    """The same words and numbers without marks."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))


def template(words: Column) -> Column:
    """A number per token: the hash of a plain word, or the code of its placeholder."""
    def numeric(t: Column) -> Column:
        return t.isNotNull() & (t >= "0") & (t < ":")

    return F.transform(words, lambda t, i: F.when(t < "0", F.lit(NAME_CODE)).when(numeric(t), F.lit(NUMBER_CODE)).when(
        t.isin(*UNITS) & numeric(F.get(words, i - 1)), F.lit(UNIT_CODE)).otherwise(F.xxhash64(t)))


def window_hash(codes: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(codes, at + k) for k in range(WINDOW)])


def starts(codes: Column, stride: int, width: int = WINDOW) -> Column:
    """0, stride, ... as long as a window fits; empty for shorter texts."""
    last = F.size(codes) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))


def windows(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, probe, window, at, slots): every window and its placeholders' values.

    ``probe`` is the hash of the template, and so is ``window`` if enough words are plain;
    otherwise ``window`` is the hash of the words themselves.
    """
    coded = texts.select(*keys, "_tokens", template(F.col("_tokens")).alias("_codes"))

    def slots(i: Column) -> Column:
        found = F.transform(F.slice("_codes", i + 1, WINDOW), lambda c, k: F.when(
            c.between(NUMBER_CODE, UNIT_CODE), F.struct((i + k).alias("place"), F.get("_tokens", i + k).alias("value"))))
        return F.filter(found, lambda v: v.isNotNull())

    made = coded.select(*keys, F.inline(F.transform(starts(F.col("_codes"), 1), lambda i: F.struct(
        window_hash(F.col("_codes"), i).alias("probe"), F.xxhash64(F.slice("_tokens", i + 1, WINDOW)).alias("exact"),
        i.alias("at"), slots(i).alias("slots")))))
    window = F.when(F.size("slots") <= WINDOW - MIN_PLAIN, F.col("probe")).otherwise(F.col("exact"))
    return made.select(*keys, "probe", window.alias("window"), "at", "slots")


SLOTS = "array<struct<place: int, asked: string, given: string>>"


def longest_run(matches: Column) -> Column:
    """(words, reworded) of the longest consistent stretch in an array of (at, slots).

    A stretch consists of windows that follow each other.  Where a value is replaced in
    another way than before, it begins anew just behind the earlier one of the two places.
    """
    def step(seen: Column, x: Column) -> Column:
        follows = seen.last == x.at - 1
        known = F.concat(F.when(follows, seen.slots).otherwise(F.array().cast(SLOTS)), x.slots)

        def advance(slots: Column) -> Column:
            clashes = F.flatten(F.transform(x.slots, lambda v: F.transform(slots, lambda u: F.when(
                (u.asked == v.asked) & (u.given != v.given), F.least(u.place, v.place) + 1))))
            since = F.greatest(F.when(follows, seen.since).otherwise(x.at), F.array_max(clashes))
            return bind(since, lambda begin: F.struct(
                x.at.alias("last"), begin.alias("since"), slots.alias("slots"),
                F.greatest(seen.best, F.struct((x.at + WINDOW - begin).alias("words"), F.exists(
                    slots, lambda u: (u.place >= begin) & (u.asked != u.given)).alias("reworded"))).alias("best")))

        return bind(F.array_distinct(known), advance)

    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("since"), F.array().cast(SLOTS).alias("slots"),
                     F.struct(F.lit(0).alias("words"), F.lit(False).alias("reworded")).alias("best"))
    return F.aggregate(F.sort_array(matches), start, step, lambda seen: seen.best)


def short_leaks(keyed: DataFrame, id_col: str, questions: DataFrame) -> DataFrame | None:
    """The leaks of questions shorter than a window: a line or sentence with just their words."""
    n = F.size("_exact")
    asked = questions.where(n.between(1, WINDOW - 1)).select("item_id", n.alias("words"), F.xxhash64("_exact").alias("window"))
    if asked.isEmpty():
        return None

    def hashes(text: Column) -> Column:
        pieces = F.array_distinct(F.concat(F.split(text, SENTENCE_END), F.split(text, "\n")))
        return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(exact_tokens(p))))

    found = keyed.select(id_col, "text_key", F.explode(hashes(F.coalesce("_text", F.lit("")))).alias("window"))
    return found.join(asked, "window").select(
        id_col, "item_id", F.col("words").cast("bigint").alias("matched_words"), F.lit(False).alias("reworded"), "text_key").distinct()


def find_leaks(docs: DataFrame, id_col: str, text: str, benchmark: DataFrame, item_col: str,
               item_text: str) -> DataFrame:
    """(id, item_id, matched_words, reworded, text_key): documents that hold benchmark questions.

    A leak is a run of 13 or more template words of a question (or the whole question, if
    it has 8 to 12) whose placeholder values are replaced consistently; a run ends where
    they are not.  Questions of up to 7 words leak where a line or sentence consists of
    their words as they are.  ``reworded`` says that some value differs.  Null texts hold
    nothing; rows with a null id are searched too; repeated rows of equal id and text
    give one row per question.  ``text_key`` is the text's hash, which tells rows that
    share an id apart.

    Every document is first tested at every few windows only, close enough together that
    each leak holds a tested one; the few documents that hit are then compared in full.
    """
    questions = benchmark.select(F.col(item_col).alias("item_id"), exact_tokens(F.col(item_text)).alias("_exact"),
                                 tokens(F.col(item_text)).alias("_tokens"),
                                 tokens(F.concat(F.lit("a "), F.col(item_text))).alias("_within"))
    # Within a sentence, a question's first word may count as a name.
    items = questions.select("item_id", "_tokens").union(
        questions.select("item_id", F.slice("_within", 2, F.greatest(F.size("_within"), F.lit(1)))))
    asked, _ = write_and_read(windows(items, ["item_id"]).distinct().join(
        items.groupBy("item_id").agg(F.max(F.size("_tokens")).alias("words")), "item_id"))
    shortest = asked.agg(F.min("words")).first()[0] or MIN_RUN
    stride = min(MIN_RUN, shortest) - WINDOW + 1
    keyed = docs.select(F.col(id_col), F.col(text).alias("_text"), F.xxhash64(text).alias("text_key"))
    coded = keyed.select(id_col, "text_key", bind(tokens(F.col("_text")), template).alias("_codes"))
    tested = coded.select(id_col, "text_key", F.explode(F.transform(
        starts(F.col("_codes"), stride), lambda i: window_hash(F.col("_codes"), i))).alias("window"))
    hits, _ = write_and_read(tested.join(asked.select(F.col("probe").alias("window")).distinct(), "window", "left_semi").select(
        F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct())
    suspects = keyed.join(hits, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_semi")
    found = windows(suspects.select(id_col, "text_key", tokens(F.col("_text")).alias("_tokens")), [id_col, "text_key"])
    matched = found.alias("d").join(asked.alias("q"), "window").select(
        F.col(f"d.{id_col}"), "text_key", "item_id", "words", (F.col("d.at") - F.col("q.at")).alias("shift"),
        F.struct(F.col("q.at").alias("at"), F.zip_with("q.slots", "d.slots", lambda a, b: F.struct(
            a.place.alias("place"), a.value.alias("asked"), b.value.alias("given"))).alias("slots")).alias("match"))
    aligned = matched.groupBy(id_col, "text_key", "item_id", "words", "shift").agg(longest_run(F.collect_set("match")).alias("run"))
    leaks = aligned.where(F.col("run.words") >= F.least(F.lit(MIN_RUN), "words"))
    long = leaks.groupBy(id_col, "text_key", "item_id").agg(
        F.max("run.words").cast("bigint").alias("matched_words"), F.min("run.reworded").alias("reworded")).select(
        id_col, "item_id", "matched_words", "reworded", "text_key")
    short = short_leaks(keyed, id_col, questions)
    return long if short is None else long.union(short)
