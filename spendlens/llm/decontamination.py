"""Documents that contain benchmark questions, also with changed parameters.

A question leaks even when its numbers, names or units were replaced. Texts
are therefore reduced to templates: numbers, units after a number, and
capitalised words inside a sentence become typed placeholders. Windows of
eight template words are hashed and joined with those of the benchmark. Where
a shared window has placeholders, the values behind them must correspond
over the whole passage: a question about 5 apples that returns as one
about 7 apples has 7 wherever the original has 5. Passages that merely share a
template fail this test.

Copies may also differ in case alone, and capitals hide which words are names.
Windows of the plain words in lower case are therefore joined as well.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.frames import stored

WINDOW = 8
# Six windows in a row are thirteen words.
MIN_WINDOWS = 6
# Windows made mostly of placeholders say nothing about their source.
MIN_PLAIN = 5
# Benchmark windows sent to every task; a larger benchmark is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

# Unit words and symbols recognised after a number.
UNITS = ("%", "km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "s", "h", "min", "mph", "km/h", "euro", "euros", "dollar",
         "dollars", "cent", "cents", "pound", "pounds", "mile", "miles", "meter", "meters", "litre", "litres", "liter",
         "liters", "hour", "hours", "minute", "minutes", "second", "seconds", "day", "days", "week", "weeks", "month",
         "months", "year", "years", "degree", "degrees")

NAME = "\u0001"
# Everything between two words. Spelled out, since Unicode classes cost ten times as much per character.
GAP = "[\\x02-\\x24\\x26-\\x2e\\x3a-\\x40\\x5b-\\x60\\x7b-\\xa9\\xab-\\xb4\\xb6-\\xb9\\xbb-\\xbf\\u2000-\\u206f\\u3000-\\u303f]+"


def joined_numbers(text: Column) -> Column:
    """The text without separators inside numbers."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"[.,](?=\d)(?<=\d[.,])", "")).otherwise(text)


def marked_names(text: Column) -> Column:
    """The text with a mark before each capitalised word inside a sentence, and no separators inside numbers."""
    return joined_numbers(F.regexp_replace(text, r" (?=\p{Lu})(?<=[\p{L}\p{N},;:] )", " " + NAME))


def split_words(text: Column) -> Column:
    """The words of a text, without the empty ones that marks at its ends leave."""
    return F.array_remove(F.split(text, GAP), "")


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, one for each word of its template."""
    return split_words(F.lower(joined_numbers(text)))


def template(marked: Column) -> Column:
    """The words of a marked text in lower case, with placeholders instead of names, numbers and units."""
    named = F.regexp_replace(marked, f"{NAME}(?:(?!{GAP}).)+", f"{NAME}name")
    numbered = F.regexp_replace(F.lower(named), rf"[0-9](?<=(?:^|{GAP[:-1]})[0-9])(?:(?!{GAP}).)*", f"{NAME}num")
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    typed = F.regexp_replace(numbered, rf"(?<={NAME}num )(?:{units})(?={GAP}|$)", f"{NAME}unit")
    return split_words(F.when(marked.rlike(f"[0-9{NAME}]"), typed).otherwise(F.lower(marked)))


def windows(words: Column, size: int) -> Column:
    """Hashes of all runs of `size` words, in order.

    Hashes of eight words come from those of two and four, which takes three
    steps for a window instead of eight.
    """
    if size != WINDOW:
        return F.get(F.transform(F.array(words), lambda all: F.transform(
            F.when(F.size(all) >= size, F.sequence(F.lit(1), F.size(all) - (size - 1))),
            lambda at: F.xxhash64(F.slice(all, at, size)))), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = _paired(hashes, step)
    return hashes


def _paired(hashes: Column, step: int) -> Column:
    """Combine each hash with the one `step` places on."""
    def pair(all: Column) -> Column:
        left = F.greatest(F.size(all) - step, F.lit(0))
        return F.zip_with(F.slice(all, F.lit(1), left), F.slice(all, F.lit(step + 1), left), lambda a, b: F.xxhash64(a, b))

    # An array of one array names the intermediate result, so it is computed once.
    return F.get(F.transform(F.array(hashes), pair), 0)


def benchmark_windows(benchmark: DataFrame, id: str, text: str) -> DataFrame:
    """One row per window of every distinct question: item_id, exact, size, hash, at, n_windows, slots.

    Each question has windows of its plain words (`exact`) and of its template.
    Template windows made mostly of placeholders are left out, and `n_windows`
    counts the others. `slots` holds the place and the value of each placeholder.
    Questions shorter than a window form a window of their own length.
    """
    items = benchmark.filter(F.col(text).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.min(id).alias("item_id"))
    items = items.select("item_id", plain_words(F.col("text")).alias("values"), template(marked_names(F.col("text"))).alias("template"))
    kinds = F.array(F.struct(F.lit(True).alias("exact"), F.col("values").alias("words")), F.struct(F.lit(False).alias("exact"), F.col("template").alias("words")))
    items = items.select("item_id", "values", F.inline(kinds)).filter(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    rows = items.withColumn("windows", windows(F.col("words"), WINDOW)).withColumn("at", F.explode(starts))
    rows = rows.withColumn("run", F.slice("words", F.col("at"), F.col("size"))).withColumn("run_values", F.slice("values", F.col("at"), F.col("size")))
    key = F.when(F.col("size") == WINDOW, F.get("windows", F.col("at") - 1)).otherwise(F.xxhash64("run"))
    places = F.filter(F.sequence(F.lit(1), F.col("size")), lambda n: F.element_at("run", n).startswith(NAME))
    slots = F.transform(places, lambda n: F.struct(n.alias("place"), F.element_at("run_values", n).alias("value")))
    rows = rows.select("item_id", "exact", "size", key.alias("hash"), "at", slots.alias("slots"))
    rows = rows.filter(F.col("exact") | (F.col("size") - F.size("slots") >= F.least(F.lit(MIN_PLAIN), F.col("size"))))
    return rows.withColumn("n_windows", F.count("*").over(Window.partitionBy("item_id", "exact")))


def contaminated(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per leaking document: `id`, item_ids, n_windows, verbatim.

    `item_ids` lists the questions found (equal questions under their smallest
    id), `n_windows` counts their shared windows, and `verbatim` is false where
    parameters were changed in each of them. A document counts from six shared
    windows of one question on, or all windows of a shorter one, either of its
    plain words or of its template; case does not matter for plain words. Null or empty
    texts contain nothing, an empty benchmark finds nothing, and rows that
    share an id are judged together.
    """
    known = stored(benchmark_windows(benchmark, item_id, item_text))
    kinds = known.select("exact", "size").distinct().collect()  # two times eight rows at most
    keys = known.select("exact", "size", "hash").distinct()
    if known.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    hits = None
    for exact, size in kinds:
        words = docs.select("id", (plain_words(F.col("text")) if exact else template(marked_names(F.col("text")))).alias("words"))
        # The outer form, since Spark would compute the windows twice to skip empty arrays.
        found = words.select("id", F.posexplode_outer(windows(F.col("words"), size)).alias("start", "hash"))
        wanted = keys.filter((F.col("exact") == exact) & (F.col("size") == size)).select("hash")
        found = found.join(wanted, "hash", "left_semi").withColumns({"exact": F.lit(exact), "size": F.lit(size)})
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = docs.select("id", F.lit(0).alias("start"), F.lit(0).cast("long").alias("hash"), F.lit(True).alias("exact"), F.lit(0).alias("size")).limit(0)
    shared = stored(hits).join(known, ["exact", "size", "hash"])
    # Windows of one passage lie at one distance from their places in the question.
    shared = stored(shared.select("id", "item_id", "exact", "at", "n_windows", "slots", (F.col("start") + 1 - F.col("at")).alias("shift")))
    verdicts = slot_verdicts(shared.filter(F.size("slots") > 0), docs)
    passages = shared.join(verdicts, ["id", "item_id", "shift"], "left").filter(F.col("exact") | F.coalesce("consistent", F.lit(True)))
    questions = passages.groupBy("id", "item_id", "exact").agg(
        F.countDistinct("at").alias("n"), F.first("n_windows").alias("n_windows"),
        F.bool_and(F.col("exact") | F.coalesce("same", F.lit(True))).alias("same"))
    leaked = questions.filter(F.col("n") >= F.least(F.lit(MIN_WINDOWS), F.col("n_windows")))
    leaked = leaked.groupBy("id", "item_id").agg(F.max("n").alias("n"), F.bool_and("same").alias("same"))
    return leaked.groupBy(F.col("id").alias(id)).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.sum("n").alias("n_windows"), F.bool_or("same").alias("verbatim"))


def slot_verdicts(shared: DataFrame, docs: DataFrame) -> DataFrame:
    """For each passage with placeholders, whether every value has one counterpart (`consistent`) and are equal (`same`)."""
    places = shared.select("id", "item_id", "shift", F.explode("slots").alias("slot"), "at")
    places = places.select("id", "item_id", "shift", (F.col("at") + F.col("shift") + F.col("slot.place") - 1).alias("place"),
                           F.col("slot.value").alias("value")).distinct()
    wanted = stored(places.groupBy("id").agg(F.collect_list(F.struct("item_id", "shift", "place", "value")).alias("wanted")))
    values = docs.join(wanted, "id").withColumn("values", plain_words(F.col("text")))
    pairs = values.select("id", F.explode(F.transform("wanted", lambda w: F.struct(
        w["item_id"].alias("item_id"), w["shift"].alias("shift"), w["value"].alias("value"),
        F.get("values", w["place"] - 1).alias("found")))).alias("pair")).select("id", "pair.*").distinct()
    passage = ["id", "item_id", "shift"]
    return pairs.groupBy(*passage).agg(
        (F.countDistinct("value") == F.count_distinct("value", "found")).alias("consistent"),
        F.bool_and(F.col("value") == F.col("found")).alias("same"))
