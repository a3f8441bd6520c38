"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, units and names become typed placeholders, so a question asked with
other values has the same template.  Every window of five template words of a
document is joined by hash with every window of the benchmark items; the few
documents that share one are compared word by word.  Short items are one window.  The values behind the
placeholders must then correspond consistently: where the item repeats a name or
number, the document must repeat its own, or the places that disagree don't count.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

#: Marks before the value of a placeholder, from Unicode's private use area.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
SLOTS = f"[{NAME}{NUMBER}{UNIT}]"
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "kilometer kilometers kilometre kilometres mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons s min h second seconds minute minutes hour hours day days "
    "week weeks month months year years percent dollar dollars euro euros cent cents degrees"
).split()
WINDOW = 5
#: Item windows up to this number are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def template_text(text: Column) -> Column:
    """Lower-cased words with marked names, numbers and units, joined by single blanks.

    A capitalised word after a small letter and a blank counts as a name.
    """
    named = F.regexp_replace(text, r"(?<=\p{Ll},? )(\p{Lu}\p{Ll}+)", NAME + "$1")
    numbered = F.regexp_replace(F.lower(named), r"(\d++(?:[.,:/]\d++)*+)", " " + NUMBER + "$1 ")
    measured = F.regexp_replace(numbered, rf"({NUMBER}\S+) +({'|'.join(UNITS)})\b", f"$1 {UNIT}$2")
    spaced = F.regexp_replace(measured, rf"[^\p{{L}}\p{{Nd}}{NAME}{NUMBER}{UNIT}.,:/]+|(?<!\d)[.,:/]+|[.,:/]+(?!\d)", " ")
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def without_values(template: Column) -> Column:
    """The template with the placeholders' values taken out."""
    return F.regexp_replace(template, rf"({SLOTS})\S+", "$1")


def _windows(table: DataFrame, key: str, width: Column) -> DataFrame:
    """Every window of ``width`` words of every text: its start, its words with values, and the hash of its template."""
    words = table.select(key, F.split(template_text(F.col("text")), " ").alias("words")).where("words[0] <> ''")
    sized = words.select(key, "words", width.alias("width")).where("width <= size(words)")
    starts = sized.select(key, "words", "width", F.explode(F.expr("sequence(1, size(words) - width + 1)")).alias("start"))
    cut = starts.select(key, "start", F.expr("size(words)").alias("length"), F.expr("slice(words, start, width)").alias("words"))
    return cut.withColumn("hash", F.xxhash64(without_values(F.array_join("words", " "))))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Documents that hold at least ``coverage`` of the words of a benchmark item's template.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the items.  Returns a row for each document and item found: ``doc_id``,
    ``item_id``, ``covered`` (0 to 1) and ``same_values``, false for a question
    asked with other values.  Items of fewer than nine words must be held whole,
    and with the same values if fewer than five of their words are no values.
    Null texts, texts without words and rows without an id are left out.
    Repeated rows count once.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    asked = benchmark.select("item_id", "text").where("item_id is not null").distinct()
    items = _windows(asked, "item_id", F.expr(f"if(size(words) < {2 * WINDOW - 1}, size(words), {WINDOW})"))
    fixed = F.size(F.filter("words", lambda word: ~word.rlike("^" + SLOTS)))
    items = materialize(items.withColumn("literal", (F.col("length") < 2 * WINDOW - 1) & (fixed < WINDOW)))
    known = items.select("hash").distinct()
    known = F.broadcast(known) if items.count() <= BROADCAST_WINDOWS else known
    widths = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())
    template = without_values(template_text(F.col("text")))
    pieces = [F.regexp_extract_all(template, F.lit(rf"(?<!\S)(?=((?:\S++ ){{{width - 1}}}\S++))"), F.lit(1)) for width in widths]
    hashed = docs.select("doc_id", F.explode(F.concat(*pieces) if pieces else F.array(F.lit(""))).alias("piece")).select(
        "doc_id", F.xxhash64("piece").alias("hash")
    )
    suspects = materialize(hashed.join(known, "hash", "left_semi").select("doc_id").distinct())

    held = materialize(docs.join(suspects, "doc_id", "left_semi").distinct())  # else the window filter runs before the join
    found = _windows(held, "doc_id", F.explode(F.array(*map(F.lit, widths or [WINDOW])))).select(
        "doc_id", "hash", F.col("start").alias("at"), F.col("words").alias("own")
    )
    met = found.join(items, "hash").where("not literal or words = own").select(
        "doc_id", "item_id", "length", F.expr("at - start").alias("shift"),
        F.explode(F.expr("transform(sequence(0, size(words) - 1), i -> struct(start + i as place, words[i] as asked, own[i] as given))")).alias("w"),
    )
    slot = F.when(F.col("w.asked").rlike("^" + SLOTS), F.struct("w.place", "w.asked", "w.given"))
    aligned = met.groupBy("doc_id", "item_id", "length", "shift").agg(
        F.collect_set("w.place").alias("places"), F.collect_set(slot).alias("slots")
    )
    # Where one value of the item stands for several of the document, the most frequent one counts, and the item's own always.
    votes = aligned.withColumn("votes", F.expr("""transform(slots, s -> struct(
        size(filter(slots, t -> t.asked = s.asked and t.given = s.given)) as n, s.asked = s.given as same, s.given, s.asked, s.place
    ))"""))
    agreed = votes.withColumn("lost", F.expr("""filter(votes, v -> not v.same and exists(
        votes, o -> o.asked = v.asked and struct(o.n, o.same, o.given) > struct(v.n, v.same, v.given)
    )).place""")).withColumn("places", F.array_except("places", "lost"))
    consistent = F.expr("size(array_distinct(transform(slots, s -> struct(s.asked, s.given)))) = size(array_distinct(slots.asked))")
    return agreed.groupBy("doc_id", "item_id").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.max("length")).alias("covered"),
        F.coalesce(F.every(F.when(consistent, F.expr("forall(slots, s -> s.asked = s.given)"))), F.lit(False)).alias("same_values"),
    ).where(F.col("covered") >= coverage)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
