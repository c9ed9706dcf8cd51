"""Removal of multi-line passages that occur more than once in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.session import materialize

# One line in this many ends a chunk, so chunks hold about six lines.
CUT_EVERY = 4
LONG_LINE_WORDS = 50
# Chunks of fewer words, such as closing brackets and blank lines, recur in unrelated texts.
LEAST_CHUNK_WORDS = 20


def _chunks(hashes: Column, words: Column, passages: Column) -> Column:
    """The wordy chunks and ``passages`` of a document as an array of (start, length, hash), in lines."""
    n = F.size(hashes)

    def marked(i: Column) -> Column:
        rolling = F.xxhash64(F.get(hashes, i - 1), F.get(hashes, i))
        return (i > 0) & (F.pmod(rolling, F.lit(CUT_EVERY)) == 0)

    inner = F.when(n > 3, F.sequence(F.lit(1), n - 3)).otherwise(F.array().cast("array<int>"))
    ends = F.filter(inner, lambda i: marked(i) & ~marked(i - 1))
    starts = F.concat(F.array(F.lit(0)), F.transform(ends, lambda i: i + 1))
    stops = F.concat(F.transform(ends, lambda i: i + 1), F.array(n))

    def chunk(start: Column, length: Column) -> Column:
        return F.struct(
            start.alias("start"), length.alias("length"), F.xxhash64(F.slice(hashes, start + 1, length)).alias("hash")
        )

    runs = F.transform(starts, lambda s, j: chunk(s, F.get(stops, j) - s))

    def words_in(c: Column) -> Column:
        return F.aggregate(F.slice(words, c["start"] + 1, c["length"]), F.lit(0), lambda total, n: total + n)

    runs = F.filter(runs, lambda c: (c["length"] > 1) & (words_in(c) >= LEAST_CHUNK_WORDS))
    return F.array_union(runs, F.transform(passages, lambda p: chunk(p["start"], p["length"])))


def _with_shortest_passages(lined: DataFrame, least_words: int) -> DataFrame:
    """Add ``passages``: from each line on, and back from each line, the fewest lines with ``least_words`` words, as (start, length).

    Which lines these are depends on their own words only, so any passage of
    that many words is covered by the same ones wherever it stands. The counts
    are columns, as an expression inside a lambda is computed for each element.
    """
    counted = F.transform("words", lambda words, i: F.struct(i.alias("at"), words.alias("words")))
    counted = lined.withColumn("onward", F.filter(counted, lambda line: line["words"] > 0)).withColumn("back", F.reverse("onward"))

    def reach(ordered: Column) -> Column:
        def add(run: Column, line: Column) -> Column:
            longer = F.struct(run["from"].alias("from"), line["at"].alias("to"), (run["words"] + line["words"]).alias("words"))
            return F.when(run["words"] < least_words, longer).otherwise(run)

        def run_from(line: Column, i: Column) -> Column:
            nothing = F.struct(line["at"].alias("from"), line["at"].alias("to"), F.lit(0).alias("words"))
            return F.aggregate(F.slice(ordered, i + 1, F.lit(least_words)), nothing, add)

        return F.filter(F.transform(ordered, run_from), lambda run: run["words"] >= least_words)

    def span(run: Column) -> Column:
        return F.struct(F.least(run["from"], run["to"]).alias("start"), (F.abs(run["to"] - run["from"]) + 1).alias("length"))

    runs = F.concat(reach(F.col("onward")), reach(F.col("back")))
    return counted.withColumn("passages", F.transform(runs, span)).drop("onward", "back")


def remove_repeated_lines(docs: DataFrame, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """Remove passages of whole lines that occurred earlier in the corpus from ``text``.

    Every run of lines with ``long_line_words`` words or more that stands
    earlier in the corpus goes, however its words are spread over lines and
    whatever surrounds it. So do repeated chunks of at least
    ``LEAST_CHUNK_WORDS`` words; shorter ones stay.

    A rolling hash over the hashes of two neighbouring lines decides where a
    chunk ends, so an inserted or deleted line moves only the boundaries beside
    it. Chunks have at least two lines. Of all equal passages the first by
    ``doc_id`` and position stays, and the others go, except those that overlap
    it. Passages with equal hashes are removed only if their texts have the same
    SHA-256 too.

    All rows and columns are kept; a document made up of earlier chunks is left
    with an empty text. NULL texts stay NULL. A NULL ``doc_id`` counts as the
    smallest. Repeated rows with the same ``doc_id`` and text are treated alike.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    lined = keyed.select("id", "key", F.split("text", "\n").alias("lines"))
    hashed = lined.withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
    hashed = hashed.withColumn("words", F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))))
    hashed = _with_shortest_passages(hashed, long_line_words)
    chunks = hashed.select("id", "key", F.explode(_chunks(F.col("hashes"), F.col("words"), F.col("passages"))).alias("c"))
    chunks = materialize(chunks.select("id", "key", "c.*"), "line-chunks")

    place = F.struct("id", "key", "start")
    firsts = chunks.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))
    stays = same_text & (F.col("start") < F.col("first.start") + F.col("length"))
    repeats = materialize(chunks.join(firsts, "hash").withColumn("stays", stays).drop("n", "first"), "line-repeats")
    drops = materialize(repeats.where("not stays").join(_equal_bytes(lined, repeats), "hash"), "line-drops")
    dropped = _by_document(drops, "start", "length")
    same = keyed["id"].eqNullSafe(dropped["of_id"]) & (keyed["key"] == dropped["of_key"])
    cleaned = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without(F.col("lines"), F.col("spans")))
    columns = [cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    split = F.when(F.col("spans").isNotNull(), F.split("text", "\n"))
    return keyed.join(dropped, same, "left").select("row", "text", "spans", split.alias("lines")).select(*columns)


def _by_document(chunks: DataFrame, *fields: str) -> DataFrame:
    return chunks.groupBy(F.col("id").alias("of_id"), F.col("key").alias("of_key")).agg(
        F.collect_set(F.struct(*fields)).alias("spans")
    )


def _equal_bytes(lined: DataFrame, repeats: DataFrame) -> DataFrame:
    """The chunk hashes whose chunks all have the same text."""
    spans = _by_document(repeats, "hash", "start", "length")
    same = lined["id"].eqNullSafe(spans["of_id"]) & (lined["key"] == spans["of_key"])
    spelled = lined.join(spans, same).select("lines", F.explode("spans").alias("c"))
    passage = F.array_join(F.slice("lines", F.col("c.start") + 1, F.col("c.length")), "\n")
    spelled = spelled.select("c.hash", F.sha2(passage.cast("binary"), 256).alias("t"))
    return spelled.groupBy("hash").agg(F.min("t").alias("low"), F.max("t").alias("high")).where("low = high").select("hash")


def _without(lines: Column, spans: Column) -> Column:
    gone = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
