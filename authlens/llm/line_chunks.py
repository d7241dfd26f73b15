"""Remove passages that repeat across documents, by content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines decides where a chunk ends, so that a passage
is cut in the same places wherever it stands and whatever comes before it. A line as long as a
passage is a chunk of its own. Chunks that occur more than once are compared byte by byte, and all
but the first occurrence are removed.

The chunks at the edges of a passage hold lines of its surroundings. So the shortest runs of lines that
are as long as a passage, from each line on and up to each line, are compared too, by their SHA-256.
Together they cover every repeated stretch of that length, whatever stands around it.

Hashes are counted first. Only chunks whose hash may repeat then send their text to be compared.

Single short lines (headings, signatures, licence notes) are no passages and always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authlens.llm.text import let, read
from authlens.session import new_work_dir

# Ways in which the occurrences of one chunk are spread when they look up whether it repeats.
SALTS = 16
# Bits that remember which hashes repeat: 16 MB, whatever the number of documents.
FILTER_BITS = 27


def line_words(line: Column) -> Column:
    """Number of parts between spaces, at least 1."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1


def line_chunks(lines: Column, mean_lines: int, passage_words: int) -> Column:
    """Cut an array of lines into chunks: an array of ``first`` (line, from 1), ``lines``, ``words``
    (parts between spaces) and ``hash``.

    A chunk ends after a line if the hash of that line and the one before it is a multiple of
    ``mean_lines``, and around lines of ``passage_words`` words or more.
    """
    counted = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), line_words(x).alias("words")))

    def ends(line: Column) -> Column:
        at = lambda i: F.try_element_at(line, i)
        rolling = lambda i: F.xxhash64(F.when(i > 1, at(F.greatest(i - 1, F.lit(1)))["hash"]), at(i)["hash"])
        long = lambda i: at(i)["words"] >= passage_words
        return F.filter(
            F.sequence(F.lit(1), F.size(line)),
            lambda i: (i == F.size(line)) | long(i) | long(i + 1) | (F.pmod(rolling(i), F.lit(mean_lines)) == 0),
        )

    def chunks(line: Column, end: Column) -> Column:
        def chunk(last: Column, k: Column) -> Column:
            first = F.when(k > 0, F.try_element_at(end, F.greatest(k, F.lit(1)))).otherwise(0) + 1
            own = F.slice(line, first, last - first + 1)
            total = F.aggregate(own, F.lit(0), lambda total, x: total + x["words"])
            return F.struct(
                first.alias("first"), (last - first + 1).alias("lines"), total.alias("words"), F.xxhash64(own["hash"]).alias("hash")
            )

        return F.transform(end, chunk)

    return let(counted, lambda line: let(ends(line), lambda end: chunks(line, end)))


def passage_runs(lines: Column, passage_words: int) -> Column:
    """The shortest runs of at least two lines that reach ``passage_words`` words, from each line on and
    up to each line: an array of ``first`` (line, from 1) and ``lines``."""

    def reach(near: Column) -> Column:
        """How many of the first lines it takes; null if all are too few."""
        step = lambda state, words: F.when(state["words"] >= passage_words, state).otherwise(
            F.struct((state["lines"] + 1).alias("lines"), (state["words"] + words).alias("words"))
        )
        end = lambda state: F.when(state["words"] >= passage_words, state["lines"])
        return F.aggregate(near, F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words")), step, end)

    def runs(words: Column) -> Column:
        # Every line has a word, so a run has passage_words lines at most.
        onward = F.transform(words, lambda _, i: F.struct((i + 1).alias("first"), reach(F.slice(words, i + 1, passage_words)).alias("lines")))
        start = lambda i: F.greatest(i + 2 - passage_words, F.lit(1))
        back = lambda i: reach(F.reverse(F.slice(words, start(i), i + 2 - start(i))))
        upto = F.transform(words, lambda _, i: let(back(i), lambda n: F.struct((i + 2 - n).alias("first"), n.alias("lines"))))
        return F.array_distinct(F.filter(F.concat(onward, upto), lambda run: run["lines"] > 1))

    return let(F.transform(lines, line_words), runs)


def without_ranges(lines: Column, ranges: Column) -> Column:
    """Join the lines outside of sorted ``ranges`` (``first``, ``lines``)."""
    at = lambda k: F.try_element_at(ranges, F.greatest(k, F.lit(1)))
    begin = lambda k: F.when(k > 0, at(k)["first"] + at(k)["lines"]).otherwise(1)
    end = lambda k: F.when(k < F.size(ranges), at(k + 1)["first"]).otherwise(F.size(lines) + 1)
    parts = F.transform(F.sequence(F.lit(0), F.size(ranges)), lambda k: F.slice(lines, begin(k), end(k) - begin(k)))
    return F.array_join(F.flatten(parts), "\n")


def may_repeat(chunks: DataFrame, repeated: DataFrame) -> DataFrame:
    """The ``chunks`` whose ``hash`` is among those of ``repeated``, and a few others.

    The hashes set bits in a bitmap of a fixed size, which every task gets. The more hashes there are, the
    more other chunks pass, but none that repeats is ever lost.
    """
    at = F.pmod("hash", F.lit(1 << FILTER_BITS))
    bits = repeated.groupBy(F.bitmap_bucket_number(at).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits"))
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = chunks.withColumn("_bucket", F.bitmap_bucket_number(at)).join(F.broadcast(bits), "_bucket")
    return found.where(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1).drop("_bucket", "_bits")


def remove_repeated_passages(
    docs: DataFrame, mean_lines: int = 3, passage_words: int = 50, least_words: int = 10
) -> DataFrame:
    """Remove repeated passages of at least ``passage_words`` words, and shorter repeated chunks of at
    least two lines, from the texts of ``docs`` (``doc_id``, ``text`` and any others).

    Returns the columns of ``docs`` with the new ``text``, and ``removed_lines`` unless they have such a column. The occurrence in
    the smallest ``doc_id`` stays, the first one there, with all that overlaps it. Chunks with fewer than ``least_words`` words
    stay everywhere. Null and empty texts stay as they are. A text of repeated chunks alone becomes
    empty. Rows that are equal in ``doc_id`` and ``text`` count as one document: each of them keeps
    what that document keeps. A null ``doc_id`` comes before all others.
    """
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64("text").alias("_text")]
    is_passage = lambda c: (c["words"] >= least_words) & ((c["lines"] > 1) | (c["words"] >= passage_words))

    def passages(*columns: str) -> DataFrame:
        """The chunks that can be removed, with the given columns."""
        lines = F.split("text", "\n")
        text = lambda own, c: F.array_join(F.slice(own, c["first"], c["lines"]), "\n")
        given = lambda value: [value.cast("binary").alias("text")] if "text" in columns else []
        chunk = lambda own: lambda c: F.struct(c["hash"], c["first"], c["lines"], *given(text(own, c)))
        # The first bytes of a run's digest are its hash.
        short = lambda digest: F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("hash")
        run = lambda own: lambda c: let(
            F.sha2(text(own, c), 256), lambda digest: F.struct(short(digest), c["first"], c["lines"], *given(F.unhex(digest)))
        )
        cut = lambda own: F.concat(
            F.transform(F.filter(line_chunks(own, mean_lines, passage_words), is_passage), chunk(own)),
            F.transform(passage_runs(own, passage_words), run(own)),
        )
        chunks = docs.select(F.col("doc_id").alias("_doc"), *key, F.explode(let(lines, cut)).alias("_c"))
        return chunks.select("_doc", "_id", "_text", "_c.*")

    place = F.struct("_doc", "_id", "_text", "first")
    written = new_work_dir(docs.sparkSession, "passages") + "/places"
    passages().write.parquet(written)
    places = docs.sparkSession.read.parquet(written)
    often = places.groupBy("hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Grouping by the text itself compares the bytes. Different chunks with one hash all stay.
    same = may_repeat(passages("text"), often).groupBy("hash", "text").agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_kept"))
    repeated = same.groupBy("hash").agg(F.count(F.lit(1)).alias("_texts"), F.sum("_n").alias("_n"), F.min("_kept").alias("_kept"))
    repeated = repeated.where((F.col("_texts") == 1) & (F.col("_n") > 1)).select(
        "hash", "_kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    occurrences = may_repeat(places, often).select("hash", place.alias("_place"), "lines", F.pmod("_text", F.lit(SALTS)).cast("int").alias("_salt"))
    within = lambda c: F.col("_place")[c].eqNullSafe(F.col("_kept")[c])
    kept = within("_doc") & within("_id") & within("_text") & (F.col("_place.first") < F.col("_kept.first") + F.col("lines"))
    removed = occurrences.join(repeated, ["hash", "_salt"]).where(~kept).select("_place._id", "_place._text", "_place.first", "lines")
    # Ranges that overlap are cut to what the earlier ones leave.
    earlier = Window.partitionBy("_id", "_text").orderBy("first", "lines").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("first", F.max(F.col("first") + F.col("lines")).over(earlier))
    removed = removed.withColumn("_begin", begin).withColumn("lines", F.col("first") + F.col("lines") - F.col("_begin"))
    removed = removed.where(F.col("lines") > 0).withColumn("first", F.col("_begin"))
    removed = removed.groupBy("_id", "_text").agg(F.sort_array(F.collect_list(F.struct("first", "lines"))).alias("_removed"))
    found = docs.select(F.struct("*").alias("_own"), *key).join(removed, ["_id", "_text"], "left")
    text = F.col("_own.text")
    new = F.when(F.col("_removed").isNull(), text).otherwise(let(F.split(text, "\n"), lambda x: without_ranges(x, F.col("_removed"))))
    count = F.aggregate("_removed", F.lit(0), lambda total, c: total + c["lines"])
    own = [(new if c == "text" else F.col("_own")[c]).alias(c) for c in docs.columns]
    return found.select(*own, *[F.coalesce(count, F.lit(0)).alias("removed_lines") for _ in range("removed_lines" not in docs.columns)])


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every document without passages that an earlier document has."""
    return remove_repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))
