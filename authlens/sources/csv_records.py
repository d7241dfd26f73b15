"""CSV records whose quoted fields contain line breaks, read by many tasks at once.

Where a record ends can't be told from a line alone, but each line can tell two things by itself: how it
ends if a record starts there, and how it ends if a quoted field is open before it. A record that is open at
the end of its line goes on to the next line that closes it, or that breaks the rules. That line is found
with windows over pieces of the file, so no task ever reads a whole one.

A line that opens a quote by mistake is malformed by itself: the lines after it are read as if it weren't there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.features import rows_where
from authlens.operators.lookup import looked_up
from authlens.operators.ordering import rank_within_key
from authlens.operators.sequences import last_before, prefix_sums_before
from authlens.schema import RECORD_FIELDS
from authlens.session import checkpoint_root
from authlens.sources.csv_lines import FIELD_REGEX, INTEGER_REGEX, STATUS_DATA, STATUS_MALFORMED, classify_lines, typed_cells

_INSIDE = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE}"|(?:[^,"][^,]*+)?)'
# A line after which a quoted field is open, if a record starts with it.
_OPENS = rf'\A(?:{_FIELD},)*+"{_INSIDE}\z'
# Lines that begin within a quoted field: it stays open, or it ends and so does the record, or another opens.
_GOES_ON = rf"\A{_INSIDE}\z"
_CLOSES = rf'\A{_INSIDE}"(?:,{_FIELD})*+\z'
_REOPENS = rf'\A{_INSIDE}"(?:,{_FIELD})*?,"{_INSIDE}\z'
PIECE = 4096  # lines of a file that are ordered together


def _commas(text):
    """Field borders of a text that begins with a comma."""
    return F.size(F.regexp_extract_all(text, F.lit(FIELD_REGEX), F.lit(0)))


def record_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``start``: the first line of the record of several lines that it belongs to, or null.

    ``lines`` has ``file_name``, ``line_no`` and ``text``, the line without a trailing carriage return.
    """
    checkpoint_root(lines.sparkSession)
    text = F.col("text")
    inside = F.regexp_extract(text, rf"\A{_INSIDE}", 0)
    rest = F.substring(text, F.length(inside) + 2, F.length(text))  # after the closing quote
    opens, reopens = text.rlike(_OPENS) & (F.col("line_no") > 1), text.rlike(_REOPENS)
    index = F.regexp_extract(text, r'\A(?:"([^",]*)"|([^",]*)),', 1)
    index = F.when(index == "", F.regexp_extract(text, r'\A(?:"([^",]*)"|([^",]*)),', 2)).otherwise(index)
    index_ok = F.coalesce(index.rlike(INTEGER_REGEX) & index.try_cast("bigint").isNotNull(), F.lit(False))
    # The open field is closed for counting.
    told = lines.select(
        "file_name", "line_no", F.when(text.rlike(_GOES_ON) | reopens, "open").when(text.rlike(_CLOSES), "closed").otherwise("broken").alias("after"),
        F.when(text.rlike(_GOES_ON), 0).when(reopens, _commas(F.concat(rest, F.lit('"')))).otherwise(_commas(rest)).alias("added"),
        F.when(opens & index_ok, _commas(F.concat(F.lit(","), text, F.lit('"')))).alias("fields"), (-F.col("line_no")).alias("back"),
    )
    told = prefix_sums_before(told.withColumn("more", F.col("added")), ["file_name"], ["line_no"], ["more"], F.floor(F.col("line_no") / PIECE))
    # Several steps read the lines and the stops below, which are worked out only once.
    told = told.withColumn("upto", F.col("more_before") + F.col("added")).checkpoint()
    stop = F.when(F.col("after") != "open", F.struct("line_no", "after", "upto"))
    told = last_before(told, ["file_name"], ["back"], stop, "stop", F.floor(F.col("back") / PIECE)).checkpoint()
    fits = (F.col("stop.after") == "closed") & (F.col("fields") + F.col("stop.upto") - F.col("upto") == len(RECORD_FIELDS))
    begins = told.where(F.col("fields").isNotNull() & fits).select("file_name", "line_no", F.col("stop.line_no").alias("end"))

    # Records that would end on the same line begin one after the other, and the first counts. One that begins
    # on the line where another ends only counts if that other one doesn't.
    stops = told.where(F.col("after") != "open").select("file_name", F.col("line_no").alias("end"))
    stops = rank_within_key(stops, ["file_name"], ["end"], F.floor(F.col("end") / PIECE), "place")
    stops = last_before(stops, ["file_name"], ["end"], F.col("end"), "previous", F.floor(F.col("end") / PIECE))
    firsts = begins.join(stops.select("file_name", "end", "previous"), ["file_name", "end"])
    border = F.col("line_no") == F.coalesce("previous", F.lit(0))
    firsts = firsts.groupBy("file_name", "end").agg(F.min(F.when(~border, F.col("line_no"))).alias("own"), F.min(F.when(border, F.col("line_no"))).alias("border"))
    stops = stops.join(firsts, ["file_name", "end"], "left").checkpoint()
    unsure = F.col("own").isNull() & F.col("border").isNotNull()
    sure = F.when(~unsure, F.struct("place", F.col("own").isNotNull().alias("taken")))
    stops = last_before(stops, ["file_name"], ["end"], sure, "sure", F.floor(F.col("end") / PIECE))
    # Between sure stops, every other one is taken.
    steps = F.col("place") - F.coalesce(F.col("sure.place"), F.lit(-1)) - 1
    previous_taken = F.coalesce(F.col("sure.taken"), F.lit(False)) != (steps % 2 == 1)
    start = F.when(F.col("border").isNotNull() & ~previous_taken, F.col("border")).otherwise(F.col("own"))
    taken = stops.select(F.struct("file_name", "end").alias("_end"), start.alias("start")).where(F.col("start").isNotNull()).checkpoint()
    own_end = F.when(F.col("after") != "open", F.col("line_no")).otherwise(F.col("stop.line_no"))
    within = looked_up(told.select("file_name", "line_no", F.struct("file_name", own_end.alias("end")).alias("_end")), "_end", "line_no", taken)
    # The first line of a record may itself end another one.
    first = taken.select(F.col("_end.file_name").alias("file_name"), F.col("start").alias("line_no"), F.lit(True).alias("_first"))
    within = within.join(first, ["file_name", "line_no"], "left")
    covered = F.when(F.col("line_no") > F.col("start"), F.col("start"))
    return within.select("file_name", "line_no", F.coalesce(covered, F.when(F.col("_first"), F.col("line_no"))).alias("start"))


def scan_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of CSV ``lines`` (``file_name``, ``line_no``, ``line``) with the number of ``lines`` they
    take up, and the malformed lines."""
    plain = lines.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    starts = record_lines(plain.withColumnRenamed("line", "text")).checkpoint()
    placed = plain.join(starts, ["file_name", "line_no"])
    alone = classify_lines(placed.where(F.col("start").isNull()).drop("start")).withColumn("lines", F.lit(1))
    # One record is one row, however many lines its texts have.
    several = placed.where(F.col("start").isNotNull()).groupBy("file_name", F.col("start").alias("line_no")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_own")
    )
    several = several.select("file_name", "line_no", F.array_join("_own.line", "\n").alias("line"), F.size("_own").alias("lines"))
    found = alone.unionByName(classify_lines(several.drop("lines")).join(several.select("file_name", "line_no", "lines"), ["file_name", "line_no"]))
    records = rows_where(found, F.col("status") == STATUS_DATA, [F.col("file_name"), F.col("line_no"), F.col("lines"), *typed_cells(F.col("_raw"))])
    return records, rows_where(found, F.col("status") == STATUS_MALFORMED, [F.col("file_name"), F.col("line_no"), F.col("line")])
