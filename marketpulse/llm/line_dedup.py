"""Line deduplication: passages of three or more lines that stand elsewhere already are cut out.

Every run of three consecutive lines (blank ones are skipped) is a window; a
text of one or two lines is one as a whole, found in texts just like it. A
window found more than once in the corpus stays where it stands first; the
lines that its later occurrences cover are removed. Each removed line is thus
still to be found at an earlier place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import checkpointed, free_name, named, read_table, row_name

WINDOW = 3


def filled_lines(text: Column) -> Column:
    """Position and hash of each line that isn't blank."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.when(
        F.trim(line) != "", F.struct(at.alias("at"), F.xxhash64(line).alias("hash"))))
    return F.filter(lines, lambda line: line.isNotNull())


def repeated_spans(rows: DataFrame) -> DataFrame:
    """For rows of ``key, row, check, text``: the line spans of later occurrences, as ``row, check, spans``."""
    lines = rows.select("key", "row", "check", filled_lines(F.col("text")).alias("lines"))
    count = F.greatest(F.size("lines") - (WINDOW - 1), F.least(F.size("lines"), F.lit(1)))
    # The same lines shifted by one and by two, side by side, are the windows; a short text's lacks the last lines.
    window = F.arrays_zip(*(F.slice("lines", i + 1, count).alias(f"line{i}") for i in range(WINDOW)))
    found = lines.select("key", "row", "check", F.explode(window).alias("window"))
    found = found.select(*(F.coalesce(f"window.line{i}.hash", F.lit(0)).alias(f"line{i}") for i in range(WINDOW)),
                         F.struct("key", "row", "check", F.col("window.line0.at").alias("start")).alias("place"),
                         F.coalesce(*(f"window.line{i}.at" for i in reversed(range(WINDOW)))).alias("end"))
    found = checkpointed(found)
    lines_of = [f"line{i}" for i in range(WINDOW)]
    # Repeated windows only: one row for each, so a window in every text costs no more than others.
    first = found.groupBy(lines_of).agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    later = found.join(first, lines_of).where(F.col("place") != F.col("first"))
    return later.groupBy("place.row", "place.check").agg(
        F.collect_set(F.struct("place.start", "end")).alias("spans"))


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          removed: str = "removed_lines") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the number of lines cut in ``removed``.

    Texts are ordered by ``key`` (null first), then by a hash of the text. Rows alike in key and
    text are one document: all keep the same lines. Of texts with one or two lines that aren't
    blank, whole copies are cut; null and blank texts stay as they are. A column that is called
    ``removed`` already is replaced.
    """
    spans = repeated_spans(documents.select(F.col(key).alias("key"), *row_name(key, text), F.col(text).alias("text")))
    others = [name for name in documents.columns if name not in (text, removed)]
    # Split before the join: the lines are then an array at hand when those to keep are picked from it.
    rows = documents.select(F.struct(F.lit(0).alias(free_name(documents, "none")), *map(named, others)).alias("document"), F.split(text, "\n").alias("lines"),
                            *row_name(key, text))
    joined = rows.join(spans, ["row", "check"], "left").select("document", "lines", F.array_distinct(F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"])))).alias("covered"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    left = F.when(F.col("covered").isNull(), F.col("lines")).otherwise(
        F.transform(kept, lambda at: F.get(F.col("lines"), at)))
    return joined.select(*(F.array_join(left, "\n").alias(text) if name == text else F.col(f"document.`{name}`")
                           for name in documents.columns if name != removed),
                         F.coalesce(F.size("covered"), F.lit(0)).alias(removed))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many lines were cut."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
