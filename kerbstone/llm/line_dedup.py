"""Sliding-window line deduplication using only built-in Spark functions.

Every window of three consecutive lines is hashed. When a window occurs more than once in the
corpus, the first occurrence is kept and the lines of all others are removed. This preserves
isolated duplicate lines, such as headings, while removing duplicate passages of any length.

The global steps shuffle only hashes and positions. First occurrences are found by aggregation, so
a hot key, such as a window present in a third of the corpus, is reduced map-side. The join back to
the windows is salted to handle skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm.tables import unique_column_name
from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import intermediates, materialised

WINDOW_LINES = 3

_WHITESPACE_CHARS = " \t\r\f\v"


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Remove the lines of duplicate windows from ``text``, keeping each first occurrence.

    Lines are split on line feeds and trimmed for comparison. Blank lines are excluded from windows
    and removed only when they fall inside a removed window. Occurrences are ordered by ``doc_id``
    (nulls first), then line number, so duplicates within a document are also removed.

    Returns every row with its other columns, plus ``n_lines``, ``n_removed`` and ``removed`` (the
    removed line ranges, zero-based with exclusive ``end``). Existing columns with these names are
    overwritten. Null text stays null, text shorter than one window is unchanged, and text with all
    lines removed becomes empty. Rows with the same id and text count as one document.
    """
    result_col = unique_column_name(docs, "outcome")
    fields = ("text", "n_lines", "n_removed", "removed")
    return (
        _with_dedup_result(docs, window_lines, result_col)
        .withColumns({name: F.col(result_col)[name] for name in fields})
        .drop(result_col)
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, returning only the input columns.

    Documents left blank by deduplication are dropped. If an ``n_chars`` column exists, it is
    updated for documents that had lines removed.
    """
    result_col = unique_column_name(docs, "outcome")
    text = F.col(result_col).text
    has_removed_lines = F.col(result_col).n_removed > 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(has_removed_lines, length).otherwise(
            F.col("n_chars")
        )
    return (
        _with_dedup_result(docs, window_lines, result_col)
        .filter(~has_removed_lines | text.rlike(r"\S"))
        .withColumns(updates)
        .drop(result_col)
    )


def _with_dedup_result(
    docs: DataFrame, window_lines: int, result_col: str
) -> DataFrame:
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    with intermediates(docs.sparkSession) as keep:
        windows = _hash_line_windows(
            docs.select(doc_key.alias("document"), "text"), window_lines
        )
        removals = keep(_merge_ranges(_find_duplicate_windows(materialised(windows))))

    lines_col = unique_column_name(docs, "lines")
    ranges = F.col(result_col).ranges
    removed = F.coalesce(ranges, F.array())
    result = F.struct(
        F.when(ranges.isNull(), F.col("text"))
        .otherwise(_remove_line_ranges(lines_col, ranges))
        .alias("text"),
        F.when(F.col("text") != "", F.size(lines_col)).otherwise(0).alias("n_lines"),
        F.aggregate(
            removed, F.lit(0), lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        removed.alias("removed"),
    )
    # Use a sort-merge join: removals grow with the corpus, and their compressed size is a poor
    # indicator of whether they are safe to broadcast.
    removals = removals.select(F.struct("*").alias(result_col)).hint("merge")
    return (
        docs.join(removals, doc_key == F.col(result_col).document, "left")
        .withColumn(lines_col, F.split("text", "\n"))
        # Use a generator so the result is evaluated once, however often later filters reference it.
        .withColumn(result_col, F.explode(F.array(result)))
        .drop(lines_col)
    )


def _hash_line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return the 128-bit ``window`` hash and ``place`` for each run of ``size`` non-blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("content"),
        )

    def hash_window(start: Column) -> Column:
        lines = [F.col("lines")[start + offset] for offset in range(size)]
        return F.struct(
            F.unhex(F.md5(F.concat_ws("\n", *[line.content for line in lines]))).alias(
                "window"
            ),
            lines[0].number.alias("start"),
            (lines[-1].number + 1).alias("end"),
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), to_line_struct),
        lambda line: line.content != "",
    )
    window_starts = F.when(
        F.size("lines") >= size, F.sequence(F.lit(0), F.size("lines") - size)
    )
    return (
        docs.select("document", lines.alias("lines"))
        .select("document", F.inline(F.transform(window_starts, hash_window)))
        .select("window", F.struct("document", "start", "end").alias("place"))
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the positions of all windows that duplicate an earlier one.

    Positions are distinct, so even a heavily duplicated row yields at most one per line.
    """
    first_occurrences = (
        windows.groupBy("window")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return (
        join_parent(
            windows,
            materialised(first_occurrences),
            "window",
            row_id="place",
            how="inner",
        )
        .filter(F.col("place") != F.col("first_place"))
        .select("place.*")
        .distinct()
    )


def _merge_ranges(duplicate_windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into ``ranges``, returning one row per document."""
    window_spec = Window.partitionBy("document").orderBy("start")
    starts_new_range = F.coalesce(
        F.col("start") > F.lag("end").over(window_spec), F.lit(True)
    )
    return (
        duplicate_windows.withColumn("opens", starts_new_range)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("document", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    )


def _remove_line_ranges(lines_col: str, ranges: Column) -> Column:
    """Rebuild the text from the lines outside ``ranges``."""

    def slice_retained_lines(index: Column) -> Column:
        start = F.coalesce(F.get(ranges, index - 1).end, F.lit(0))
        end = F.coalesce(F.get(ranges, index).start, F.size(lines_col))
        return F.slice(lines_col, start + 1, end - start)

    return F.array_join(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(ranges)), slice_retained_lines)
        ),
        "\n",
    )
