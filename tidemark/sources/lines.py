"""CSV records from a table of physical lines.

Raw files often arrive as text, one row per physical line with its file name
and line number.  A record is one line unless a quoted field holds a line
break: a line starts a new record exactly when the line before it does not end
inside a quoted field.  Whether it does can depend on how that line was entered
itself, so both cases are followed.  Record numbers are running sums, computed
in two levels (blocks of lines, then block totals) so that a large file is
never one task.

Dialect: comma separated; a double-quoted field may hold commas, line breaks
and doubled quotes (standing for one quote).  A quote opens a field only at its
start; elsewhere in an unquoted field it is an ordinary character.  A byte-order mark at the start of
the file and one carriage return at the end of each line are removed.
Unquoted values keep their white space.  An empty field, quoted or not, is
NULL.  The first record of a file is its header.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.columns import col, internal
from tidemark.spec import ChangeSpec

# Lines per block of the two-level record numbering; no task holds more than one block of a file.
DEFAULT_BLOCK = 1 << 16

# One field per match after a comma is put in front of the record: a quoted
# field (inner quotes doubled) or everything up to the next comma.  Possessive
# quantifiers keep long quoted fields from recursing in the regex engine.
QUOTED = '(?:[^"]++|"")*+"[^,]*+'  # from after the opening quote
FIELD_PATTERN = f',("{QUOTED}|[^,]*+)'
# Lines that end outside quotes, by whether they begin outside or inside a quoted field.
_FIELD = f'(?:"{QUOTED}|(?!")[^,]*+)'
CLOSED_FROM_OUTSIDE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
CLOSED_FROM_INSIDE = rf"\A{QUOTED}(?:,{_FIELD})*+\z"
BYTE_ORDER_MARK = "\ufeff"


def clean_line(line_no: Column, text: Column) -> Column:
    """Drop a byte-order mark on the first line and one carriage return at the end."""
    no_bom = F.when(line_no == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    return F.regexp_replace(no_bom, r"\r\z", "")


def split_fields(record: Column) -> Column:
    """Fields of one CSV record as ``array<string>``, unquoted, empty fields NULL."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(t: Column) -> Column:
        quoted = t.rlike(f'\\A"{QUOTED}\\z')
        inner = F.regexp_replace(F.regexp_extract(t, '\\A"((?:[^"]++|"")*+)"', 1), '""', '"')
        # What follows the closing quote belongs to the field as it is.
        after = F.regexp_extract(t, '\\A"(?:[^"]++|"")*+"([^,]*+)\\z', 1)
        return F.when((t == "") | (t == '""'), F.lit(None)).when(t.startswith('"') & quoted, F.concat(inner, after)).otherwise(t)

    return F.transform(tokens, unquote)


def _entered(d: DataFrame, window: WindowSpec, outside: str, inside: str, begin: Sequence[int]) -> tuple[DataFrame, list[Column]]:
    """For each state in ``begin``, the state in which each row is entered (0 outside quotes, 1 inside).

    ``outside`` and ``inside`` name the state after the row if it is entered in
    that state.  A row either sets one state whatever came before, keeps the
    state or swaps it; so the state is that of the last setting row, swapped
    once for every swapping row since.
    """
    swaps, fixed = internal("swaps"), internal("fixed")
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    swap = (F.col(outside) > F.col(inside)).cast("int")
    d = d.withColumn(swaps, F.sum(swap).over(upto))
    d = d.withColumn(fixed, F.when(F.col(outside) == F.col(inside), (F.col(outside) + F.col(swaps)) % 2))
    last = F.last(fixed, ignorenulls=True).over(earlier)
    return d, [(F.coalesce(last, F.lit(b)) + F.col(swaps) - swap) % 2 for b in begin]


def _record_numbers(d: DataFrame, file_col: str, text: str, block_size: int) -> DataFrame:
    """Add ``record``, the number of the CSV record each physical line belongs to, from 1 per file, and ``header``.

    Lines are cut into blocks of ``block_size`` line numbers.  Within a block,
    windows follow both states in which the block may be entered.  The block
    totals (one row per block) then give each block its real entering state and
    the records started before it, in a second, small window.  The lines of the
    file's first record travel the same way.
    """
    names = ("blk", "eo", "ei", "bo", "bi", "co", "ci", "swaps", "fixed", "bf", "bb", "to", "ti", "no", "ni", "state", "carry", "fo", "fi")
    blk, eo, ei, bo, bi, co, ci, swaps, fixed, bf, bb, to, ti, no, ni, state, carry, fo, fi = map(internal, names)
    d = d.withColumns(
        {
            blk: F.floor(F.col("line_no") / F.lit(block_size)),
            eo: (~F.col(text).rlike(CLOSED_FROM_OUTSIDE)).cast("int"),
            ei: (~F.col(text).rlike(CLOSED_FROM_INSIDE)).cast("int"),
        }
    )
    in_block = Window.partitionBy(col(file_col), F.col(blk)).orderBy("line_no")
    d, (from_outside, from_inside) = _entered(d, in_block, eo, ei, (0, 1))
    d = d.withColumns({bo: from_outside, bi: from_inside})
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({co: F.sum(1 - F.col(bo)).over(upto), ci: F.sum(1 - F.col(bi)).over(upto)})

    one = F.struct("line_no", F.col(text).alias("t"))
    lines_of = lambda own: F.transform(F.array_sort(F.collect_list(F.when(own, one))), lambda p: p["t"])
    left = lambda entered: F.max_by(F.when(F.col(entered) == 0, F.col(eo)).otherwise(F.col(ei)), "line_no")
    blocks = d.groupBy(col(file_col).alias(bf), F.col(blk).alias(bb)).agg(
        left(bo).alias(to), left(bi).alias(ti), F.max(co).alias(no), F.max(ci).alias(ni),
        # The record that a block begins with, if the block may hold the file's first one.
        lines_of(F.col(co) == 1).alias(fo), lines_of(F.col(ci) == 0).alias(fi),
    )
    by_file = Window.partitionBy(bf).orderBy(bb)
    blocks, (entered,) = _entered(blocks, by_file, to, ti, (0,))
    blocks = blocks.withColumn(state, entered)
    started = F.sum(F.when(F.col(state) == 0, F.col(no)).otherwise(F.col(ni)))
    blocks = blocks.withColumn(carry, F.coalesce(started.over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    first = F.when((F.col(state) == 0) & (F.col(carry) == 0), F.col(fo)).when((F.col(state) == 1) & (F.col(carry) == 1), F.col(fi))
    first = F.array_join(F.flatten(F.collect_list(first).over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))), "\n")
    blocks = blocks.withColumn("header", F.transform(split_fields(first), lambda name: F.coalesce(name, F.lit(""))))

    joined = d.drop(swaps, fixed).join(blocks, (col(file_col) == F.col(bf)) & (F.col(blk) == F.col(bb)))
    record = F.col(carry) + F.when(F.col(state) == 0, F.col(co)).otherwise(F.col(ci))
    return joined.withColumn("record", record).drop(*map(internal, names))


def csv_records(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
    carry: Sequence[str] = ("extract_id",),
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Assemble lines into records.

    Output: ``file_col``, the ``carry`` columns, ``line_no`` (the record's first
    physical line), ``record`` (1 for the header), ``raw`` (the record's text,
    lines joined by a line break), ``header`` (the names in the file's first
    record, empty ones as empty text) and ``fields``.
    """
    text = internal("text")
    d = lines.select(
        col(file_col).alias(file_col),
        *[col(c) for c in carry],
        col(line_no_col).alias("line_no"),
        clean_line(col(line_no_col), col(text_col)).alias(text),
    )
    d = _record_numbers(d, file_col, text, block_size)
    grouped = d.groupBy(col(file_col), *[col(c) for c in carry], F.col("record")).agg(
        F.min("line_no").alias("line_no"),
        F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.col(text).alias("t")))).alias(internal("parts")),
        F.first("header").alias("header"),
    )
    raw = F.array_join(F.transform(F.col(internal("parts")), lambda p: p["t"]), "\n")
    return grouped.select(
        col(file_col), *[col(c) for c in carry], "line_no", "record", raw.alias("raw"), "header"
    ).withColumn("fields", split_fields(F.col("raw")))


def with_header(records: DataFrame) -> DataFrame:
    """The data records: all but the first of each file, whose names they carry as ``header``."""
    return records.where(F.col("record") > 1)


def field_map(header: Column, fields: Column) -> Column:
    """Header name to value, over the positions both have; a repeated name keeps its first position."""
    n = F.least(F.size(header), F.size(fields))
    pairs = F.arrays_zip(F.slice(header, 1, n).alias("name"), F.slice(fields, 1, n).alias("value"))
    first = F.filter(pairs, lambda p, i: F.array_position(header, p["name"]) == i + 1)
    return F.map_from_entries(first)


def well_formed(records: DataFrame) -> DataFrame:
    """Records whose field count equals their header's."""
    return records.where(F.size("fields") == F.size("header"))


def malformed(records: DataFrame) -> DataFrame:
    """Records whose field count differs from their header's, with the reason."""
    reason = F.when(F.size("fields") < F.size("header"), F.lit("too_few_fields")).otherwise(F.lit("too_many_fields"))
    return records.where(F.size("fields") != F.size("header")).withColumn("reason", reason)


def conform_records(records: DataFrame, spec: ChangeSpec, only_well_formed: bool = True, refuse_incomplete: bool = False) -> DataFrame:
    """Declared columns taken by header name from records (well-formed ones by default).

    Files whose header lacks a declared column are left out whole, or fail the
    evaluation with ``refuse_incomplete``; undeclared columns are dropped;
    reordered columns land under their own names.
    """
    declared = F.array(*[F.lit(c) for c in spec.columns])
    complete = reduce(and_, [F.array_contains("header", c) for c in spec.columns])
    if refuse_incomplete:
        lacking = F.array_join(F.array_except(declared, F.col("header")), ", ")
        complete = F.when(complete, True).otherwise(F.raise_error(F.concat(F.lit("a file header lacks declared columns: "), lacking)).cast("boolean"))
    kept = well_formed(records) if only_well_formed else records
    keep = [c for c in records.columns if c not in ("record", "raw", "fields", "header")]
    # The field at the name's first position in the header; NULL if the record ends before it.
    values = [F.get("fields", (F.array_position("header", c) - 1).cast("int")).alias(c) for c in spec.columns]
    return kept.where(complete).select(*[col(c) for c in keep], *values)
