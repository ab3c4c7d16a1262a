"""Even shards that keep copies together, by balanced label propagation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import read_documents, written

ROWS_PER_BLOCK = 10_000
# Steps in a row without fewer rows that want to move, after which the rest are dealt out anew.
PATIENCE = 2


def numbered(df: DataFrame, key: Column, name: str, blocks: int, together: str = "place") -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps; ``place`` must be unique.

    Rows that are equal in ``together`` follow each other.

    The rows of a key are dealt out over ``blocks``, which are counted first, so
    that no task needs all rows of a key.
    """
    df = df.select("*", key.alias("_key"), F.pmod(F.xxhash64(together), F.lit(blocks)).alias("_block"))
    counts = df.groupBy("_key", "_block").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_key").orderBy("_block")) - F.col("_rows")
    within = F.row_number().over(Window.partitionBy("_key", "_block").orderBy(together, "place")) - 1
    return (
        df.withColumn("_within", within)
        .join(counts.select("_key", "_block", before.alias("_before")), ["_key", "_block"])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_key", "_block", "_rows", "_before", "_within")
    )


def _units(rows: DataFrame, capacity: float) -> DataFrame:
    """Add ``unit``: rows to be kept together, null for a row without links.

    A group of more than half a shard is split evenly into units of that size at most.
    """
    groups = rows.groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    part = F.pmod(F.xxhash64("place", F.lit("part")), F.ceil(F.col("members") * 2 / F.lit(capacity)))
    return rows.join(groups, "link", "left").select(
        "place", F.when(F.col("members").isNotNull(), F.xxhash64("link", part)).alias("unit")
    )


def _wishes(united: DataFrame, step: int) -> DataFrame:
    """Add ``target``, the shard with most rows of the unit, and ``settled``, whether all of them are there."""
    votes = united.groupBy("unit", "shard").agg(F.count("*").alias("votes"))
    # Equal votes are settled anew in each step: the shard wanted before may have had no room.
    drawn = F.xxhash64("unit", "shard", F.lit(step))
    targets = votes.groupBy("unit").agg(F.max_by("shard", F.struct("votes", drawn)).alias("target"), (F.count("*") == 1).alias("settled"))
    return united.join(targets, "unit")


def _swaps(wishes: DataFrame, loose: DataFrame, used: list[int], free: list[int], step: int, blocks: int) -> DataFrame:
    """Exchange rows that want to move for rows of the shard they want: ``mover``, ``giver``, ``origin``, ``target``.

    Rows without links are given first, in the order of their ``turn``.  The
    wishes beyond them are met among each other: half of these rows go, the others are given.
    """
    movers = numbered(wishes.where("target <> shard"), F.col("target"), "turn", blocks)
    of_target = lambda counts: F.lit(counts).cast("array<long>")[F.col("target")]
    mover = [F.col("place").alias("mover"), F.col("shard").alias("origin"), "target"]
    by_turn = movers.where(F.col("turn") < of_target(free)).select(*mover, (F.col("turn") + of_target(used)).alias("turn"))
    first = by_turn.join(loose.select(F.col("place").alias("giver"), F.col("shard").alias("target"), "turn"), ["target", "turn"])
    others = movers.where(F.col("turn") >= of_target(free)).drop("turn")
    goes = F.pmod(F.xxhash64("place", F.lit(step)), F.lit(2)) == 0
    givers = numbered(others.where(~goes), F.col("shard"), "turn", blocks).select(F.col("place").alias("giver"), F.col("shard").alias("target"), "turn")
    second = numbered(others.where(goes), F.col("target"), "turn", blocks).select(*mover, "turn").join(givers, ["target", "turn"])
    columns = ["mover", "giver", "origin", "target"]
    return first.select(columns).unionByName(second.select(columns))


def _moved(rows: DataFrame, swaps: DataFrame) -> DataFrame:
    """``rows`` with the ``shard`` that they have after ``swaps``."""
    one = lambda place, to: F.struct(F.col(place).alias("place"), F.col(to).alias("to"))
    moves = swaps.select(F.inline(F.array(one("mover", "target"), one("giver", "origin"))))
    return rows.join(moves, "place", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to")


def _dealt_anew(apart: DataFrame, blocks: int) -> DataFrame:
    """The places of these rows in their shards, given to the same rows unit by unit.

    So a unit is divided only where the places of one shard end.
    """
    one = F.lit(0)
    places = numbered(apart.select("place", "shard"), one, "n", blocks, together="shard").select("n", "shard")
    return numbered(apart.select("place", "unit"), one, "n", blocks, together="unit").join(places, "n").select("place", "shard")


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Deal ``rows`` out over ``shards``, equal values of ``link`` together where they fit.

    Returns all columns of ``rows`` plus ``shard`` and ``slot`` (from 0 without
    gaps in each shard).  The numbers of rows of two shards differ by one at
    most.  Rows start evenly spread; step by step they then move to where most
    of their group is, each in exchange for another row.  A step reads only groups that are still apart
    and the rows given for them; groups that no exchange brings together are dealt out anew among their places.  Rows whose ``link`` is null form one group.  A column of ``rows`` named ``shard`` or
    ``slot`` is replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = written(rows.select(F.monotonically_increasing_id().alias("place"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")), "rows")
    total = rows.count()
    blocks = total // ROWS_PER_BLOCK + 1
    link = F.col("row")["link"]
    units = _units(rows.select("place", F.coalesce(F.xxhash64(link), F.lit(0)).alias("link")), max(total / shards, 2))
    dealt = written(numbered(units, F.lit(0), "shard", blocks).withColumn("shard", F.pmod("shard", F.lit(shards)).cast("int")), "dealt")

    loose = written(numbered(dealt.where("unit is null").select("place", "shard"), F.col("shard"), "turn", blocks), "loose")
    free, used = [0] * shards, [0] * shards
    for r in loose.groupBy("shard").count().collect():
        free[r["shard"]] = r["count"]
    united, settled, given = dealt.where("unit is not null"), [], []
    least, idle, step = total + 1, 0, 0
    while True:
        wishes = written(_wishes(united, step), "wishes")
        wanted = {r["target"]: r["count"] for r in wishes.where("target <> shard").groupBy("target").count().collect()}
        idle = 0 if sum(wanted.values()) < least else idle + 1
        least = min(least, sum(wanted.values()))
        settled.append(wishes.where("settled").select("place", "shard"))
        if not wanted or idle == PATIENCE:
            settled.append(_dealt_anew(wishes.where("not settled"), blocks))
            break
        swaps = written(_swaps(wishes, loose, used, free, step, blocks), "swaps")
        given.append(swaps)
        united = _moved(wishes.where("not settled").select("place", "unit", "shard"), swaps)
        for shard, count in wanted.items():
            taken = min(count, free[shard])
            used[shard], free[shard] = used[shard] + taken, free[shard] - taken
        step += 1
    placed = loose.select("place", "shard")
    if given:
        # A row without links is given once at most.
        placed = _moved(placed, reduce(DataFrame.unionByName, given).join(placed.select(F.col("place").alias("giver")), "giver", "left_semi").withColumn("mover", F.lit(None).cast("long")))
    placed = reduce(DataFrame.unionByName, settled, placed)
    return rows.join(numbered(placed, F.col("shard"), "slot", blocks), "place").select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of equal numbers of rows, copies of a text together where they fit."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("link")
    )
    return balanced_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
