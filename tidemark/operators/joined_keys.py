"""What a chain of runs does to keys whose joined texts coincide.

A tool that knows rows only by their key values joined without a separator
takes distinct keys such as ``("W1", "23")`` and ``("W12", "3")`` for one.  Each new row
then meets every stored row of its text, and each meeting leaves a stored row,
so rows multiply from run to run.  The copies are equal, so a count for each
distinct stored row stands for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.functions.compare import value_of
from tidemark.functions.digest import joined_text
from tidemark.spec import ChangeSpec


def merged_texts(rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Joined key texts (``text``) that stand for two or more distinct keys among ``rows``."""
    keys = rows.select(joined_text(spec.key_columns).alias("text"), F.struct(*[col(k) for k in spec.key_columns]).alias("key"))
    return keys.groupBy("text").agg(F.min("key").alias("a"), F.max("key").alias("b")).where(~F.col("a").eqNullSafe(F.col("b"))).select("text")


def _total(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda total, e: total + e["copies"])


def _combined(entries: Column) -> Column:
    """Equal stored rows as one entry with the sum of their copies."""
    distinct = F.array_distinct(F.transform(entries, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))))
    copies = lambda d: _total(F.filter(entries, lambda e: e["key"].eqNullSafe(d["key"]) & e["value"].eqNullSafe(d["value"])))
    return F.transform(distinct, lambda d: F.struct(d["key"].alias("key"), d["value"].alias("value"), copies(d).alias("copies")))


def _run(before: Column, seq: Column) -> Column:
    """The state and counts of one text after run ``seq``, from those before it; ``rows`` are all its rows of all runs."""
    stored = before["stored"]
    new = F.transform(
        F.filter("rows", lambda r: r["seq"] == seq),
        lambda r: F.struct(r["key"].alias("key"), r["value"].alias("value"), F.lit(1).cast("long").alias("copies")),
    )

    def meeting(n: Column, s: Column) -> Column:
        same = n["value"].eqNullSafe(s["value"])
        return F.struct(F.when(same, s["key"]).otherwise(n["key"]).alias("key"), n["value"].alias("value"), s["copies"].alias("copies"), same.alias("same"))

    met = F.flatten(F.transform(new, lambda n: F.transform(stored, lambda s: meeting(n, s))))
    after = F.when(F.size(stored) == 0, new).otherwise(_combined(met))
    keys = F.array_distinct(F.transform(F.concat(new, stored), lambda e: e["key"]))
    counts = F.struct(
        seq.alias("seq"),
        (F.size(keys) > 1).cast("long").alias("merged"),
        F.when(F.size(stored) == 0, F.size(new)).otherwise(0).cast("long").alias("inserted"),
        _total(F.filter(met, lambda m: ~m["same"])).alias("updated"),
        F.when(F.size(new) == 0, _total(stored)).otherwise(F.lit(0)).cast("long").alias("deleted"),
        _total(after).alias("state_rows"),
    )
    return F.struct(after.alias("stored"), F.concat(before["runs"], F.array(counts)).alias("runs"))


def joined_key_runs(rows: DataFrame, spec: ChangeSpec, runs: int) -> DataFrame:
    """Per text and run: whether it merges keys, and the rows inserted, updated, deleted and stored afterwards.

    ``rows``: distinct rows with ``seq``, their run from 1 to ``runs``, and ``text``, their joined
    key.  A text holds few keys, one for each way to cut it into columns, so all its rows fit in one array.
    """
    one = F.struct("seq", F.struct(*[col(k) for k in spec.key_columns]).alias("key"), value_of(rows, spec.compared_columns).alias("value"))
    texts = rows.select("text", one.alias("row")).groupBy("text").agg(F.collect_set("row").alias("rows"))
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema["rows"].dataType.elementType.fields}
    counts = "array<struct<seq:int,merged:bigint,inserted:bigint,updated:bigint,deleted:bigint,state_rows:bigint>>"
    start = F.struct(
        F.array().cast(f"array<struct<key:{kinds['key']},value:{kinds['value']},copies:bigint>>").alias("stored"), F.array().cast(counts).alias("runs")
    )
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(runs)), start, _run, lambda end: end["runs"])
    return texts.select("text", F.inline(folded))
