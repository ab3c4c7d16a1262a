"""Near duplicates: an exact similarity join of documents on their word n-grams.

1. Each text becomes its set of distinct n-grams; equal sets are one class.
2. All n-grams are put in one order, those that many texts have last.  Two sets
   that are similar enough share several of their first n-grams.  Classes that
   share too few of theirs with any other class have no partner and go no
   further; so a passage that many different texts quote brings none together.
3. The rest meet, with their whole sets, in groups named by n-grams that many
   of them share.  A signature tree finds the links within each group.  A group
   of any size is dealt out over sections of bounded size.
4. In groups of several sections, sets outside the largest connected part then
   visit the other sections, where a tree finds their links.
5. Pairs that share first n-grams but no group, and that no chain of links
   connects yet, are compared one by one.

Together these steps lose no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.signature_tree import SignatureTree
from tidemark.llm.staging import read_documents, written
from tidemark.llm.words import mix, shingle_sets, slices

# Groups in which each class is compared with its partners by a signature tree.
HOMES = 5
# Bounds of one section of a group: sets, and elements of all its sets.
SECTION_SETS = 2000
SECTION_ELEMENTS = 2_000_000
# Two partners share at least one of their first elements, and one more for each so many in the smaller set.
ELEMENTS_PER_KEY = 20
# N-grams are counted over stretches of so many, and are frequent if as many sets of a stretch have them.
STRETCH = 4_000_000
FREQUENT = 8
# Size of the table of frequent n-grams, whatever the size of the corpus.
SLOTS = 1 << 22


def _lists(values: list[np.ndarray]) -> pa.Array:
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    flat = np.concatenate(values).view(np.int64) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), flat)


def _class_of(s: np.ndarray) -> int | None:
    """A 64-bit hash of a whole set; None for the empty one."""
    return int((mix(np.add.reduce(mix(s ^ np.uint64(len(s))), keepdims=True)).view(np.int64))[0]) if len(s) else None


def _frequent(words: int):
    """Elements that several sets of one stretch of documents have, and how many sets."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        elements, rows = np.unique(np.concatenate(sets), return_counts=True)
        often = rows >= FREQUENT
        return pa.RecordBatch.from_arrays([pa.array(elements[often].view(np.int64)), pa.array(rows[often])], ["element", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                held += sets
                size += sum(map(len, sets))
                if size >= STRETCH:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return run


def _frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the elements of each slot are: 0 for rare ones, else the length of the highest count in bits.

    An element's slot is given by its last bits.  The table only decides in
    which order elements are looked at, so elements that share a slot or are
    spread too thinly to be counted cost time but no link.
    """
    counts = docs.select("text").mapInArrow(_frequent(words), "element long, rows long").groupBy("element").agg(F.sum("rows").alias("rows"))
    slots = counts.groupBy(F.col("element").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).agg(F.length(F.bin(F.max("rows"))).cast("byte").alias("level")).toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[slots.column("slot").to_numpy()] = slots.column("level").to_numpy()
    return levels


def _first(elements: np.ndarray, k: int, levels: np.ndarray) -> np.ndarray:
    """The first ``k`` elements in the order of all elements: by level, then by hash."""
    level = levels[elements & np.uint64(SLOTS - 1)]
    return (elements[np.argsort(level, kind="stable")] if level.any() else elements)[:k]


def _fingerprints(words: int, percent: int, levels: np.ndarray):
    """Per document: size and class of its set, and the elements that every partner shares some of.

    Of ``n`` elements a partner shares at least ``t = percent * n / 100``.  The
    first ``m`` shared ones then lie among the first ``n - t + m``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                n = np.fromiter(map(len, sets), np.int64, len(sets))
                keep = np.minimum(n, n - (percent * n + 99) // 100 + n // ELEMENTS_PER_KEY + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(n), pa.array(map(_class_of, sets), pa.int64()), _lists([_first(s, k, levels) for s, k in zip(sets, keep)])],
                    ["doc_id", "text_hash", "n", "class", "keys"],
                )

    return run


def _whole_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("class"), _lists(shingle_sets(part.column("text"), words))], ["class", "elements"])

    return run


def _links_in_section(percent: int):
    def run(table: pa.Table) -> pa.Table:
        column = table.column("elements").combine_chunks()
        flat = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        cuts = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))
        ids, visits, part = (table.column(k).to_numpy() for k in ("class", "visits", "part"))
        links = SignatureTree([flat[a:b] for a, b in zip(cuts, cuts[1:])], visits, part).links(percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _must_share(n: Column) -> Column:
    """How many keys two partners share, if the smaller one has ``n`` elements."""
    return F.floor(n / ELEMENTS_PER_KEY) + 1


def _with_partners(keys: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a partner, each with the keys that it shares with another class.

    ``keys``: ``class``, ``n`` and ``key``, possibly repeated.  Result:
    ``class``, ``n`` and ``shared``, an array of (rows with the key, key).
    """
    common = keys.groupBy("key").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), F.count("*").alias("rows"))
    own = keys.join(common.where("lo <> hi").select("key", "rows"), "key")
    smallest_partner = F.ceil(F.col("n") * percent / 100)
    return (
        own.groupBy("class", "n")
        .agg(F.collect_set(F.struct("rows", "key")).alias("shared"))
        .where(F.size("shared") >= _must_share(smallest_partner))
    )


def _links_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each ``group`` of ``members``, which also have ``class``, ``visits`` and ``part``."""
    return members.join(sets, "class").groupBy("group").applyInArrow(_links_in_section(percent), "a long, b long")


def _sections(sets: str, elements: str) -> Column:
    return F.ceil(F.greatest(F.col(sets) / SECTION_SETS, F.col(elements) / SECTION_ELEMENTS))


def _with_homes(classes: DataFrame) -> DataFrame:
    """Add ``homes``, where each class meets others: its most common keys, each with a section of the key's classes."""
    homes = classes.select("class", "n", F.explode(F.slice(F.sort_array("shared", asc=False), 1, HOMES)["key"]).alias("key"))
    sizes = homes.groupBy("key").agg(F.count("*").alias("sets"), F.sum("n").alias("elements")).where("sets > 1")
    sections = _sections("sets", "elements")
    home = F.struct("key", F.pmod(F.xxhash64("class", "key"), sections).alias("section"), sections.alias("sections"))
    homes = homes.join(sizes, "key").groupBy("class").agg(F.collect_list(home).alias("homes"))
    return classes.join(homes, "class", "left")


def _with_top(members: DataFrame) -> DataFrame:
    """Add ``top``, the part that most rows of a ``key`` belong to; keys with a single part drop out."""
    top = (
        members.groupBy("key", "part").agg(F.count("*").alias("rows"))
        .groupBy("key").agg(F.max_by("part", F.struct("rows", "part")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1").drop("parts")
    )
    return members.join(top, "key")


def _visits(classes: DataFrame) -> DataFrame:
    """Members of groups in which the classes outside a key's largest part visit its other sections.

    The visitors of a section are bounded like its own sets: where there are
    more, they come in several batches, each to a copy of the section.
    """
    members = _with_top(
        classes.select("class", "n", "part", F.explode("homes").alias("home")).select("class", "n", "part", "home.*").where("sections > 1")
    )
    visitors = members.where("part <> top")
    batches = visitors.groupBy("key").agg(F.count("*").alias("sets"), F.sum("n").alias("elements")).select("key", _sections("sets", "elements").alias("batches"))
    own = members.join(batches, "key").select("class", "part", "key", "section", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"), F.lit(False).alias("visits"))
    guests = (
        visitors.join(batches, "key")
        .withColumn("batch", F.pmod(F.xxhash64("key", "class"), F.col("batches")))
        .select("class", "part", "key", F.col("section").alias("from"), F.explode(F.sequence(F.lit(0), F.col("sections") - 1)).alias("section"), "batch", F.lit(True).alias("visits"))
        .where("section <> from")
        .drop("from")
    )
    return own.unionByName(guests).select("class", "part", "visits", F.xxhash64("key", "section", "batch").alias("group"))


def _remaining_links(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share keys but no home and are not connected yet.

    Partners share at least ``_must_share`` keys.  The rarest of these is then
    left in both lists without that many less one of their most common keys, so
    passages that very many texts share bring nobody together here.  Of two
    unconnected classes with a common key, one at least lies outside the
    largest connected part of that key's classes; so the largest part never
    meets itself, however many rows it has.
    """
    least = _must_share(F.ceil(F.col("n") * percent / 100))
    rarest = F.slice(F.sort_array("shared"), F.lit(1), (F.greatest(F.size("shared") - least + 1, F.lit(0))).cast("int"))
    parts = _with_top(classes.select("class", "n", F.col("homes.key").alias("homes"), "part", F.explode(rarest["key"]).alias("key")))
    l, r = parts.where("part <> top").alias("l"), parts.alias("r")
    pairs = (
        l.join(r, F.col("l.key") == F.col("r.key"))
        .where("l.part <> r.part and (r.part = r.top or l.class < r.class)")
        .where((F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent) & ~F.coalesce(F.arrays_overlap("l.homes", "r.homes"), F.lit(False)))
        .select(F.least("l.class", "r.class").alias("a"), F.greatest("l.class", "r.class").alias("b"), F.least("l.n", "r.n").alias("n"))
        .distinct()
    )
    keys = classes.select("class", F.col("shared.key").alias("keys"))
    pairs = (
        pairs.join(keys.toDF("a", "x"), "a").join(keys.toDF("b", "y"), "b")
        .where(F.size(F.array_intersect("x", "y")) >= _must_share(F.col("n")))
        .select("a", "b")
    )
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("elements").alias("x")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("elements").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A-Z are
    lower-cased; words are parted by ASCII white space.  A text of fewer words
    has them all as its one shingle.  A text without words (or null) is linked
    with nothing, not even another such text.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash``
    (xxhash64 of the text), ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` that links lead to) and ``kept`` (true for one document of each
    group; rows that repeat both id and text share it).  Rows without an id
    take part and count as the smallest id of their group only if no row has one.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    base = written(
        docs.mapInArrow(_fingerprints(words, percent, _frequency_levels(docs, words)), f"doc_id {id_type}, text_hash long, n long, class long, keys array<long>"),
        "fingerprints",
    )
    keys = base.where("n > 0").select("class", "n", F.explode("keys").alias("key"))
    classes = written(_with_partners(keys, percent), "candidates")
    # Classes that dropped out may have been the only partners of others.
    classes = _with_partners(classes.select("class", "n", F.explode("shared.key").alias("key")), percent)
    classes = written(_with_homes(classes), "candidates")

    rows = base.where("n > 0").groupBy("class", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "rows"))
    firsts = rows.groupBy("class").agg(first.alias("first"))
    wanted = classes.select("class").join(firsts, "class").select("class", "first.doc_id", "first.text_hash", "first.rows").alias("w")
    texts = docs.alias("d").join(wanted, F.expr("d.doc_id <=> w.doc_id and d.text_hash = w.text_hash")).select("class", "text", "rows")
    # Rows that repeat both id and text are one text, read once.
    texts = texts.where("rows = 1").select("class", "text").union(texts.where("rows > 1").groupBy("class").agg(F.first("text").alias("text")))
    sets = written(texts.mapInArrow(_whole_sets(words), "class long, elements array<long>"), "sets")

    def with_part() -> DataFrame:
        linked = components(links).select(F.col("node").alias("class"), F.col("component").alias("part"))
        return classes.join(linked, "class", "left").withColumn("part", F.coalesce("part", "class"))

    home = F.explode("homes").alias("home")
    members = classes.select("class", home).select("class", F.col("class").alias("part"), F.lit(False).alias("visits"), F.xxhash64("home.key", "home.section").alias("group"))
    links = written(_links_in_groups(members, sets, percent), "links")
    links = links.union(written(_links_in_groups(_visits(with_part()), sets, percent), "links"))
    links = links.union(written(_remaining_links(with_part(), sets, percent), "links"))
    linked = components(links)

    of_class = firsts.join(linked.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    of_group = of_class.groupBy("component").agg(F.min("first").alias("first"))
    of_class = of_class.select("class", "component").join(of_group, "component").select("class", "first")
    one = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    return base.join(of_class, "class", "left").select(
        "doc_id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("first").isNull() | one).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the smallest id of its group of near copies: 4-word shingles, similarity 0.85."""
    return near_duplicates(read_documents(spark, tables), words=4, percent=85)
