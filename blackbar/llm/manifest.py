"""A Merkle manifest of a dataset: one hash for all documents, and a short proof for each.

The documents of each group (such as a language) are the leaves of a tree in the order of
their ids. A document's place is a rank query on bitmaps of the ids: how many ids the words
of 64 bits before its own hold, which a directory of their bit counts says, and how many bits its
own word has before it. So nothing is sorted. The places give each leaf a slot in an array of
BLOCK leaves, and each array is reduced on its own; the results fill the arrays of the next
height, up to the root of the group, and the roots of the groups form one more tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blackbar.session import stored

RUN = 8  # nodes that are hashed together
HEIGHTS = 3  # levels of the tree within one array
BLOCK = RUN**HEIGHTS
WORD_BITS, DIRECTORY_BITS = 6, 12  # of the ids: those within a bitmap word, and within an entry of the level above


def digest(*fields: Column) -> Column:
    """SHA-256 in hex of fields written as byte length, colon and value, or `-` where null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined_digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _others(nodes: Column, place: Column, first: Column, last: Column) -> Column:
    """The nodes of a run before and after one of them; all places count from 0."""
    left = F.array_join(F.slice(nodes, first + 1, place - first), "")
    return F.struct(left.alias("left"), F.array_join(F.slice(nodes, place + 2, last - place), "").alias("right"))


def _shifted(bits: int) -> Column:
    """`bits` shifted left by the place of doc_id in its bitmap word."""
    return F.call_function("shiftleft", F.lit(bits).cast("long"), F.col("doc_id").bitwiseAND(2**WORD_BITS - 1).cast("int"))


def id_ranks(ids: DataFrame) -> DataFrame:
    """For each bitmap word of the distinct (group, doc_id): its `bits`, how many ids of the group come
    before it, and how many the group has (`n`).

    Each level of the directory adds up the bit counts of up to 4096 entries of the level below, and
    counts restart there, so that no task has to go through all words of a group.
    """
    words = ids.groupBy("group", F.shiftright("doc_id", WORD_BITS).alias("key")).agg(F.bit_or(_shifted(1)).alias("bits"))
    words = stored(words.withColumn("n", F.bit_count("bits").cast("long")))
    ends = words.agg(F.min("key"), F.max("key")).first()
    low, high = ends[0] or 0, ends[1] or 0
    levels = [words]
    while low >> DIRECTORY_BITS != high >> DIRECTORY_BITS:
        low, high = low >> DIRECTORY_BITS, high >> DIRECTORY_BITS
        levels.append(levels[-1].groupBy("group", F.shiftright("key", DIRECTORY_BITS).alias("key")).agg(F.sum("n").alias("n")))
        if (low, high) == (-1, 0):  # ids below and above zero never meet by shifting
            break
    above = None
    for level in reversed(levels):
        siblings = Window.partitionBy("group", "parent") if above else Window.partitionBy("group")
        before = F.coalesce(F.sum("n").over(siblings.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        level = level.withColumn("parent", F.shiftright("key", DIRECTORY_BITS))
        if above is None:
            level = level.withColumns({"before": before, "total": F.sum("n").over(siblings)})
        else:
            level = level.withColumn("before", before).join(above, ["group", "parent"])
            level = level.withColumn("before", F.col("before") + F.col("before parent"))
        above = level.select("group", F.col("key").alias("parent"), F.col("before").alias("before parent"), "total")
    return level.select("group", F.col("key").alias("word"), "bits", "before", F.col("total").alias("n"))


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """Arrays of nodes with the levels above them, from the leaves up to one array per group.

    `nodes` has group, position, node, n (nodes of the group at this height) and members.
    """
    tables, largest = [], nodes.agg(F.max("n")).first()[0] or 1
    while True:
        entry = F.struct("position", "node", "members")
        block = F.floor(F.col("position") / BLOCK).alias("block")
        table = nodes.groupBy("group", "n", block).agg(F.sort_array(F.collect_list(entry)).alias("nodes"))
        table = table.withColumn("level0", F.col("nodes.node"))
        for height in range(HEIGHTS):
            level = F.col(f"level{height}")
            runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int")), lambda i: _joined_digest(F.slice(F.col(f"level{height}"), i * RUN + 1, RUN)))
            table = table.withColumn(f"level{height + 1}", F.when(F.col("n") > RUN**height, runs).otherwise(level))
        tables.append(stored(table.withColumn("top", F.col(f"level{HEIGHTS}")[0]).drop(f"level{HEIGHTS}")))
        if largest <= BLOCK:
            return tables
        largest = -(-largest // BLOCK)
        no_members = F.lit(None).cast(nodes.schema["members"].dataType)
        nodes = tables[-1].select("group", F.col("block").alias("position"), F.col("top").alias("node"), F.ceil(F.col("n") / BLOCK).alias("n"), no_members.alias("members"))


def _with_paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's group, members and path: the nodes beside it at each level up to the root.

    `above` has the path of each group's root as group, block (0), path, subroot and root.
    """

    def step(height: int, place: Column) -> Column:
        at = F.floor(place / RUN**height).cast("int")
        first = at - at % RUN
        return F.when(F.col("n") > RUN**height, _others(F.col(f"level{height}"), at, first, first + RUN - 1))

    def child(place: Column) -> Column:
        steps = F.filter(F.array(*[step(h, place) for h in range(HEIGHTS)]), lambda s: s.isNotNull())
        node = F.get("nodes", place)
        return F.struct(node["position"].alias("block"), node["members"].alias("members"), F.concat(steps, "path").alias("path"))

    for table in reversed(tables):
        places = F.sequence(F.lit(0), F.size("nodes") - 1)
        found = table.join(above, ["group", "block"]).select("group", "subroot", "root", F.explode(F.transform(places, child)).alias("leaf"))
        above = found.select("group", "subroot", "root", "leaf.block", "leaf.path", "leaf.members")
        if table is not tables[0]:
            above = above.drop("members")
    return above


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Where each document stands in the manifest, and whether a copy of it is the original.

    Takes `group`, `doc_id` (long), `leaf` (the original's hash) and `claimed` (that of the copy), and
    returns these with

    * `subroot`, `root`: the hashes of all documents of the group, and of all groups
    * `proof_sha256`: of the nodes beside the document's path to the root
    * `folded_root`: what the copy's hash and these nodes lead to
    * `verified`: whether this is the root

    In each tree every RUN consecutive nodes become the hash of their hex digests, until one is
    left. Groups stand in byte order, null first. Repeated rows are one leaf and all get its results.
    Different documents with one id in one group form a run of their own below that id's leaf. A row
    without doc_id has no place: it gets its own hash, nulls, and is not verified.
    """
    # a null group sorts first and can be joined
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("group"), "doc_id", "leaf", "claimed")
    distinct = named.where("doc_id is not null").groupBy("group", "doc_id", "leaf", "claimed").agg(F.count("*").alias("copies"))
    members = F.sort_array(F.collect_list(F.struct("leaf", "doc_id", "claimed", "copies"))).alias("members")
    ids = stored(distinct.groupBy("group", "doc_id").agg(members))
    versions = F.array_distinct("members.leaf")
    smaller = F.bitwise_not(_shifted(-1))
    nodes = (
        ids.withColumn("word", F.shiftright("doc_id", WORD_BITS))
        .join(id_ranks(ids.select("group", "doc_id")), ["group", "word"])
        .select(
            "group",
            (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))).alias("position"),
            F.when(F.size(versions) == 1, versions[0]).otherwise(_joined_digest(versions)).alias("node"),
            "n",
            "members",
        )
    )
    trees = _blocks(nodes)
    groups = trees[-1].select("group", F.col("top").alias("node"))  # one row per group
    order = Window.orderBy("group")
    top = groups.select(
        F.lit("").alias("group"),
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        "node",
        F.count("*").over(Window.partitionBy()).alias("n"),
        F.struct(F.col("group"), F.col("node").alias("subroot")).alias("members"),
    )
    upper = _blocks(top)
    no_path = F.array().cast("array<struct<left: string, right: string>>").alias("path")
    root = upper[-1].select("group", "block", no_path, F.lit("").alias("subroot"), F.col("top").alias("root"))
    roots = _with_paths(upper, root).select("members.group", F.lit(0).cast("long").alias("block"), "path", "members.subroot", "root")
    found = _with_paths(trees, stored(roots)).select("*", F.array_distinct("members.leaf").alias("versions"), F.explode("members").alias("member"))
    place = F.array_position("versions", F.col("member.leaf")).cast("int") - 1
    own = F.when(F.size("versions") > 1, F.array(_others(F.col("versions"), place, F.lit(0), F.size("versions") - 1))).otherwise(no_path)
    found = found.select("group", "subroot", "root", "member.*", F.concat(own, "path").alias("path"))
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("claimed"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    group = F.when(F.col("group") != "", F.substring("group", 2, 2**31 - 1)).alias("group")
    results = found.select(
        group, "doc_id", "leaf", "claimed", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"), "copies"
    )
    results = results.withColumn("verified", F.col("folded_root") == F.col("root"))
    results = results.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies")
    nowhere = leaves.where("doc_id is null").select("group", "doc_id", "leaf", "claimed", F.lit(False).alias("verified"))
    return results.unionByName(nowhere, allowMissingColumns=True)
