"""The prefix tree of a set of conversations: which openings they share, how often, and what sharing them saves.

Conversations with the same turns are first collapsed into one weighted sequence with the list of conversations that
end there. Only one conversation of each sequence goes on, so a dialogue that was copied a million times costs as much
as one that occurs once. Sequences that go on in no other one are the leaves, found by an anti-join against all proper
prefixes. The weighted prefixes of the sequences are then aggregated into nodes.

A prefix is known by its depth and 128 bits over its turns. They come from a running sum of one hash per turn and
position, so a single window gives the keys of all prefixes, and text is read once and never shuffled.

Defined results for odd input: a null role or text counts as empty; a null turn number comes first; turns of one
conversation that share a number are put in an order that depends on their content alone, and exact copies of a turn count
as further turns; conversations without turns (see `members`) end at the root; an empty table gives no node. Columns other
than `conv_id`, `turn`, `role` and `text` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
KEY = ("depth", "k1", "k2")
#: Conversation ids that differ only in so many low bits share a piece of an end list, which bounds its length.
PIECE_BITS = 12

NODE_COLUMNS = (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
)


def _halves(h: Column) -> list[Column]:
    """A 64-bit hash as two numbers whose sums cannot overflow."""
    return [F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF))]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the key of the prefix that ends there, that of the prefix before it
    (`p1`, `p2`) and the words of the turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    seen = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = seen.withColumn("depth", F.row_number().over(order).cast("bigint"))
    parts = [*_halves(F.xxhash64("depth", "a", "b")), *_halves(F.xxhash64("b", "depth", "a"))]
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.sum(p).over(so_far).alias(f"s{i}") for i, p in enumerate(parts)])
    keyed = summed.select(
        "*", F.xxhash64("depth", "s0", "s1", "s2", "s3").alias("k1"), F.xxhash64("s3", "s2", "s1", "s0", "depth").alias("k2")
    )
    before = [F.lag(k, 1, 0).over(order).alias(p) for k, p in (("k1", "p1"), ("k2", "p2"))]
    return keyed.select("conv_id", *KEY, *before, "words")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from the pieces of its end list, which arrive in order; a piece is held at a time."""
    now, digest, n, first = None, None, 0, None

    def row() -> pa.RecordBatch:
        values = [[v] for v in (*now, n, first, digest.hexdigest())]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=[*KEY, "n", "conv_id", "ends_sha256"])

    done: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [batch.column(c) for c in (*KEY, "n", "first", "ids")]
        for i in range(batch.num_rows):
            depth, k1, k2, count, smallest, ids = (c[i].as_py() for c in columns)
            if (depth, k1, k2) != now:
                if now is not None:
                    done.append(row())
                now, digest, n, first = (depth, k1, k2), hashlib.sha256(), 0, smallest
            else:
                digest.update(b",")
            digest.update(ids.encode())
            n += count
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if now is not None:
        yield row()


def sequences(steps: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Identical conversations as one row: key of the whole sequence, number of conversations `n`, the smallest of them
    and the SHA-256 of their ids, ascending and joined by commas."""
    whole = steps.select("conv_id", F.struct(*KEY).alias("end"))
    if members is not None:
        root = F.struct(*[F.lit(0).cast("bigint").alias(k) for k in KEY])
        whole = whole.unionByName(members.select(F.col("conv_id").cast("bigint").alias("conv_id"), root.alias("end")))
    whole = whole.groupBy("conv_id").agg(F.max("end").alias("end")).select("conv_id", "end.*")
    pieces = whole.groupBy(*KEY, F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").select(*KEY, "n", "first", "ids")
    schema = "depth bigint, k1 bigint, k2 bigint, n bigint, conv_id bigint, ends_sha256 string"
    return ordered.mapInArrow(_digests, schema)


def _parents(nodes: DataFrame) -> DataFrame:
    """`conv_id` of the parent of each node whose parent has another smallest member.

    Children of one parent are joined in groups of neighbouring ids, so a turn that very many others follow does not fill
    one task.
    """
    tops = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "p1", "p2")).alias("top")).select("conv_id", "top.*").where("depth > 0")
    groups = tops.groupBy(F.col("depth") - 1, "p1", "p2", F.shiftright("conv_id", PIECE_BITS)).agg(F.collect_list("conv_id").alias("ids"))
    groups = groups.toDF(*KEY, "piece", "ids").drop("piece")
    found = groups.join(nodes.select(*KEY, F.col("conv_id").alias("parent_conv_id")), list(KEY))
    return found.select(F.explode("ids").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent_conv_id")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    `members` (`conv_id`) names all conversations, so that those without a turn count too. A node is told by its depth and
    its smallest member `conv_id`. `n_convs` counts the conversations that start with the prefix, `n_children` its distinct
    continuations and `n_leaves` the sequences below it that nothing continues. `saved_tokens` is the number of words below
    and in the node that need not be processed again when each shared turn is processed once. `ends_sha256` is over the
    conversations that end there.
    """
    steps = staged(prefixes(turns), "prefixes")
    whole = staged(sequences(steps, members), "sequences")

    weights = whole.select("conv_id", "n", F.col("depth").alias("length"))
    own = steps.join(weights, "conv_id")
    root = [F.lit(0).cast("bigint").alias(c) for c in (*KEY, "p1", "p2", "words")]
    paths = own.unionByName(weights.select("conv_id", *root, "n", "length"))
    continued = paths.where("depth < length").select(*KEY).distinct()
    leaves = whole.join(continued, list(KEY), "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = paths.join(leaves, "conv_id", "left")

    nodes = paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.min("p1").alias("p1"),
        F.min("p2").alias("p2"),
        F.min("words").alias("words"),
    )
    nodes = staged(nodes, "nodes")

    # Every node belongs to the sequence of its smallest member, whose nodes are the deepest ones of its path. A subtree
    # is then the rest of its own sequence and all that belongs to the other sequences that pass through it.
    saving = (F.col("n_convs") - 1) * F.col("words")
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    all_of = Window.partitionBy("conv_id")
    owned = nodes.select("*", F.sum(saving).over(below).alias("rest"), F.sum(saving).over(all_of).alias("all"))
    totals = nodes.groupBy("conv_id").agg(F.sum(saving).alias("total"))
    through = paths.join(totals, "conv_id", "left").groupBy(*KEY).agg(F.sum("total").alias("through"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"))

    full = (
        owned.join(through, list(KEY))
        .join(children.agg(F.count("*").alias("n_children")), list(KEY), "left")
        .join(whole.select(*KEY, "ends_sha256"), list(KEY), "left")
        .join(_parents(nodes), ["conv_id", "depth"], "left")
    )
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return full.select(
        "conv_id",
        "depth",
        parent.alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves",
        (F.col("through") - F.col("all") + F.col("rest")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
