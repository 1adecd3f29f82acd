"""Which openings conversations share, and what storing each only once would save.

The nodes of the trie are the distinct sequences of first turns. A node is named after the smallest
conversation that starts with it. Figures over whole subtrees come from an Euler tour:

1. Each node has an arc that enters it and one that leaves it. Below a node, children follow one
   another by the number of their conversation. So the tour runs down each conversation's own nodes
   without a break, and only their first nodes need links to siblings.
2. The arcs form one linked list. Numbered by conversation, neighbours in the list mostly have
   neighbouring numbers. Blocks of arcs are followed inside tasks, which leaves a short list of
   fragments. Longer lists shrink further: a random share of fragments joins its predecessors until
   one task can follow the rest.
3. Every arc then knows the sums over all arcs from it to the end of the tour. The difference
   between a node's two arcs is the sum over its subtree.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.components import stored
from fareflow.llm.numbering import numbered

# Arcs followed at once in a task.
BLOCK = 1 << 14
# Fragments that the last task follows.
SHORT_LIST = 1 << 14

NODE = ["depth", "high", "low"]
SUMS = "leaves long, saved long"


def opening_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns: ``depth``, a 128-bit hash of these
    turns (``high``, ``low``), that of the opening one turn shorter, the words of the last turn,
    and whether the conversation goes on.

    The hash of an opening combines hashes of its turns with their places, so it is a running sum.
    """
    words = F.size(F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("told"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    start = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    order = Window.partitionBy("conv_id").orderBy("told", "turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def own(seed):
        return F.when(F.col("told") == 1, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(0)

    return (told.unionByName(start.withColumn("told", F.lit(0)), allowMissingColumns=True)
            .withColumn("depth", F.row_number().over(order).cast("long") - 1)
            .withColumn("goes_on", F.lead("told").over(order).isNotNull())
            .withColumn("own_high", own(1)).withColumn("own_low", own(2))
            .withColumn("high", F.bit_xor("own_high").over(so_far))
            .withColumn("low", F.bit_xor("own_low").over(so_far))
            .select("conv_id", *NODE, "goes_on", F.coalesce(words, F.lit(0)).alias("words"),
                    F.col("high").bitwiseXOR(F.col("own_high")).alias("up_high"),
                    F.col("low").bitwiseXOR(F.col("own_low")).alias("up_low")))


def _follow_block(table):
    """Sums from each arc of a block to where the tour leaves the block, and the arc after that."""
    import numpy as np
    import pyarrow as pa
    table = table.sort_by("arc")
    arc = table["arc"].to_numpy()
    following = table["next"].fill_null(-1).to_numpy()
    n = len(arc)
    at = np.minimum(np.searchsorted(arc, following), n - 1)
    jump = np.r_[np.where(arc[at] == following, at, n), n]
    head = np.ones(n + 1, bool)
    head[jump] = False
    last = np.arange(n + 1)
    sums = [np.r_[table[c].to_numpy(), 0] for c in ("leaves", "saved")]
    while (jump < n).any():
        sums = [s + s[jump] for s in sums]
        last = np.where(jump < n, last[jump], last)
        jump = jump[jump]
    after = following[last[:n]]
    return pa.table({"arc": arc, "next": pa.array(after, mask=after < 0), "leaves": sums[0][:n],
                     "saved": sums[1][:n], "head": head[:n]})


def _follow_all(batches):
    """Sums from each fragment to the end of the list; all fragments are in one task."""
    import pyarrow as pa
    rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
    fragments = {arc: rest for arc, *rest in rows}
    at = next(iter(set(fragments).difference(f[0] for f in fragments.values())), None)
    order = []
    while at is not None:
        order.append(at)
        at = fragments[at][0]
    out, leaves, saved = [], 0, 0
    for arc in reversed(order):
        leaves, saved = leaves + fragments[arc][1], saved + fragments[arc][2]
        out.append((arc, leaves, saved))
    columns = list(zip(*out)) or [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                     names=["arc", "leaves", "saved"])


def sums_to_the_end(fragments: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """(arc, leaves, saved): sums from each element of a linked list (arc, next, leaves, saved) to
    its end.

    While the list is longer than ``short``, each element that lost a coin toss joins its
    predecessor if that one won, about a quarter of all; it gets its sums from its successor later.
    """
    left, joined = fragments, []
    while left.count() > short:
        won = F.xxhash64(F.lit(len(joined)), "arc").bitwiseAND(1) == 1
        tossed = left.withColumn("won", won)
        gone = (tossed.where("not won").drop("won")
                .join(tossed.where("won").select(F.col("next").alias("arc")), "arc", "left_semi"))
        gone = stored(gone, "joined-fragments")
        after = gone.select(F.col("arc").alias("next"), F.col("next").alias("then"),
                            F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        left = stored(
            left.join(gone, "arc", "left_anti").join(after, "next", "left")
            .select("arc", F.when(F.col("more_leaves").isNull(), F.col("next"))
                    .otherwise(F.col("then")).alias("next"),
                    *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
                      for c in ("leaves", "saved"))), "left-fragments")
        joined.append(gone)
    sums = stored(left.select("arc", "next", "leaves", "saved").repartition(1)
                  .mapInArrow(_follow_all, f"arc long, {SUMS}"), "fragment-sums")
    for gone in reversed(joined):
        sums = stored(sums.unionByName(_add_following(gone, sums)), "fragment-sums")
    return sums


def _add_following(arcs: DataFrame, sums: DataFrame) -> DataFrame:
    """Sums of ``arcs`` up to their next arc, completed by that arc's sums to the end."""
    after = sums.select(F.col("arc").alias("next"), F.col("leaves").alias("more_leaves"),
                        F.col("saved").alias("more_saved"))
    return arcs.join(after, "next", "left").select(
        "arc", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")))


def _subtree_sums(nodes: DataFrame, tops: DataFrame, block: int, short: int) -> DataFrame:
    """(node, n_leaves, saved_tokens, n_children) by an Euler tour.

    ``nodes`` (node, goes_on, saved) are numbered down each conversation; ``goes_on`` says that
    node + 1 is a child. ``tops`` (node, parent) are the other children.
    """
    in_order = numbered(tops, ["parent", "node"], "place")
    sibling = in_order.select((F.col("place") - 1).alias("place"), F.col("parent").alias("next_parent"),
                              F.col("node").alias("sibling"))
    leaving_tops = in_order.join(sibling, "place", "left").select(
        (2 * F.col("node") + 1).alias("arc"),
        F.when(F.col("next_parent") == F.col("parent"), 2 * F.col("sibling"))
        .otherwise(2 * F.col("parent") + 1).alias("next"))
    below = tops.groupBy(F.col("parent").alias("node")).agg(
        F.min("node").alias("first"), F.count("*").alias("tops"))
    wide = stored(nodes.join(below, "node", "left"), "trie-nodes")
    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    to_tops = F.coalesce(2 * F.col("first"), leave)
    leaf = (~F.col("goes_on") & F.col("first").isNull()).cast("long")
    arcs = (wide.select(enter.alias("arc"), F.when(F.col("goes_on"), enter + 2).otherwise(to_tops)
                        .alias("next"), leaf.alias("leaves"), "saved")
            .unionByName(wide.where("goes_on").select((leave + 2).alias("arc"), to_tops.alias("next"))
                         .unionByName(leaving_tops)
                         .unionByName(wide.where("node = 0").select(
                             leave.alias("arc"), F.lit(None).cast("long").alias("next")))
                         .withColumns({"leaves": F.lit(0).cast("long"), "saved": F.lit(0).cast("long")})))
    tour = stored(arcs.groupBy(F.floor(F.col("arc") / block).alias("block"))
                  .applyInArrow(_follow_block, f"arc long, next long, {SUMS}, head boolean"), "tour")
    sums = sums_to_the_end(tour.where("head").drop("head"), short)
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = (_add_following(tour, sums).groupBy(F.floor(F.col("arc") / 2).alias("node"))
                .agg(F.sum(sign * F.col("leaves")).alias("n_leaves"),
                     F.sum(sign * F.col("saved")).alias("saved_tokens")))
    return subtrees.join(wide.select("node", (F.coalesce("tops", F.lit(0)) + F.col("goes_on").cast("long"))
                                     .alias("n_children")), "node")


def _join_ids(batches):
    """The ids of each node in a batch as one text; rows are sorted by node and id."""
    import numpy as np
    import pyarrow as pa
    for batch in batches:
        depth, high, low, ids = (c.to_numpy() for c in batch.columns)
        if len(ids):
            change = (np.diff(depth) != 0) | (np.diff(high) != 0) | (np.diff(low) != 0)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(ids)]
            texts = ids.astype(str).tolist()
            firsts = cuts[:-1]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[firsts]) for c in (depth, high, low, ids)),
                 pa.array([",".join(texts[a:b]) for a, b in zip(cuts, cuts[1:])])],
                names=[*NODE, "first", "ids"])


def _digest_ids(batches):
    """SHA-256 of all ids of each node; its texts follow one another."""
    from hashlib import sha256

    import pyarrow as pa
    names = [*NODE, "ends_sha256"]
    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])
    current = digest = None
    for batch in batches:
        done = []
        for *node, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == current:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema=schema)
    if digest:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*current, digest.hexdigest())))],
                                         schema=schema)


def ending_digests(openings: DataFrame) -> DataFrame:
    """For each opening that is a whole conversation: SHA-256 of the comma-joined ids of all such
    conversations in ascending order. Ids are joined in parts by all tasks; only the digest, which
    has to read them in turn, takes one task for each opening."""
    key = ", ".join(f"{c} long" for c in NODE)
    texts = (openings.where("not goes_on").select(*NODE, "conv_id")
             .repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
             .mapInArrow(_join_ids, f"{key}, first long, ids string"))
    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids")
            .mapInArrow(_digest_ids, f"{key}, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame = None, block: int = BLOCK,
                      short: int = SHORT_LIST) -> DataFrame:
    """One row for each distinct opening of ``turns`` (conv_id, turn, role, text), and one for the
    empty opening that all conversations share (depth 0).

    ``conv_id`` is the smallest conversation with this opening and ``parent_conv_id`` that of the
    opening one turn shorter (null at depth 0). ``n_convs`` counts conversations with the opening,
    ``n_children`` openings one turn longer, ``n_leaves`` openings in the subtree that none extends.
    ``saved_tokens`` is how many words are saved if each opening of the subtree is stored once.
    ``ends_sha256`` digests the ids of conversations that end here.

    Turns are ordered by number, null first, then by role and text. Null roles and texts are empty,
    rows without a conversation are left out, and other columns are ignored. ``conversations`` may
    list the ids of all conversations, so that those without turns count too. No conversations give
    an empty table.
    """
    openings = stored(opening_rows(turns, turns if conversations is None else conversations), "openings")
    found = openings.groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "goes_on")).alias("smallest"), F.count("*").alias("n_convs"),
        F.min("up_high").alias("up_high"), F.min("up_low").alias("up_low"),
        F.min("words").alias("words")).select("*", "smallest.*").drop("smallest")
    nodes = stored(numbered(found, ["conv_id", "depth"], "node"), "numbered-openings")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"),
                         F.col("low").alias("up_low"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(above, ["depth", "up_high", "up_low"], "left"), "linked-openings")
    sums = _subtree_sums(
        linked.select("node", "goes_on", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")),
        linked.where("parent_conv_id != conv_id").select("node", "parent"), block, short)
    return (linked.join(sums, "node").join(ending_digests(openings), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
