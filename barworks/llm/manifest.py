"""A Merkle manifest of a table: one digest vouches for all rows, a short proof for each.

Rows are the leaves of one tree per source; the trees' roots are the leaves of a
last tree, whose root stands for the whole table.  A node is the digest of up to
16 consecutive nodes below it.

Only every other level is stored.  To prove rows, each aligned subtree between
two stored levels is built again from its stored leaves, gives the siblings on
every path through it, and is dropped.  Subtrees have a fixed size, so no task
grows with a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.llm.storage import store

ARITY = 16
#: Levels from one stored level to the next.
LEVELS = 2
SUBTREE = ARITY**LEVELS


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: byte count, colon and value of each column, or ``-`` where it is NULL."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to, given the siblings in its proof."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run.left, node, run.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run.left, run.right)), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 (``position``) and count them (``size``).

    Tasks sort ranges of rows, and only their row counts are added up.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = store(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("task", F.shiftright("place", 33))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    starts = starts.select(
        "tree",
        "task",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    placed = numbered.join(starts, ["tree", "task"]).withColumn("position", F.col("place") + F.col("shift"))
    return placed.drop("task", "place", "shift")


def _parents(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(nodes, start, ARITY), ""), 256))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Gather each aligned subtree's nodes and build the levels above them, as far as its tree goes."""
    subtree = F.expr(f"position div {SUBTREE}").alias("subtree")
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("members")
    found = nodes.groupBy("tree", "size", subtree).agg(members).withColumn("level_0", F.col("members.digest"))
    for level in range(LEVELS):
        more = F.col("size") > ARITY**level
        found = found.withColumn(f"level_{level + 1}", F.when(more, _parents(F.col(f"level_{level}"))))
    return found


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves up to one node for each tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        top = F.coalesce(*(F.col(f"level_{level}") for level in range(LEVELS, -1, -1)))[0]
        above = _subtrees(levels[-1]).select(
            "tree",
            F.ceil(F.col("size") / SUBTREE).alias("size"),
            F.col("subtree").alias("position"),
            top.alias("digest"),
            F.lit(0).alias("row"),
        )
        levels.append(store(above))
    return levels


def _siblings(nodes: Column, at: Column) -> Column:
    """The nodes left and right of number ``at`` that share its parent."""
    first = at - at % ARITY
    left, right = F.slice(nodes, first + 1, at - first), F.slice(nodes, at + 2, first + ARITY - 1 - at)
    return F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way from each leaf to the root, level by level from the top.

    ``above`` holds the proof of each tree's own root, and its digest.
    """
    for nodes in reversed(levels):
        found = _subtrees(nodes).join(above, ["tree", "subtree"])

        def way(member: Column, at: Column) -> Column:
            runs = [
                F.when(F.col("size") > ARITY**level, _siblings(F.col(f"level_{level}"), F.floor(at / ARITY**level).cast("int")))
                for level in range(LEVELS)
            ]
            runs = [F.coalesce(run, F.array().cast("array<struct<left:string,right:string>>")) for run in runs]
            return F.struct(member.position.alias("subtree"), member.digest.alias("digest"), member.row.alias("row"), F.concat(*runs, "proof").alias("proof"))

        above = found.select("tree", "root_of_tree", F.inline(F.transform("members", way)))
    return above


def prove_rows(rows: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Build the manifest of ``rows`` and prove each row.

    ``tree`` names the column that splits the rows into trees, ``order`` the one
    that orders them in each (both NULLs first; equal ones by digest), ``digest``
    that of the rows' digests.  Returns all rows with their columns and
    ``subroot`` (the root of the row's tree), ``root`` (that of all trees, in the
    order of ``tree``) and ``proof``: for each level up to the root, the joined
    siblings to the ``left`` and ``right``.  Repeated rows are leaves of their own.
    """
    # A prefix keeps the order and leaves the empty name to NULL.
    name = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))
    leaves = store(rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")))
    levels = _levels(store(_placed(leaves, ["key", "digest"])))
    subroots = levels[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    last = _levels(store(_placed(subroots, ["row"])))
    top = last[-1].select("tree", F.lit(0).cast("long").alias("subtree"), F.col("digest").alias("root_of_tree"))
    top = top.withColumn("proof", F.array().cast("array<struct<left:string,right:string>>"))
    trees = _proofs(last, top).select(
        F.col("row").alias("tree"),
        F.lit(0).cast("long").alias("subtree"),
        F.struct(F.col("digest").alias("subroot"), F.col("root_of_tree").alias("root")).alias("root_of_tree"),
        "proof",
    )
    return _proofs(levels, trees).select("row.*", "root_of_tree.*", "proof")


def verify_documents(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check the texts that arrived with a copy of ``docs`` against the manifest of the originals.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, and
    the arrived text in the column named by ``received``; other columns are
    ignored.  Returns one row per row: ``doc_id``, ``leaf`` (the digest of the
    original row), ``subroot`` (of its source), ``root``, ``proof_sha256``,
    ``folded_root`` (which the arrived row leads to) and ``verified`` (whether
    that is ``root``).  NULLs and empty texts have digests of their own.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "source", row_digest(*columns, "text").alias("leaf"), row_digest(*columns, received).alias("arrived"))
    proved = prove_rows(rows, "source", "doc_id", "leaf").withColumn("folded_root", fold(F.col("arrived"), F.col("proof")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        F.expr("folded_root = root").alias("verified"),
    )
