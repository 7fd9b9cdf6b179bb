"""A hash tree over a document table, and proofs that single documents are unchanged.

Each row is a leaf digest. Within a source, leaves ascend by doc_id, and runs of 16 consecutive nodes are hashed into a
parent until one node is left: the source's root. The source roots, in order of the sources, are joined into one root in
the same way. Whoever knows that root can check any one document with its leaf's siblings on the way up.

Every level is one window over runs of nodes. Fixed-offset lag and lead columns, masked by a node's slot and its run's
length, supply the siblings, and the first child of each run hashes the parent. Digests move, texts never do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventfold.llm.places import placed
from eventfold.llm.texts import staged

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: Mapping[str, Column]) -> Column:
    """SHA-256 (hex) of a document's five fields: `-` for null, else the value's UTF-8 byte count, a colon, the value."""
    texts = [values[f].cast("string") for f in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _siblings(keys: list[str]) -> tuple[Column, Column]:
    """The digests before and after a node in its run, joined; `keys` hold whole runs together."""
    order = W.partitionBy(*keys).orderBy("place")
    slot = F.col("place") % RUN
    length = F.least(F.lit(RUN), F.col("nodes") - F.col("place") + slot)
    before = [F.when(slot >= n, F.lag("digest", n).over(order)) for n in range(RUN - 1, 0, -1)]
    after = [F.when(slot + n < length, F.lead("digest", n).over(order)) for n in range(1, RUN)]
    return F.concat_ws("", *before), F.concat_ws("", *after)


def _parents(level: DataFrame) -> DataFrame:
    """The next level: first children hash their run. A tree's last node is passed on as it is."""
    # Many runs share a window partition, so that small runs do not cost one each.
    stretch = level.withColumn("stretch", F.floor(F.col("place") / (RUN * RUN)))
    _, after = _siblings(["tree", "stretch"])
    runs = stretch.withColumn("run_digests", F.concat("digest", after)).where(F.col("place") % RUN == 0)
    return runs.select(
        "tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("nodes") / RUN).alias("nodes"),
        F.when(F.col("nodes") > 1, F.sha2("run_digests", 256)).otherwise(F.col("digest")).alias("digest"),
    )


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """All levels of the trees, from the leaves (tree, place, nodes, digest) up to one node per tree."""
    levels, widest = [leaves], leaves.agg(F.max("nodes")).first()[0] or 0
    while widest > 1:
        levels.append(staged(_parents(levels[-1]), name))
        widest = -(-widest // RUN)
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their `path`: the siblings (before, after) at each level up to the root.

    `tops` gives each tree the path of its top node and further columns that its leaves inherit.
    """
    inherited = [c for c in tops.columns if c not in ("tree", "path")]
    above = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        # A run is one window partition here, so the join with the parents needs no further shuffle.
        runs = level.withColumn("run", F.floor(F.col("place") / RUN))
        before, after = _siblings(["tree", "run"])
        parents = above.select("tree", F.col("place").alias("run"), F.col("path").alias("upper"), *inherited)
        met = runs.withColumns({"before": before, "after": after}).join(parents, ["tree", "run"])
        step = F.array(F.struct("before", "after"))
        path = F.when(F.col("nodes") > 1, F.concat(step, "upper")).otherwise(F.col("upper"))
        above = met.withColumn("path", path).drop("run", "before", "after", "upper")
    return above


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and its siblings."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def prove_documents(documents: DataFrame, current: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per document: its leaf, its source's root, the root of all, and whether its current values still fit.

    `current` gives the present value of fields that may have changed since the tree was built, such as
    `{"text": F.col("text_now")}`. Columns: doc_id, leaf, subroot, root, proof_sha256 (digest of all siblings on the
    way up), folded_root (the root that follows from the current values) and verified.

    Nulls in any field are part of its leaf. A null source is a source of its own and comes first. Rows that repeat a
    doc_id are leaves of their own, in order of their digests. Other columns are ignored. An empty table gives no rows.
    """
    recorded = {f: F.col(f) for f in FIELDS}
    leaves = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf_digest(recorded).alias("digest"), leaf_digest({**recorded, **(current or {})}).alias("now"),
    )
    leaves = staged(placed(leaves, "tree", "doc_id", "digest", name="leaves").withColumnRenamed("group_rows", "nodes"),
                    "placed-leaves")
    levels = _levels(leaves, "source-nodes")
    subroots = levels[-1].select(F.lit(0).alias("all"), "tree", F.col("digest").alias("subroot"))
    subroots = placed(subroots, "all", "tree", name="source-roots").select(
        F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "place", F.col("group_rows").alias("nodes"),
        F.col("subroot").alias("digest"),
    )
    upper = _levels(staged(subroots, "placed-source-roots"), "upper-nodes")
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    top = upper[-1].select("tree", no_steps.alias("path"), F.col("digest").alias("root"))
    tops = _proofs(upper, top).select(F.col("source_tree").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    proofs = _proofs(levels, staged(tops, "source-proofs"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    checked = proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("now"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
