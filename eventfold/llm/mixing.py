"""Mix sources to target weights by drawing fixed-length blocks of words.

1. Each source's documents are laid end to end and cut into blocks of `block_words` words.
2. Every output shard draws the source of each of its slots at random, in proportion to the source's quota: a
   multinomial count per source. Draws beyond a source's quota are void, and closing shards hold what is still owed,
   so each source gives exactly its quota.
3. The n-th slot of a source takes the block at place n of a pseudorandom permutation of its blocks. A new pass over
   the source begins only after every block was taken, so no document is used more than one pass above the others.
4. Slots and documents meet in an equi-join on (source, block).

Only built-in functions run. Everything random is a hash of fixed numbers, so reruns agree. The largest source is
laid out in 1,024 separately sorted stretches, and blocks spread its rows evenly over the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventfold.llm.texts import read_documents, staged, words

BLOCK_WORDS = 512
SHARD_SLOTS = 4096
STRETCHES = 1024
PERMUTATION_ROUNDS = 32


def source_targets(sizes: DataFrame, weights=(5.0, 2.0, 1.0), most: float = 3.0) -> DataFrame:
    """Target words of each source: its weight's share of all words, at most `most` times its own size.

    Sources in code point order, null last, get the weights in turn, repeating. What a capped source cannot take is
    shared among the others by weight. That fixed point is one water level: with sources sorted by cap per weight,
    the highest level (rest of the words / rest of the weights) holds for every source below its cap.
    Returns source_no, source, source_size, target. One row per source, so its windows are small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    capped = numbered.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = W.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, onward = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    rest = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("level", rest / F.sum("weight").over(onward))
    target = F.least("cap", F.col("weight") * F.max("level").over(W.partitionBy()))
    return levels.select("source_no", "source", "source_size", target.alias("target"))


def permuted(place: Column, n: Column, key: Column, backwards: bool = False) -> Column:
    """Swap-or-not shuffle: a pseudorandom permutation of 0..n-1 for each key, computed for one place at a time.

    Each round pairs x with (k - x) mod n and swaps the pair on a hashed bit, so a round is its own inverse.
    """
    rounds = F.sequence(F.lit(PERMUTATION_ROUNDS - 1), F.lit(0)) if backwards else F.sequence(
        F.lit(0), F.lit(PERMUTATION_ROUNDS - 1)
    )

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        bit = F.xxhash64(key, r, F.greatest(x, partner)).bitwiseAND(F.lit(1))
        return F.when(bit == 1, partner).otherwise(x)

    return F.aggregate(rounds, place.cast("long"), swap)


def _quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Per source: blocks, whole passes, words of the last partial pass, and the slots that give these exactly.

    The source's last block is shorter than the others; `short_place` is its place in the partial pass.
    """
    q = targets.where("source_size > 0").withColumns({
        "quota": F.round("target").cast("long"),
        "blocks": F.ceil(F.col("source_size") / block_words).cast("long"),
    })
    q = q.withColumn("passes", F.expr("quota div source_size"))
    q = q.withColumns({
        "rest": F.expr("quota % source_size"),
        "missing": F.col("blocks") * block_words - F.col("source_size"),
        "short_place": permuted(F.col("blocks") - 1, F.col("blocks"), F.hash("source_no", "passes"), backwards=True),
    })
    slots = F.ceil(F.col("rest") / block_words).cast("long")
    short = (F.col("short_place") < slots) & (slots * block_words - F.col("missing") < F.col("rest"))
    return q.withColumn("slots", F.col("passes") * F.col("blocks") + slots + short.cast("long"))


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row per slot of the mix: shard, source_no, pass_no, block, words taken from the block's start.

    Only the last slot of a source takes part of a block. Sources without words have no slots.
    """
    spark = targets.sparkSession
    quotas = staged(_quotas(targets, block_words), "source-quotas")
    ends = W.orderBy("source_no").rowsBetween(W.unboundedPreceding, 0)
    ranges = quotas.select("source_no", "slots", F.sum("slots").over(ends).alias("upto"))
    total = ranges.agg(F.coalesce(F.max("upto"), F.lit(0))).first()[0]
    shards = -(-total // shard_slots)
    # A slot draws a number below the total; the source whose range holds it is the slot's source.
    wheel = ranges.agg(F.array_sort(F.collect_list(F.struct("upto", "source_no"))).alias("wheel"))
    draws = spark.range(total).select(
        F.expr(f"id div {shard_slots}").alias("shard"), F.pmod(F.xxhash64("id", F.lit(17)), F.lit(max(total, 1))).alias("u")
    )
    hit = F.expr("wheel[aggregate(wheel, 0, (n, x) -> n + if(x.upto <= u, 1, 0))].source_no")
    counts = draws.crossJoin(F.broadcast(wheel)).groupBy("shard", hit.alias("source_no")).agg(F.count("*").alias("drawn"))
    earlier = W.partitionBy("source_no").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    dealt = counts.withColumn("first", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)))
    owed = quotas.join(dealt.groupBy("source_no").agg(F.sum("drawn").alias("first")), "source_no", "left").select(
        F.lit(shards).cast("long").alias("shard"), "source_no",
        F.greatest(F.col("slots") - F.coalesce("first", F.lit(0)), F.lit(0)).alias("drawn"),
        F.coalesce("first", F.lit(0)).alias("first"),
    )
    runs = dealt.select("shard", "source_no", "drawn", "first").unionByName(owed).join(quotas, "source_no")
    runs = runs.withColumn("last", F.least(F.col("first") + F.col("drawn"), F.col("slots")) - 1)
    slots = runs.where("first <= last").withColumn("slot", F.explode(F.sequence("first", "last")))
    placed = slots.withColumns({"pass_no": F.expr("slot div blocks"), "place": F.expr("slot % blocks")})
    block = permuted(F.col("place"), F.col("blocks"), F.hash("source_no", "pass_no"))
    begun = F.col("place") * block_words - F.when(F.col("place") > F.col("short_place"), F.col("missing")).otherwise(0)
    taken = F.when(F.col("pass_no") < F.col("passes"), block_words).otherwise(
        F.least(F.lit(block_words), F.col("rest") - begun)
    )
    return placed.select("shard", "source_no", "pass_no", block.alias("block"), taken.cast("long").alias("words"))


def lay_out(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Give each document its first word's place in its source: adds source_no, source_size, target, start.

    Places are running sums within 1,024 hashed stretches of a source, on top of the sums of the earlier stretches.
    """
    known = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("doc_id"), F.lit(STRETCHES)))
    inside = W.partitionBy("source_no", "stretch").orderBy("doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    ahead = W.partitionBy("source_no").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "stretch").agg(F.sum("size").alias("sum"))
    offsets = sums.select("source_no", "stretch", F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("outer"))
    placed = rows.join(offsets, ["source_no", "stretch"])
    return placed.withColumn("start", F.col("inner") + F.col("outer")).drop("stretch", "inner", "outer")


def taken_ranges(laid: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Join documents and slots by block: for each overlap, the words [from_word, to_word) of the document."""
    span = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    pieces = laid.where("size > 0").withColumn("block", F.explode(span))
    met = pieces.join(slots, ["source_no", "block"])
    first, low = F.col("block") * block_words, F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), first + F.least(F.col("words"), F.lit(block_words)))
    cut = met.withColumns({"from_word": low - F.col("start"), "to_word": high - F.col("start")})
    return cut.where("from_word < to_word")


def _sizes(documents: DataFrame, *more: Column) -> DataFrame:
    return documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), *more)


def words_taken(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (its source's words in the mix) and taken.

    A null source is a source of its own, last in order. Null and wordless texts have size 0 and give nothing. Rows
    that repeat a doc_id count as documents of their own.
    """
    sizes = staged(_sizes(documents), "document-sizes")
    targets = staged(source_targets(sizes), "source-targets")
    laid = staged(lay_out(sizes, targets), "documents-laid-out")
    ranges = taken_ranges(laid, draw_blocks(targets, block_words), block_words)
    none = laid.select("doc_id", "source_no", "start", "size", "source_size", "target", F.lit(0).cast("long").alias("n"))
    both = none.unionByName(ranges.select(*none.columns[:-1], (F.col("to_word") - F.col("from_word")).alias("n")))
    # Documents without words share their start with a neighbour, and nothing is joined to them.
    empty, full = none.where("size = 0"), both.where("size > 0")
    keys = ["doc_id", "source_no", "start", "size", "source_size", "target"]
    taken = full.groupBy(*keys).agg(F.sum("n").alias("n")).unionByName(empty)
    return taken.select("doc_id", "size", "source_size", "target", F.col("n").alias("taken"))


def mix_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed corpus with the columns of the input: a row per document and pass, holding the words taken.

    A pass that takes a whole document leaves its text as it is. Otherwise the text is the taken stretches with their
    white space, in order. A document can appear up to three times, or not at all if its source is thinned. Texts
    without a word give nothing. `n_chars`, where present, is counted anew.
    """
    sizes = staged(_sizes(documents, F.xxhash64("text").alias("_text_hash")), "document-sizes")
    targets = staged(source_targets(sizes), "source-targets")
    laid = staged(lay_out(sizes, targets), "documents-laid-out")
    ranges = taken_ranges(laid, draw_blocks(targets, block_words), block_words)
    part = F.struct("from_word", "to_word")
    plan = ranges.groupBy("doc_id", "source", "_text_hash", "start", "size", "pass_no").agg(
        F.array_sort(F.collect_list(part)).alias("_parts"), F.sum(F.col("to_word") - F.col("from_word")).alias("_taken")
    )
    plan = plan.select(
        F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("_text_hash").alias("_hash"),
        (F.col("_taken") == F.col("size")).alias("_whole"), "_parts",
    )
    texts = documents.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "source", "_text_hash"])
    same = (
        (F.col("_text_hash") == F.col("_hash"))
        & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
    )
    # The one-element array binds the split text to a name, so that it is split once per row.
    cut = F.expr(
        r"""array_join(transform(array(regexp_extract_all(text, '[^ \\t-\\r]+[ \\t-\\r]*', 0)), every -> array_join(
              flatten(transform(_parts, p -> slice(every, int(p.from_word + 1), int(p.to_word - p.from_word)))), '')), '')"""
    )
    mixed = texts.join(plan, same).withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    return words_taken(read_documents(spark, data_dir))
