"""Mix sources to target weights in fixed-length blocks.

The words of each source are lined up and cut into blocks. The mix has a fixed
number of slots for each source, which follows from the source's target. Slots
are dealt to output shards at random from one urn, so the source counts of a
shard are a multinomial draw given the totals (independent draws would miss the
targets, and could repeat a small source too often). The slots of a source run
through its blocks in a pseudorandom order, pass after pass, and get their
block by a join on its number. All draws are functions of numbers and a seed,
so a rerun or a recomputed task gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contribgraph.llm.word_columns import let
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
#: A source gives each of its words at most so many times.
MAX_REPEATS = 3
SEED = 1
#: Documents of a source that are lined up in one sorted group, about.
LINED_UP_TOGETHER = 4096
_SHUFFLE_ROUNDS = 40
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_GAP = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Where ``index`` goes in a pseudorandom permutation of ``0 .. size - 1``.

    Each round pairs up all numbers around a random pivot and swaps a random
    half of the pairs, which keeps the mapping one to one for any size.
    """
    def swap(x: Column, turn: Column) -> Column:
        return let(F.pmod(F.xxhash64(*seed, turn) - x, size),
                   lambda other: F.when(F.xxhash64(*seed, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap)


def target_sizes(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source_size, weight``).

    The targets add up to all sizes together and follow the weights, but stop
    at ``max_repeats`` times the source's size; the excess goes to the other
    sources by weight.
    """
    most = F.col("source_size") * max_repeats
    whole = Window.partitionBy()
    # Filled in the order in which sources reach their limits, the level rises up to the last that does.
    order = whole.orderBy(most / F.col("weight"), "source_no")
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (F.sum("source_size").over(whole) - before) / weights)
    return (levels.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.max("_level").over(whole)))
            .drop("_level"))


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words, 0 for a null text."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))


def weighted_sources(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source with its number, size, weight and target.

    Sources are numbered by code point, null last, and take the weights in turn.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return target_sizes(sources.withColumn("source_no", number).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights))))


def lined_up(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document with its source's columns and the words before it in its source (``before``).

    A large source is summed up in groups first, so no task sorts all of it.
    """
    docs = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
            .withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.floor(F.col("source_docs") / LINED_UP_TOGETHER) + 1)))
    groups = docs.groupBy("source_no", "_group").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source_no").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source_no", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("source_no", "_group").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (docs.join(groups, ["source_no", "_group"])
            .withColumn("before", F.col("_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .drop("_group", "_start"))


def slots(sources: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix: ``shard, slot, source_no, block, words`` for every slot.

    ``words`` is what the slot takes from the front of its block: all, except
    in the slot with which a source reaches its target.
    """
    words = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    plan = (sources.where("source_size > 0").withColumn("_blocks", F.ceil(size / BLOCK_WORDS))
            .withColumn("_full", F.floor(size / BLOCK_WORDS))
            .withColumn("_passes", F.floor(words / size)).withColumn("_rest", words % size)
            .withColumn("_slots", F.col("_passes") * F.col("_blocks") + F.ceil(F.col("_rest") / BLOCK_WORDS)))
    by_source = Window.orderBy("source_no")
    plan = (plan.withColumn("_first", F.sum("_slots").over(by_source) - F.col("_slots"))
            .withColumn("_all", F.sum("_slots").over(Window.partitionBy())).where("_slots > 0"))
    some = 1 << 14
    # A given number, as Spark would put these few rows into one task before they become all slots.
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = plan.withColumn("_part", F.explode(F.expr(f"sequence(0L, (_slots - 1) div {some})"))).repartition(partitions, "source_no", "_part")
    each = parts.withColumn("_k", F.explode(F.expr(f"sequence(_part * {some}, least(_slots, (_part + 1) * {some}) - 1)")))
    each = each.withColumn("_pass", F.floor(F.col("_k") / F.col("_blocks"))).withColumn("_at", F.col("_k") % F.col("_blocks"))
    # The short last block of a source keeps its place at the end of each pass.
    block = F.when(F.col("_at") < F.col("_full"), permuted(F.col("_at"), F.col("_full"), F.lit(seed), F.col("source_no"), F.col("_pass")))
    length = F.least(F.lit(BLOCK_WORDS), F.col("source_size") - F.col("_at") * BLOCK_WORDS)
    place = permuted(F.col("_first") + F.col("_k"), F.col("_all"), F.lit(seed))
    return (each.withColumn("_place", place)
            .select(F.floor(F.col("_place") / SHARD_BLOCKS).alias("shard"), (F.col("_place") % SHARD_BLOCKS).alias("slot"),
                    "source_no", F.coalesce(block, F.col("_at")).alias("block"),
                    F.when(F.col("_pass") < F.col("_passes"), length)
                    .otherwise(F.least(length, F.col("_rest") - F.col("_at") * BLOCK_WORDS)).alias("words")))


def _block_range() -> Column:
    """Numbers of the blocks that a lined-up document reaches into."""
    return F.expr(f"IF(size > 0, sequence(before div {BLOCK_WORDS}, (before + size - 1) div {BLOCK_WORDS}), array())").cast("array<bigint>")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document of the mix.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: up to three times its size. A null source is a source of its own;
    a null or blank text has size 0 and gives nothing. An empty table gives an
    empty mix. Other columns are ignored.
    """
    sizes = saved(measured(documents), "document-sizes")
    sources = saved(weighted_sources(sizes), "mixed-sources")
    docs = lined_up(sizes, sources)
    # The words before it tell a document from a repeated row of it.
    pieces = docs.select("doc_id", "source_no", "before", "size", F.explode(_block_range()).alias("block"))
    start = F.greatest(F.col("before") - F.col("block") * BLOCK_WORDS, F.lit(0))
    end = F.col("before") + F.col("size") - F.col("block") * BLOCK_WORDS
    # Written first: Spark takes slots for as few as sources, and would broadcast them.
    dealt = saved(slots(sources), "mix-slots")
    taken = (pieces.join(dealt, ["source_no", "block"])
             .groupBy("doc_id", "before").agg(F.sum(F.greatest(F.least(end, F.col("words")) - start, F.lit(0))).alias("taken")))
    return (docs.join(taken, ["doc_id", "before"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix as text: ``shard, slot, source, doc_ids, n_words, text``, one row per slot.

    Blocks hold 1,024 words with the white space before them; ``doc_ids`` names
    the documents of the block, in order, also where the last slot of a source
    cuts some off. See :func:`mixed_documents` for odd rows.
    """
    sizes = saved(measured(documents), "document-sizes")
    sources = saved(weighted_sources(sizes), "mixed-sources")
    places = lined_up(sizes, sources).select("doc_id", "source_no", "before", "size").where("size > 0")
    docs = documents.select("doc_id", "text").join(places, "doc_id")
    words = F.regexp_extract_all("text", F.lit(_WORD_AND_GAP), F.lit(0))

    def piece(w: Column, block: Column) -> Column:
        first = F.greatest(block * BLOCK_WORDS - F.col("before"), F.lit(0)).cast("int")
        count = F.least((block + 1) * BLOCK_WORDS - F.col("before") - first, F.lit(BLOCK_WORDS)).cast("int")
        return F.struct(block.alias("block"), (F.col("before") + first).alias("at"), F.array_join(F.slice(w, first + 1, count), "").alias("text"))

    pieces = docs.select("doc_id", "source_no", F.inline(let(words, lambda w: F.transform(_block_range(), lambda b: piece(w, b)))))
    blocks = (pieces.groupBy("source_no", "block")
              .agg(F.array_sort(F.collect_list(F.struct("at", "doc_id", "text"))).alias("_p"))
              .select("source_no", "block", F.col("_p.doc_id").alias("doc_ids"), F.array_join("_p.text", "\n").alias("text")))
    shorter = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(_WORD_AND_GAP), F.lit(0)), F.lit(1), F.col("words").cast("int")), "")
    partial = F.col("words") < F.least(F.lit(BLOCK_WORDS), F.col("source_size") - F.col("block") * BLOCK_WORDS)
    dealt = saved(slots(sources), "mix-slots")
    return (blocks.join(dealt, ["source_no", "block"]).join(sources.select("source_no", "source", "source_size"), "source_no")
            .select("shard", "slot", "source", "doc_ids", F.col("words").alias("n_words"),
                    F.when(partial, shorter).otherwise(F.col("text")).alias("text")))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes from each, with sources weighted 1, 2, 3 in turn."""
    return mixed_documents(spark.read.parquet(table_path(tables_dir, "documents")))
