"""Near-duplicate documents by min-max hashing and exact set comparison.

A document is its set of five-word shingles. Every random permutation of the
shingles gives two values of the signature, the smallest and the largest, so
64 permutations fill 128 values: 32 bands of four. Two sets that share three
quarters of their shingles agree in some band with a probability above
0.99999, and each pair is then confirmed on the full sets.

Groups of copies can be huge, so pairs inside a band's bucket aren't listed.
Equal sets are merged first. Then every member of a bucket is compared with one
member picked by a hash that differs from band to band, and the links found are
joined to components. Members of different components that met in a bucket may
still be linked. They are compared if they share one of their rarest shingles,
which any two similar sets do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.components import connected_components
from contribgraph.llm.text_arrays import Words, mix, space_separated, text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
PERMUTATIONS = 64
BAND_VALUES = 4
#: Rarest shingles of a set that travel along, to tell whether a pair has met before.
SEEN_SHINGLES = 16
#: Bits that hold the parity of a set: how many shingles fall on each, even or odd.
PARITY_BITS = 1024


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and the bounds of each text's run of them."""
    words = Words(batch.column("text"), space_separated())
    first, keys = words.windows(SHINGLE_WORDS)
    doc = words.doc[first]
    counts = np.diff(words.bounds)
    for length in range(1, SHINGLE_WORDS):
        if (counts == length).any():
            first, short = words.windows(length)
            only = counts[words.doc[first]] == length
            doc, keys = np.append(doc, words.doc[first[only]]), np.append(keys, short[only])
    order = np.argsort(doc, kind="stable")
    return keys[order], np.searchsorted(doc[order], np.arange(batch.num_rows + 1))


def band_hashes(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of band hashes for each run of shingles that begins at ``starts``.

    The first half of the bands covers smallest values, the second largest.
    """
    factors = mix(np.arange(1, PERMUTATIONS + 1)) | np.uint64(1)
    shifts = mix(np.arange(1001, PERMUTATIONS + 1001))
    half = PERMUTATIONS // BAND_VALUES
    bands = np.zeros((len(starts), 2 * half), np.uint64)
    for i in range(PERMUTATIONS):
        values = keys * factors[i] + shifts[i]
        band = i // BAND_VALUES
        bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(values, starts))
        bands[:, half + band] = mix(bands[:, half + band] + np.maximum.reduceat(values, starts))
    return bands


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_steps(batches):
        keys, bounds = _shingles(batch)
        sizes = np.zeros(batch.num_rows, np.int64)
        sums = np.zeros((batch.num_rows, 2), np.uint64)
        for i in np.flatnonzero(np.diff(bounds)):
            own = np.unique(keys[bounds[i]:bounds[i + 1]])
            sizes[i] = len(own)
            sums[i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
        full = np.flatnonzero(sizes)
        bands = np.zeros((0, 2 * PERMUTATIONS // BAND_VALUES), np.uint64)
        if len(full):
            bands = band_hashes(keys, bounds[full])
        offsets = np.append(0, np.cumsum(sizes > 0)) * bands.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1].astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bands.ravel().astype(np.int64)))],
            names=["doc_id", "n_shingles", "set_sum", "set_mix", "bands"])


def parity(keys: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit, packed into 64-bit numbers.

    Two sets differ in at least as many shingles as their parities in bits: what
    both hold cancels out.
    """
    odd = np.bincount((mix(keys) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_steps(batches):
        keys, bounds = _shingles(batch)
        sets = [np.unique(keys[s:e]) for s, e in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([own.astype(np.int64) for own in sets], pa.list_(pa.int64())),
                                          pa.array([parity(own) for own in sets], pa.list_(pa.int64()))],
                                         names=["doc_id", "shingles", "parity"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets share at least the needed part of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= union * SIMILAR_PERCENT).select("a", "b")


def _left_to_compare(loose: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different components that can still be linked.

    ``loose`` has ``doc_id, component, apart``; one of a pair has to be ``apart``.
    Two sets that share three quarters of their union also share one of the
    rarest shingles of each: a quarter of the set, and one more. Only those are
    joined, and only where enough shingles follow in both sets, by rarity, to
    reach the needed overlap. So members of a large group don't meet over what
    all of them share. A pair is made where it first meets: not again for a later
    shingle, if an earlier one is among the first :data:`SEEN_SHINGLES` of both.
    And it is only made if the sets' parities differ in no more bits than similar
    sets may differ in shingles: variants of one text that just miss the needed
    similarity go no further.
    """
    shingles = sets.join(loose.select("doc_id"), "doc_id").select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    listed = (shingles.join(common, "shingle").groupBy("doc_id", "size")
              .agg(F.array_sort(F.collect_list(F.struct("docs", "shingle"))).alias("shared")))
    in_no_other = F.col("size") - F.size("shared")
    rarest = F.col("size") - F.ceil(F.col("size") * SIMILAR_PERCENT / 100) + 1 - in_no_other
    keys = saved(listed.select("doc_id", "size", in_no_other.alias("alone"), F.slice("shared.shingle", 1, SEEN_SHINGLES).alias("front"),
                                F.posexplode(F.slice("shared.shingle", F.lit(1), F.greatest(rarest, F.lit(0)).cast("int"))).alias("at", "shingle"))
                 .withColumn("left", F.col("size") - F.col("alone") - F.col("at"))
                 .withColumn("seen", F.slice("front", F.lit(1), F.least("at", F.lit(SEEN_SHINGLES)))).drop("front")
                 .join(loose, "doc_id").join(sets.select("doc_id", "parity"), "doc_id"), "rare-shingles")
    apart = keys.where("apart").select("shingle", F.col("doc_id").alias("a"), F.col("size").alias("_size"), F.col("left").alias("_left"),
                                       F.col("component").alias("_component"), F.col("seen").alias("_seen"), F.col("parity").alias("_parity"))
    enough = F.least("left", "_left") * (100 + SIMILAR_PERCENT) >= (F.col("size") + F.col("_size")) * SIMILAR_PERCENT
    differing = sum((F.bit_count(F.get("parity", i).bitwiseXOR(F.get("_parity", i))) for i in range(PARITY_BITS // 64)), F.lit(0))
    near = differing * (100 + SIMILAR_PERCENT) <= (F.col("size") + F.col("_size")) * (100 - SIMILAR_PERCENT)
    first = ~F.arrays_overlap("seen", "_seen") & (~F.col("apart") | (F.col("a") > F.col("doc_id")))
    return (apart.join(keys, "shingle").where((F.col("component") != F.col("_component")) & enough & near & first)
            .select(F.greatest("a", "doc_id").alias("a"), F.least("a", "doc_id").alias("b")).distinct())


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when their sets of lower-cased five-word shingles
    have a Jaccard similarity of 0.75 or more; ``component_id`` is the smallest
    id that can be reached over links. A text of fewer than five words is one
    shingle; a null, empty or blank text has none and stays alone. Other
    columns are ignored, and ids have to be unique integers.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>"), "signatures")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    firsts = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))

    members = (signed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket")))
    buckets = members.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("centre"))
    shared = saved(members.join(buckets.where("n > 1").drop("n"), ["band", "bucket"]), "shared-buckets")

    needed = shared.select("doc_id").distinct()
    sets = saved(docs.join(needed, "doc_id", "left_semi").mapInArrow(
        _shingle_sets, "doc_id long, shingles array<long>, parity array<long>"), "shingle-sets")
    spokes = (shared.where("doc_id != centre")
              .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct())
    links = saved(_confirmed(spokes, sets), "links")
    groups = connected_components(links)

    placed = (shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("band", "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    sizes = placed.groupBy("band", "bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("band", "bucket")
               .agg(F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("components"))
               .where("components > 1").drop("components"))
    loose = saved(placed.join(largest, ["band", "bucket"]).groupBy("doc_id", "component")
                  .agg(F.max(F.col("component") != F.col("main")).alias("apart")), "loose-members")
    groups = connected_components(links.unionByName(_confirmed(_left_to_compare(loose, sets), sets)))

    named = (firsts.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select(*same_set, F.coalesce("component", "first_id").alias("component_id")))
    return (signed.join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    copies = saved(duplicate_groups(documents).where("doc_id != component_id").select("doc_id"), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return duplicate_groups(documents).withColumn("kept", F.col("doc_id") == F.col("component_id"))
