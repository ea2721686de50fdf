"""SimHash fingerprints (Charikar, 2002) and their neighbours (Manku, Jain and Das Sarma, 2007), in built-in SQL."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from carbonpanel.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from carbonpanel.llm.staging import StagedTable, stage
from carbonpanel.operators.skew import build_hot_key_condition, skew_join

BITS = 64
# A bucket is compared in tiles of about this many fingerprints, so that a hot one is shared by many tasks.
TILE_SIZE = 256
# A bucket's tiles are dealt into at most this many lanes, and a tile is shuffled once per lane.
MAX_LANES = 8
# Fingerprints compared in one step of a join. Many more would make a method that is too long for the JVM to compile.
STRIP_SIZE = 16
# Table entries that one task sorts into buckets.
ENTRIES_PER_TASK = 2_000_000
# A term weighs as much as its words are long on average, but a blob without spaces must not outvote the text.
MAX_WEIGHT = 16


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_words: int = 5
) -> DataFrame:
    """The ``keys`` and the 64-bit ``fingerprint`` of each text.

    The terms are the shingles of the lower-cased words, or all words as one term if there are too few. Each time
    it occurs, a term votes for the bits that its hash has and against the others. Its weight is the mean length of
    its words: long words are the rare ones, and unlike document frequencies this does not depend on the corpus.

    A tied vote gives 0, so a null or empty text has the fingerprint 0. Keys may be null, and rows that agree in keys
    and text give one row. Votes are summed where the text is read, and only the sums are shuffled.
    """
    groups = [*(f"key_{place}" for place in range(len(keys))), "text_hash"]
    words = array_remove(split(lower(text_or_empty()), WHITESPACE_PATTERN), "")
    texts = docs.select(*keys, xxhash64(text_or_empty()), words).toDF(*groups, "words")

    n_terms = greatest(size("words") - shingle_words + 1, lit(1))
    parts = [f"word_{place}" for place in range(shingle_words)]
    shingles = arrays_zip(
        *(F.slice("words", place + 1, n_terms) for place in range(shingle_words))
    )
    length = sum(zeroifnull(octet_length(part)) for part in parts)
    weight = least(ceil(length / shingle_words), lit(MAX_WEIGHT))
    terms = texts.select(*groups, inline_outer(shingles).alias(*parts))
    terms = terms.select(
        *groups, xxhash64(*parts).alias("term"), weight.alias("weight")
    )

    # One sum counts the votes for two bits, one in each half. A text has more bytes than weight, so both fit.
    half = BITS // 2
    ayes = (
        expr(f"sum((term >> {bit} & {1 << half | 1}L) * weight)") for bit in range(half)
    )
    votes = terms.groupBy(groups).agg(
        array(*ayes).alias("ayes"), F.sum("weight").alias("weight")
    )
    wins = f"2 * (ayes[bit % {half}] >> (bit - bit % {half}) & {(1 << half) - 1}L) > weight"
    bits = f"aggregate(sequence(0, {BITS - 1}), 0L, (bits, bit) -> bits | if({wins}, 1L << bit, 0L))"
    return votes.select(*groups[:-1], expr(bits)).toDF(*keys, "fingerprint")


def hamming_similarity(first: Column, second: Column) -> Column:
    """The share of bits in which two fingerprints agree. Unrelated texts have about a half."""
    return 1 - bit_count(first.bitwiseXOR(second)) / BITS


def table_masks(radius: int, n_blocks: int) -> list[int]:
    """The key bits of each permuted table, as signed numbers.

    Fingerprints that differ in at most ``radius`` bits agree in all but ``radius`` blocks, so they share the key of
    the table that leads with those blocks.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            "there must be more blocks than the radius, and no more than there are bits"
        )
    masks = (
        sum(leading)
        for leading in combinations(_block_masks(n_blocks), n_blocks - radius)
    )
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def find_neighbours(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """For each distinct ``fingerprint``, all others within the Hamming ``radius``.

    Returns ``fingerprint`` and ``neighbours``, an array of the other's ``fingerprint``, its number of rows ``n_docs``
    and its smallest ``doc_id``. A long list comes in several rows, and no neighbour is listed twice. Copies are
    counted first and never paired. More blocks give longer keys and so smaller buckets, but more tables.

    What is shuffled is bounded per fingerprint and table. The comparisons grow with the square of a bucket's size,
    which at a wide radius is a fixed share of all fingerprints.
    """
    return _neighbours(_stage_distinct_fingerprints(fingerprints), radius, n_blocks)


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add two columns to a stored table of ``doc_id`` and ``fingerprint``, replacing any of those names.

    ``n_near`` is the number of other rows within the ``radius``, and ``first_near_id`` the smallest id among them and
    the row itself. Both are null for a null fingerprint.
    """
    classes = _stage_distinct_fingerprints(fingerprints)
    others = _neighbours(classes, radius, n_blocks).select(
        "fingerprint",
        aggregate(
            "neighbours.n_docs", lit(0).cast("long"), lambda total, n: total + n
        ).alias("n_docs"),
        array_min("neighbours.doc_id").alias("doc_id"),
    )
    totals = [
        (F.sum("n_docs") - 1).alias("n_near"),
        F.min("doc_id").alias("first_near_id"),
    ]
    summary = classes.table.unionByName(others).groupBy("fingerprint").agg(*totals)
    rows = fingerprints.drop("n_near", "first_near_id")
    joined = skew_join(
        rows, stage(summary, "fingerprint_neighbours").table, ["fingerprint"], "left"
    )
    return joined.select(
        *(rows[index] for index in range(len(rows.columns))), "n_near", "first_near_id"
    )


def _block_masks(n_blocks: int) -> list[int]:
    edges = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in pairwise(edges)]


def _top_bit(block: int) -> int:
    return 1 << block.bit_length() - 1


def _permuted_tables(radius: int, n_blocks: int) -> list[tuple[int, int]]:
    """Each table's name and mask. The name has the top bit of each block that its key skips on the way to its last."""

    def name(mask: int) -> int:
        return sum(
            _top_bit(block)
            for block in _block_masks(n_blocks)
            if block < mask and not block & mask
        )

    return [(name(mask % (1 << BITS)), mask) for mask in table_masks(radius, n_blocks)]


def _is_new_neighbour(own: Column, other: Column, radius: int, n_blocks: int) -> Column:
    """Whether two fingerprints in a bucket of ``table`` are neighbours, and share the key of no earlier table.

    For that they must differ in each block that the table skips. Adding ones carries a block's difference to its top.
    """
    difference = own.bitwiseXOR(other)
    ones = lit(
        sum(block - _top_bit(block) for block in _block_masks(n_blocks)[:-1])
    ).cast("long")
    carried = (difference.bitwiseAND(ones) + ones).bitwiseOR(difference)
    return (
        (bit_count(difference) <= radius)
        & (own != other)
        & (carried.bitwiseAND(col("table")) == col("table"))
    )


def _stage_distinct_fingerprints(fingerprints: DataFrame) -> StagedTable:
    classes = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("n_docs"), F.min("doc_id").alias("doc_id")
    )
    return stage(classes, "distinct_fingerprints")


def _matched_entries(classes: StagedTable, radius: int, n_blocks: int) -> DataFrame:
    """``key, table, fingerprint`` of the entries that have a new neighbour in their bucket, and of all in hot buckets.

    Nearly all comparisons fail, and here they do so in a compiled join that leaves the buckets where they are. Both
    ends of every link pass, so the entries that are left need only meet each other.
    """
    tables = _permuted_tables(radius, n_blocks)
    listed = ", ".join(
        f"struct({name}L AS table, {mask}L AS mask)" for name, mask in tables
    )
    cores = classes.table.sparkSession.sparkContext.defaultParallelism
    spread = classes.table.repartition(
        max(cores, classes.rows * len(tables) // ENTRIES_PER_TASK), "fingerprint"
    )
    entries = spread.selectExpr("fingerprint", f"inline(array({listed}))")
    entries = entries.selectExpr("fingerprint & mask AS key", "table", "fingerprint")
    is_hot = build_hot_key_condition(entries, ["key", "table"])
    ordinary = entries if is_hot is None else entries.where(~is_hot)
    buckets = ordinary.groupBy("key", "table").agg(
        collect_list("fingerprint").alias("bucket")
    )
    buckets = buckets.where("size(bucket) > 1")

    # The last strip of a bucket is filled up from its start.
    places = {
        f"other_{place}": expr(f"bucket[(start + {place}) % size(bucket)]")
        for place in range(STRIP_SIZE)
    }
    starts = buckets.withColumn(
        "start", expr(f"explode(sequence(0, size(bucket) - 1, {STRIP_SIZE}))")
    )
    strips = starts.select("key", "table", *places.values()).toDF(
        "strip_key", "strip_table", *places
    )
    probes = buckets.select("key", "table", explode("bucket").alias("fingerprint"))
    found = reduce(
        or_,
        (
            _is_new_neighbour(col("fingerprint"), col(name), radius, n_blocks)
            for name in places
        ),
    )
    matched = probes.join(
        strips.hint("merge"),
        expr("key = strip_key AND table = strip_table") & found,
        "left_semi",
    )
    return matched if is_hot is None else matched.union(entries.where(is_hot))


def _neighbours(classes: StagedTable, radius: int, n_blocks: int) -> DataFrame:
    matched = stage(_matched_entries(classes, radius, n_blocks), "matched_entries")
    shared = matched.table.groupBy("table", "key").agg(
        ceil(count("*") / TILE_SIZE).alias("n_tiles")
    )
    members = skew_join(matched.table, shared, ["table", "key"]).join(
        classes.table, "fingerprint"
    )
    members = members.withColumn("tile", pmod(xxhash64("fingerprint"), "n_tiles"))
    member = struct(*classes.table.columns)
    tiles = members.groupBy("table", "key", "n_tiles", "tile").agg(
        collect_list(member).alias("members")
    )
    tiles = stage(tiles, "fingerprint_tiles").table
    matched.discard()

    lane = col("tile") % MAX_LANES
    every_lane = explode(sequence(lit(0), least("n_tiles", lit(MAX_LANES)) - 1))
    cell = ["table", "key", "lane", "other"]
    probes = tiles.select("table", "key", lane, every_lane, "members.fingerprint").toDF(
        *cell, "own"
    )
    targets = tiles.select("table", "key", every_lane, lane, "members").toDF(
        *cell, "members"
    )
    meetings = probes.join(targets, cell)

    def search(own: Column) -> Column:
        neighbours = F.filter(
            "members",
            lambda other: _is_new_neighbour(
                own, other["fingerprint"], radius, n_blocks
            ),
        )
        return struct(own.alias("fingerprint"), neighbours.alias("neighbours"))

    searches = transform("own", search)
    return meetings.select(
        inline(F.filter(searches, lambda found: size(found["neighbours"]) > 0))
    )
