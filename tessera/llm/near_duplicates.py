"""Groups of near-duplicate documents: MinHash, banding and sequential Bayesian verification.

Documents are linked when their sets of word shingles have a Jaccard similarity
of at least ``threshold``; a group is everything reachable over links.

1. Each text becomes a set of hashed shingles.  Texts with equal sets form one
   class, and only classes take part from here on.
2. MinHash values are banded.  Classes that share a band with another one are
   looked up again, and only their signatures and sets are kept.  Members of a
   bucket (classes with an equal band) are compared with a few pivots of the
   bucket, so a bucket of any size yields a number of pairs in proportion to it.
3. The signatures of a pair are compared batch by batch; the pair is given up as
   soon as the posterior probability of reaching the threshold falls below
   ``MISS``.  Surviving pairs are confirmed on their full shingle sets.
4. Links are joined to groups.  In buckets that still hold several groups,
   members outside the group of the first pivot are compared with all others.
   Tasks do this for two chunks of a bucket at a time, with the same test and
   confirmation, and return one link for each member and group it belongs to.

Edge cases: null and blank texts have no shingles and link with nothing; a text
of fewer words than a shingle is one shingle.  Rows without an id are compared
but can't name a group.  Rows that repeat an id are separate rows of one
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import SPACE_WORDS, Block, blocks, mix, packed, small_batches, span_hashes, split_words
from tessera.llm.bitmaps import possibly_in
from tessera.session import checkpointed, stored
from tessera.sources import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 40, 6
SIGNATURE = 256
BATCH = 32
MISS = 1e-6
PIVOTS = 4
# Buckets are compared in chunks of about so many members, or shingles if these are more.
CHUNK, CHUNK_SHINGLES = 1024, 1 << 20
# Texts that a task hashes at once; the arrays made from them take many times as much.
HASHED_BYTES = 1 << 18
# Links that a task joins to groups at a time.
LINKS = 1 << 20

_DRAW = np.random.default_rng(20210607)
_FACTORS = _DRAW.integers(0, 1 << 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _DRAW.integers(0, 1 << 32, SIGNATURE, dtype=np.uint32)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingles of all texts in a block, ascending per text, and their bounds."""
    words, lowered = split_words(block.data, block.offsets, SPACE_WORDS)
    hashes = span_hashes(lowered, words.start, words.end)
    lengths = np.diff(words.first)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(block)), counts)
    first = np.repeat(words.first[:-1] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(len(owner))
    last = words.first[1:][owner]
    rolled = np.zeros(len(owner), np.uint64)
    for step in range(size):
        at = first + step
        inside = at < last
        rolled = np.where(inside, mix(rolled * np.uint64(3) + hashes[np.minimum(at, len(hashes) - 1)]), rolled)
    tagged = np.unique((rolled >> np.uint64(16)) | (owner.astype(np.uint64) << np.uint64(48)))
    bounds = np.searchsorted(tagged, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(48))
    return tagged & np.uint64((1 << 48) - 1), bounds


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of one set."""
    short = (shingles ^ (shingles >> np.uint64(16))).astype(np.uint32)
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at:at + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def set_classes(bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets get equal names."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(mix(shingles + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def documents_by_class(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, version, n_shingles, class, bands)`` for each row; ``version`` names the text, the class is null without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=HASHED_BYTES):
            shingles, bounds = shingle_sets(block, size)
            counts = np.diff(bounds)
            bands = [band_keys(signature(shingles[a:b])) if b > a else None for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("version"), pa.array(counts),
                 pa.array(set_classes(bounds, shingles), mask=counts == 0), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "version", "n_shingles", "class", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, "doc_id long, version long, n_shingles long, class long, bands array<long>")


def crowded_bands(known: DataFrame) -> DataFrame:
    """``(band, class, n_shingles)`` for each class in a bucket with others."""
    banded = known.select("class", "n_shingles", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                    .filter("low != high").select("band"), "shared-bands")
    return possibly_in(banded, "band", shared).join(shared, "band", "left_semi").distinct()


def class_details(classes: DataFrame, docs: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """``(class, signature, bands, shingles)`` of each of the ``classes``, from the text of one member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=HASHED_BYTES):
            shingles, bounds = shingle_sets(block, size)
            signatures = [signature(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_classes(bounds, shingles)),
                 pa.array([x.astype(np.uint8).tobytes() for x in signatures], pa.binary()),
                 pa.array([band_keys(x) for x in signatures], pa.list_(pa.int64())), packed(shingles, bounds)],
                ["class", "signature", "bands", "shingles"])

    # Ids can be missing, so a text is found by its id and its hash.
    member = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col("version").alias("of"))
    chosen = stored(known.select("class", member.alias("member")).join(classes, "class", "left_semi")
                    .groupBy("class").agg(F.min("member").alias("member")).select("member.id", "member.of"), "class-members")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    found = possibly_in(texts, "version", chosen.select("of")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left_semi")
    return found.dropDuplicates(["doc_id", "version"]).select("text").mapInArrow(
        run, "class long, signature binary, bands array<long>, shingles binary")


def fewest_matches(threshold: float, miss: float) -> np.ndarray:
    """For each number of batches: matches below which a pair is given up.

    With a uniform prior, ``m`` matches among ``n`` values leave a Beta(m + 1,
    n - m + 1) posterior for the share of matches.  Values are kept to a byte,
    so unrelated sets match in one of 256.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above = grid >= threshold + (1 - threshold) / 256
    least = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weights = np.exp(logs - logs.max(axis=1, keepdims=True))
        least.append(int(np.argmax(weights[:, above].sum(axis=1) / weights.sum(axis=1) >= miss)))
    return np.array(least)


def plausible(left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Indices of the pairs of signatures that stay plausible after every batch."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for number, fewest in enumerate(least):
        part = slice(number * BATCH, (number + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        stay = matches >= fewest
        alive, matches = alive[stay], matches[stay]
    return alive


def plausible_pairs(pairs: DataFrame, details: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` that the sequential test doesn't give up."""
    least = fewest_matches(threshold, MISS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SIGNATURE)
                               for c in ("left", "right"))
                yield batch.select(["a", "b"]).take(pa.array(plausible(left, right, least)))

    signatures = details.select("class", "signature")
    sided = pairs.join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
    return sided.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def similar(shared: np.ndarray | int, left: int, right: np.ndarray | int, threshold: float) -> np.ndarray | bool:
    """Whether sets of these sizes with so many shared shingles reach the threshold."""
    return shared >= threshold * (left + right - shared) - 1e-9


def confirmed(pairs: DataFrame, details: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                same.append(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), threshold))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    sets = details.select("class", "shingles")
    sided = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return sided.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked number with the smallest one reachable over these links, if that is another."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], low)
        root = root[root]
        if (root == before).all():
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[moved], nodes[root[moved]]


def join_within_tasks(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that hold the same numbers together, at most one for each number in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("a", "b")])
            count += batch.num_rows
            if count >= LINKS:
                held = [smallest_linked(*map(np.concatenate, zip(*held)))]
                count = 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_linked(*map(np.concatenate, zip(*held)))], ["a", "b"])

    return links.select("a", "b").distinct().mapInArrow(run, "a long, b long")


def join_groups(links: DataFrame) -> DataFrame:
    """``(class, group)``: the smallest class reachable over links, for every linked class but the smallest itself.

    Tasks first join the links they hold.  Where groups reach over several tasks,
    each round links the neighbours of a node to the smallest of them, first the
    larger ones and then the smaller ones, until every group is a star.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if larger:
            both = both.union(both.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                least.select("a", F.col("low").alias("b")))
        return moved.filter("a != b").distinct()

    def is_star(edges: DataFrame) -> bool:
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
        ups = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.count("*").alias("n"))
        return ups.filter("ups > 1 or (ups = 1 and n > 1)").isEmpty()

    edges = checkpointed(join_within_tasks(links))
    while not is_star(edges):
        edges = checkpointed(join_within_tasks(star(star(edges, True), False)))
    return edges.toDF("class", "group")


def divided_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``(band, class, group, cells)``: members still to be compared in buckets that the pivots left divided.

    Such a bucket is cut into chunks, and each cell of ``(row, column, role)`` is for
    two of them: members of one chunk (role 1) meet outsiders of the other (role 2).
    """
    placed = buckets.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    main = placed.filter("class = pivots[0]").select("band", F.col("group").alias("main")).distinct()
    placed = placed.join(main, "band").withColumn("outsider", F.expr("group != main and not array_contains(pivots, class)"))
    rows = (placed.join(placed.filter("outsider").select("band").distinct(), "band", "left_semi")
            .filter("outsider or not array_contains(pivots, class)"))
    parts = F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n_shingles") / CHUNK_SHINGLES))
    chunks = rows.join(rows.groupBy("band").agg(parts.alias("parts")), "band").withColumn("part", F.pmod(F.xxhash64("class"), "parts"))
    cells = F.expr("""concat(
        transform(sequence(0, parts - 1), i -> struct(i as row, part as column, if(outsider and i = part, 3, 1) as role)),
        transform(filter(sequence(0, parts - 1), i -> outsider and i != part), i -> struct(part as row, i as column, 2 as role)))""")
    return chunks.select("band", "class", "group", cells.alias("cells"))


def links_across(rows: DataFrame, details: DataFrame, threshold: float) -> DataFrame:
    """Links between groups in divided buckets, one for each outsider of a cell and group it is linked to."""
    least = fewest_matches(threshold, MISS)

    def run(cell: pa.Table) -> pa.Table:
        band, names, group = cell["band"][0].as_py(), cell["class"].to_numpy(), cell["group"].to_numpy()
        values = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        bands = np.array(cell["bands"].to_pylist())
        sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"].to_pylist()]
        roles = cell["role"].to_numpy()
        members, found = np.flatnonzero(roles & 1), []
        for one in np.flatnonzero(roles & 2):
            # A pair that shares several buckets is compared in the first of them.
            same = bands[members] == bands[one]
            first = bands[members, same.argmax(axis=1)]
            other = members[same.any(axis=1) & (first == band) & (group[members] != group[one])]
            other = other[plausible(np.broadcast_to(values[one], (len(other), SIGNATURE)), values[other], least)]
            if not len(other):
                continue
            own, sizes = sets[one], np.array([len(sets[i]) for i in other])
            flat = np.concatenate([sets[i] for i in other])
            hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
            shared = np.add.reduceat(hit.astype(np.int64), np.r_[0, np.cumsum(sizes)[:-1]])
            other = other[similar(shared, len(own), sizes, threshold)]
            found += [(names[one], names[i]) for i in other[np.unique(group[other], return_index=True)[1]]]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    full = rows.join(details, "class").withColumn("cell", F.explode("cells"))
    return (full.select("band", "class", "group", "signature", "bands", "shingles", "cell.*").groupBy("band", "row", "column")
            .applyInArrow(run, "a long, b long"))


def linked_classes(docs: DataFrame, known: DataFrame, size: int, threshold: float) -> DataFrame:
    """``(class, group)`` of all classes with links, from the stored classes ``known``."""
    crowded = stored(crowded_bands(known), "crowded-bands")
    random_pivots = [F.min_by("class", F.xxhash64("class", F.lit(i))) for i in range(PIVOTS)]
    buckets = stored(crowded.join(crowded.groupBy("band").agg(F.array(*random_pivots).alias("pivots")), "band"), "buckets")
    details = stored(class_details(crowded.select("class").distinct(), docs, known, size), "class-details")

    pairs = (buckets.select("class", F.explode("pivots").alias("pivot")).filter("class != pivot")
             .select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b")).distinct())
    links = stored(confirmed(stored(plausible_pairs(pairs, details, threshold), "likely-pairs"), details, threshold), "links")
    groups = join_groups(links)
    divided = stored(divided_buckets(buckets, groups), "divided-buckets")
    if divided.isEmpty():
        return groups
    return join_groups(groups.toDF("a", "b").union(links_across(divided, details, threshold)))


def group_documents(docs: DataFrame, size: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row; the component is its smallest document id."""
    with small_batches(docs.sparkSession):
        members = stored(documents_by_class(docs, size), "shingle-classes")
        groups = linked_classes(docs, members.filter("class is not null"), size, threshold)

    slim = members.select("doc_id", "n_shingles", "class")
    named = slim.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    named = named.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    lowest = named.groupBy("group").agg(F.min("least").alias("component_id"))
    labelled = named.join(lowest, "group").select("class", "component_id")
    return slim.join(labelled, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles; the smallest id of each group is kept."""
    grouped = group_documents(read_table(spark, data_dir, "documents"), size=2)
    return grouped.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
