"""Groups of near-identical documents by consistent weighted sampling.

A document is a weighted set of its five-word shingles. A shingle weighs its number of
occurrences, times up to 1.05 the rarer it is in the corpus. Improved consistent weighted sampling
draws 64 samples per document, of which two documents share as many, on average, as their
weighted Jaccard similarity says. Documents that agree on four samples in a row (one of 16 bands) are
candidates, and a pair is linked only if the similarity of the whole texts is 0.8 or more.

Equal texts are one node from the start. Within a band's bucket, nodes are first compared with two
leaders instead of with each other, which joins the copies of one text into one group at a few
comparisons each. In buckets that still hold several groups, texts of different groups are then compared
in blocks of bounded size. No bucket is capped, and no table of pairs is built but that of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notice_lake.llm.components import components
from notice_lake.llm.shared import stored
from notice_lake.llm.words import hash_words, mix, run_hashes, split_words, text_slices
from notice_lake.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
SAMPLES, ROWS = 64, 4
#: Shared samples below which a pair isn't compared by text: three and a half standard deviations under 0.8.
LEAST_SHARED = 40
#: Document frequencies are kept by hashed shingle in a table of this fixed size.
BUCKETS = 1 << 20
#: How much more the rarest shingle weighs than one in every document.
RARITY = 0.05
#: Leaders that every bucket's nodes are compared with before blocks.
LEADERS = 2
#: Bytes of text in one block, on average; one text is never cut.
BLOCK_BYTES = 1_000_000

_ID_BITS = np.uint64(40)


def _random_tables() -> tuple[np.ndarray, np.ndarray]:
    """-log of 65,536 uniform steps, and 4,096 quantile steps of the gamma distribution with shape 2."""
    uniform = -np.log((np.arange(65536) + 0.5) / 65536)
    grid = np.linspace(1e-4, 20, 400_000)
    share = 1 - (1 + grid) * np.exp(-grid)
    return uniform.astype(np.float32), np.interp((np.arange(4096) + 0.5) / 4096, share, grid).astype(np.float32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle id of 40 bits, occurrences) of every distinct shingle, by document.

    A text of fewer than five words, but not none, is one shingle.
    """
    starts, codes, words = split_words(texts)
    hashes = hash_words(words)[codes]
    lengths = np.diff(starts)
    runs = run_hashes(hashes, SHINGLE)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    inside = doc[: len(runs)] == doc[SHINGLE - 1 :] if len(runs) else np.empty(0, bool)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
    whole = [mix(hashes[starts[n] : starts[n + 1]].cumsum()[-1:] + mix(hashes[starts[n] : starts[n] + 1]))[0] for n in short]
    ids = np.concatenate((runs[inside], np.array(whole, np.uint64))) >> (np.uint64(64) - _ID_BITS)
    owner = np.concatenate((doc[: len(runs)][inside], short)).astype(np.uint64)
    both, count = np.unique(owner << _ID_BITS | ids, return_counts=True)
    return (both >> _ID_BITS).astype(np.int64), both & np.uint64((1 << 40) - 1), count


def _rarity(docs: DataFrame) -> np.ndarray:
    """Weight factor by hashed shingle, from 1 to 1.05, from document counts over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        total = 0
        for whole in batches:
            for batch in text_slices(whole, "text"):
                _, ids, _ = shingles(batch["text"])
                found += np.bincount((ids % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                total += len(batch)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used], pa.int32()), pa.array([total, *found[used]], pa.int64())], ["bucket", "count"])

    table = docs.select("text").mapInArrow(count, "bucket int, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    bucket, number = table["bucket"].to_numpy(), table["count"].to_numpy()
    total = max(1, int(number[bucket < 0].sum()))
    counts = np.ones(BUCKETS)
    counts[bucket[bucket >= 0]] = number[bucket >= 0]
    return (1 + RARITY * np.clip(np.log((total + 1) / counts) / np.log(total + 1), 0, 1)).astype(np.float32)


def sample(doc: np.ndarray, ids: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Consistent samples of weighted sets: a row of 64 integers for each of ``size`` documents; 0 without shingles."""
    uniform, gamma = _random_tables()
    out = np.zeros((size, SAMPLES), np.int32)
    if not len(doc):
        return out
    first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    present = doc[first]
    log_weight = np.log(weights).astype(np.float32)
    seeds = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    spread = mix(ids)
    # Blocks of whole documents that stay in the processor's cache.
    edges = np.searchsorted(first, np.arange(0, len(doc) + 32768, 32768))
    edges = np.unique(np.append(edges, len(first)))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        start, stop = first[low], first[high] if high < len(first) else len(doc)
        block, weight, heads = spread[start:stop], log_weight[start:stop], first[low:high] - start
        for n, seed in enumerate(seeds):
            bits = block * seed
            bits ^= bits >> np.uint64(31)
            bits *= np.uint64(0x94D049BB133111EB)
            r = gamma[(bits >> np.uint64(20)) & np.uint64(4095)]
            beta = ((bits >> np.uint64(32)) & np.uint64(4095)).astype(np.float32) / np.float32(4096)
            c = np.log(uniform[bits >> np.uint64(48)] + uniform[(bits >> np.uint64(4)) & np.uint64(65535)])
            c -= r * (np.floor(weight / r + beta) - beta + np.float32(1))
            out[present[low:high], n] = np.minimum.reduceat(c, heads).view(np.int32)
    return out


def _bands(samples: np.ndarray) -> np.ndarray:
    """One key per band of four samples."""
    keys = np.zeros((len(samples), SAMPLES // ROWS), np.uint64) + np.arange(SAMPLES // ROWS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + samples[:, row::ROWS].astype(np.uint32))
    return keys.view(np.int64)


def similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 where one has no words."""
    sides = []
    for texts in (left, right):
        doc, ids, count = shingles(texts)
        sides.append((doc, doc.astype(np.uint64) << _ID_BITS | ids, count * rarity[(ids % np.uint64(BUCKETS)).astype(np.int64)]))
    (doc, a, wa), (other, b, wb) = sides
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.bincount(doc[at], np.minimum(wa[at], wb[to]), len(left))
    total = np.bincount(doc, wa, len(left)) + np.bincount(other, wb, len(left)) - both
    return both / np.maximum(total, 1e-9)


def _linked(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """The (a, b) pairs whose texts are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "left", 2_000_000):
                close = similarities(batch["left"], batch["right"], rarity.value) >= SIMILARITY
                yield batch.select(["a", "b"]).filter(pa.array(close))

    left = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    right = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    return pairs.join(left, "b").join(right, "a").select("a", "b", "left", "right").mapInArrow(verify, "a binary, b binary")


def joining_pairs(texts: pa.Array, roots: np.ndarray, left: np.ndarray, right: np.ndarray, rarity: np.ndarray) -> list[tuple[int, int]]:
    """Links between a text of ``left`` and one of ``right`` (places in ``texts``), as many as join the groups that links join.

    ``roots`` numbers each text's group. Texts already joined, by these links too, are not linked again.
    """
    doc, ids, count = shingles(texts)
    weights = count * rarity[(ids % np.uint64(BUCKETS)).astype(np.int64)]
    terms, codes = np.unique(ids, return_inverse=True)
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
    totals = np.bincount(doc, weights, len(texts))
    right = right[np.diff(bounds)[right] > 0]
    if not len(right):
        return []
    places = np.concatenate([np.arange(bounds[n], bounds[n + 1]) for n in right])
    heads = np.concatenate(([0], np.cumsum(np.diff(bounds)[right])))[:-1]
    others, other_weights = codes[places], weights[places]
    roots, own, out = roots.copy(), np.zeros(len(terms)), []
    for n in left:
        if (roots[right] == roots[n]).all():
            continue
        mine = slice(bounds[n], bounds[n + 1])
        own[codes[mine]] = weights[mine]
        both = np.add.reduceat(np.minimum(own[others], other_weights), heads)
        own[codes[mine]] = 0
        close = right[both >= SIMILARITY * (totals[n] + totals[right] - both)]
        for other in close:
            if roots[other] != roots[n]:
                out.append((int(n), int(other)))
                roots[roots == roots[other]] = roots[n]
    return out


def _block_links(active: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """(a, b) links that join groups within the buckets of ``active`` (bucket, node, root).

    A bucket's largest group and its other nodes are dealt into blocks. Every two blocks meet in one cell,
    except two of the largest group, which have nothing to join.
    """
    sized = active.join(texts.select("node", F.octet_length("text").cast("long").alias("bytes")), "node")
    groups = sized.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"))
    blocks = lambda size: F.ceil(size / F.lit(BLOCK_BYTES)).cast("int")
    plan = (groups.groupBy("bucket").agg(F.max(F.struct("bytes", "root")).alias("main"), F.sum("bytes").alias("bytes"))
            .select("bucket", F.col("main.root").alias("main"), blocks(F.col("main.bytes")).alias("first"),
                    blocks(F.col("bytes") - F.col("main.bytes")).alias("rest")))
    spread = F.xxhash64("node")
    block = F.when(F.col("root") == F.col("main"), F.pmod(spread, "first")).otherwise(F.col("first") + F.pmod(spread, "rest")).cast("int")
    cell = lambda low, high, side: F.struct(low.alias("low"), high.alias("high"), F.lit(side).alias("is_left"))
    here = F.col("block")
    as_left = F.transform(F.sequence(F.greatest("block", "first"), F.col("first") + F.col("rest") - 1), lambda other: cell(here, other, True))
    as_right = F.when(here >= F.col("first"), F.transform(F.sequence(F.lit(0), here), lambda other: cell(other, here, False)))
    cells = (active.join(plan, "bucket").withColumn("block", block)
             .select("bucket", "node", "root", F.explode(F.concat(as_left, F.coalesce(as_right, F.array().cast(
                 "array<struct<low:int,high:int,is_left:boolean>>")))).alias("cell"))
             .select("bucket", "node", "root", "cell.*").join(texts, "node"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        is_left = rows["is_left"].to_numpy()
        roots = rows["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        pairs = joining_pairs(rows["text"].combine_chunks(), roots, np.flatnonzero(is_left), np.flatnonzero(~is_left), rarity.value)
        nodes = rows["node"]
        return pa.table({name: nodes.take(pa.array([pair[side] for pair in pairs], pa.int64())) for side, name in enumerate("ab")})

    return cells.groupBy("bucket", "low", "high").applyInArrow(compare, "a binary, b binary")


def _roots(docs: DataFrame) -> DataFrame:
    """(node, root) of every text of ``docs`` (node, text) that is linked to a different one."""
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(_rarity(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                doc, ids, count = shingles(batch["text"])
                samples = sample(doc, ids, count * rarity.value[(ids % np.uint64(BUCKETS)).astype(np.int64)], len(batch))
                filled = np.unique(doc)
                rows = [pa.FixedSizeListArray.from_arrays(pa.array(part[filled].ravel()), part.shape[1]).cast(pa.list_(kind))
                        for part, kind in ((samples, pa.int32()), (_bands(samples), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(filled)), *rows], ["node", "samples", "bands"])

    signed = stored(docs.mapInArrow(sign, "node binary, samples array<int>, bands array<long>")
                    .groupBy("node").agg(F.min(F.struct("samples", "bands")).alias("s")).select("node", "s.samples", "s.bands"))
    every = signed.select("node", F.explode("bands").alias("bucket"))
    shared = every.groupBy("bucket").count().where("count > 1").select("bucket")
    rows = stored(every.join(shared, "bucket"))
    samples = stored(signed.select("node", "samples").join(rows.select("node").distinct(), "node"))
    texts = stored(docs.join(samples.select("node"), "node").groupBy("node").agg(F.min("text").alias("text")))

    roots = spark.createDataFrame([], "node binary, root binary")
    found, active = None, rows.withColumn("root", F.col("node"))
    for turn in range(LEADERS):
        # The first leader is the bucket's smallest node, which is the same in many bands; the next differs by band.
        rank = F.struct(F.xxhash64("node", "bucket") if turn else F.lit(0), "node", "root")
        chosen = stored(active.groupBy("bucket").agg(F.min(rank).alias("a")).select("bucket", "a.node", "a.root"))
        a, b = chosen.alias("a"), active.alias("b")
        pairs = (a.join(b, "bucket").where("a.root <> b.root")
                 .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
        first, second = (samples.select(F.col("node").alias(c), F.col("samples").alias(f"of_{c}")) for c in "ab")
        same = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, one: total + one)
        close = pairs.join(first, "a").join(second, "b").where(same >= LEAST_SHARED).select("a", "b")
        links = stored(_linked(close, texts, rarity))
        found = links if found is None else found.union(links)
        roots = components(found)
        # A leader has met its whole bucket, and a bucket of one group is settled.
        left = (active.select("bucket", "node").join(chosen, ["bucket", "node"], "left_anti").join(roots, "node", "left")
                .select("bucket", "node", F.coalesce("root", "node").alias("root")))
        left = stored(left)
        open_buckets = left.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket")
        active = stored(left.join(open_buckets, "bucket"))
        if active.isEmpty():
            return roots
    return components(found.union(stored(_block_links(active, texts, rarity))))


def _nodes(text: str):
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return F.unhex(F.md5(body.cast("binary"))), body


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``group_id``: the smallest ``key`` among all documents linked to this one.

    Equal texts are always in one group, except that texts without words stay alone. A document
    that resembles no other has its own key, and one without a key, in a group without keys, has none.
    An input column named ``group_id`` is replaced.
    """
    ship_package(docs.sparkSession)
    node, body = _nodes(text)
    nodes = docs.select(node.alias("node"), body.alias("text"))
    roots = _roots(nodes)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "group_id"]
    blank = ~body.rlike(r"[^ \t-\r]")
    keys = (docs.where(~blank).select(node.alias("node"), F.col(f"`{key}`").alias("id")).groupBy("node").agg(F.min("id").alias("id"))
            .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    keys = stored(keys)
    smallest = keys.groupBy("root").agg(F.min("id").alias("smallest"))
    groups = keys.join(smallest, "root").select("node", "smallest")
    rows = docs.select(F.struct(*kept).alias("row"), node.alias("node"), F.col(f"`{key}`").alias("own"))
    return rows.join(groups, "node", "left").select("row.*", F.coalesce("smallest", "own").alias("group_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``key``. Texts without words all stay."""
    ship_package(docs.sparkSession)
    node, body = _nodes(text)
    roots = _roots(docs.select(node.alias("node"), body.alias("text")))
    ids = docs.select(node.alias("node"), F.col(f"`{key}`").alias("id")).groupBy("node").agg(F.min("id").alias("id"))
    # Rows without a key come last.
    member = stored(roots.join(ids, "node").select("node", "root", F.struct(F.col("id").isNull().alias("none"), "id", "node").alias("rank")))
    best = member.groupBy("root").agg(F.min("rank").alias("best"))
    dropped = member.join(best, "root").where("rank.node <> best.node").select("node")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    blank = ~body.rlike(r"[^ \t-\r]")
    order = Window.partitionBy("node").orderBy(F.col("id").asc_nulls_last())
    single = (docs.where(~blank).select(row, node.alias("node"), F.col(f"`{key}`").alias("id"))
              .withColumn("n", F.row_number().over(order)).where("n = 1").join(dropped, "node", "left_anti").select("row.*"))
    return single.unionByName(docs.where(blank))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its group of near copies."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "group_id")
