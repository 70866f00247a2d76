"""Find texts that share keys, check them in bounded tiles, and join links to groups.

Near-duplicate operators turn each distinct text into a set of hashes (known by one
64-bit ``node``) and a list of keys such that similar sets share a key. The three steps
here do the rest for any such operator:

``shared_keys``  links nodes that share a key, one link per node and key at most;
``components``   groups nodes that links connect;
``check_tiles``  compares the sets within each group exactly, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise import session

# Keys handled together by one task: about 30 MB of work arrays.
KEYS_PER_TASK = 500_000
# Text bytes of one tile; larger groups are compared as pairs of such tiles.
TILE_BYTES = 8 << 20
BITMAP_WORDS = 32
# Links handled by one task at least, once every core has a task.
LINKS_PER_TASK = 500_000
# Size of a table that may be sent to all tasks.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back: later steps read
    only the columns they need, and a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = session.scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take."""
    size = F.lit(32)
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        many = F.size(field.name) * 16 if kind == "array" else F.octet_length(field.name) if kind == "string" else F.lit(8)
        size = size + F.greatest(many, F.lit(8))
    return df.agg(F.sum(size)).first()[0] or 0


def join_known(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join texts to a table of facts about them. The facts are sent to all tasks where
    their measured size allows it; else both sides are shuffled."""
    return left.join(F.broadcast(right) if table_bytes(right) <= BROADCAST_BYTES else right, on, how)


def set_aside(docs: DataFrame, *results: str) -> DataFrame:
    """``docs`` with every column that is named like one of the ``results`` to come renamed
    to <name>_input, so that neither is lost."""
    return docs.withColumnsRenamed({c: f"{c}_input" for c in docs.columns if c.lower() in results})


def original_columns(result: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, also those that :func:`set_aside` renamed."""
    aside = {c: f"{c}_input" for c in columns if f"{c}_input" in result.columns and f"{c}_input" not in columns}
    return result.select(*(F.col(aside.get(c, c)).alias(c) for c in columns))


def _longs(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def long_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values``, of the given sizes, as a list column."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_longs(values)))


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys with their smallest node, and the links from it to the other nodes."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    centre = np.repeat(nodes[first], np.diff(np.append(first, len(keys))))
    apart = centre != nodes
    links = np.unique(np.stack([centre[apart], nodes[apart]]), axis=1) if apart.any() else np.zeros((2, 0), np.int64)
    return keys[first], nodes[first], links[0], links[1]


def shared_keys(df: DataFrame, node: str, keys: str) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes sharing a key.

    ``keys`` is an array of long. Each task first links the nodes it holds itself and
    passes on one node per key, so that a key shared by a third of all rows reaches its
    final task once per map task, not once per row. Null or empty keys give no link.
    """
    total = df.agg(F.sum(F.size(F.coalesce(keys, F.array().cast("array<bigint>"))))).first()[0] or 0
    parts = max(session.shuffle_partitions(df.sparkSession), total // KEYS_PER_TASK)
    schema = "part int, keys array<bigint>, nodes array<bigint>, a array<bigint>, b array<bigint>"

    def pack(keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        keys, nodes, a, b = _stars(keys, nodes)
        part = (keys.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part.astype(np.int64), minlength=parts)
        spread = np.diff(np.linspace(0, len(a), parts + 1).astype(np.int64))
        return pa.record_batch(
            [pa.array(np.arange(parts, dtype=np.int32)), long_lists(keys[order], sizes), long_lists(nodes[order], sizes), long_lists(a, spread), long_lists(b, spread)],
            ["part", "keys", "nodes", "a", "b"],
        )

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            lists, owners = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            held.append((lists.flatten().to_numpy(), np.repeat(owners, sizes)))
            count += len(held[-1][0])
            if count >= KEYS_PER_TASK:
                yield pack(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if count:
            yield pack(*map(np.concatenate, zip(*held)))

    def meet(table: pa.Table) -> pa.Table:
        get = lambda c: table.column(c).combine_chunks().flatten().to_numpy()
        _, _, a, b = _stars(get("keys"), get("nodes"))
        a, b = np.concatenate([a, get("a")]), np.concatenate([b, get("b")])
        return pa.table({"a": a, "b": b})

    rows = df.where(F.col(node).isNotNull()).select(F.col(keys).alias("keys"), F.col(node).alias("node"))
    packed = rows.mapInArrow(local, schema)
    return packed.groupBy("part").applyInArrow(meet, "a bigint, b bigint").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``): distributed union-find over undirected links.

    Each round every node joins the best node among itself and its neighbours, links
    are redrawn between the joined nodes, and nodes follow. "Best" alternates between
    most links (stars collapse at once) and a new random order (chains shrink by a
    constant share), so the number of rounds grows with the logarithm of the longest
    chain. Nodes without links to others are absent; a component is named by one of
    its nodes. Null ends are ignored.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    edges = edges.checkpoint()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    moved: DataFrame | None = None
    step, most = 0, 0
    while count := edges.count():
        # Links get fewer from round to round. Merging shuffle partitions to match keeps
        # late rounds from running thousands of tasks, each with files, for a few links.
        tasks = max(cores, count // LINKS_PER_TASK)
        most = max(most, tasks)
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a"))
        rank = F.xxhash64("b", F.lit(step))
        if step % 2 == 0:
            degree = both.groupBy("a").agg((-F.count("*")).alias("n")).coalesce(tasks)
            sized = both.join(degree.withColumnRenamed("a", "b"), "b").select("a", "b", "n").coalesce(tasks)
            own = degree.select("a", F.col("a").alias("b"), "n")
        else:
            sized = both.withColumn("n", F.lit(0).cast("long"))
            own = sized.select("a", F.col("a").alias("b"), "n")
        best = (
            sized.union(own)
            .groupBy("a").agg(F.min(F.struct("n", rank.alias("r"), "b")).alias("m"))
            .select(F.col("a").alias("node"), F.col("m.b").alias("component"))
            .coalesce(tasks).checkpoint()
        )
        to_a = best.select(F.col("node").alias("a"), F.col("component").alias("x"))
        to_b = best.select(F.col("node").alias("b"), F.col("component").alias("y"))
        edges = (
            edges.join(to_a, "a").coalesce(tasks).join(to_b, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        )
        if moved is None:
            moved = best
        else:
            step_to = best.select(F.col("node").alias("component"), F.col("component").alias("next"))
            moved = moved.join(step_to, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            ).coalesce(most)
        step += 1
    if moved is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return moved.checkpoint()


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    packed = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for start in range(0, len(sets), 1024):
        part = sets[start : start + 1024]
        bits = np.zeros((len(part), BITMAP_WORDS * 64), bool)
        for row, values in zip(bits, part):
            row[(values >> np.uint64(40)) % np.uint64(BITMAP_WORDS * 64)] = True
        packed[start : start + len(part)] = np.packbits(bits, axis=1).view(np.uint64)
    return packed


def links_in_tile(sets: list[np.ndarray], numerator: int, denominator: int) -> list[tuple[int, int]]:
    """Links that connect all sorted sets whose Jaccard similarity is at least the given
    ratio. Two sets already connected are not compared again; for the others, set sizes
    and then bit counts of hashed bitmaps bound the overlap from above, and only pairs
    that these bounds leave open are intersected."""
    found, label = [], np.arange(len(sets))
    sizes, bitmaps = np.array([len(s) for s in sets], np.int64), _bitmaps(sets)
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        both = sizes[rest] + sizes[i]
        # overlap / (both - overlap) >= ratio, with overlap <= smaller size
        rest, both = (x[np.minimum(sizes[rest], sizes[i]) * (numerator + denominator) >= numerator * both] for x in (rest, both))
        apart = np.bitwise_count(bitmaps[rest] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        rest = rest[(both - apart) * (numerator + denominator) >= 2 * numerator * both]
        for j in rest:
            if label[j] == label[i]:
                continue
            small, large = (sets[i], sets[j]) if sizes[i] <= sizes[j] else (sets[j], sets[i])
            at = np.searchsorted(large, small)
            overlap = int((large[np.minimum(at, len(large) - 1)] == small).sum())
            if overlap * denominator >= numerator * (len(small) + len(large) - overlap):
                found.append((i, int(j)))
                label[label == label[j]] = label[i]
    return found


def deal_tiles(members: DataFrame) -> DataFrame:
    """``tile``, ``i``, ``j``, ``text`` and ``bin``: the texts of every two blocks of a tile
    that are to be compared, in bins of a few blocks each."""
    length = F.octet_length("text") + 64
    blocks = members.groupBy("tile").agg(F.sum(length).alias("size")).withColumn("blocks", F.ceil(F.col("size") / TILE_BYTES).cast("int"))
    # Each text is copied once for every other block of its tile.
    copied = blocks.agg(F.sum(F.col("size") * F.greatest(F.col("blocks") - 1, F.lit(1)))).first()[0] or 0
    bins = max(session.shuffle_partitions(members.sparkSession), 2 * copied // TILE_BYTES)
    mine = F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != F.col("mine")) | (F.col("blocks") == 1))
    return (
        members.join(blocks.drop("size"), "tile").withColumn("mine", mine).withColumn("other", F.explode(others))
        .select("tile", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "text")
        .withColumn("bin", F.pmod(F.xxhash64("tile", "i", "j"), F.lit(bins)))
    )


def check_tiles(
    members: DataFrame,
    read_sets: Callable[[pa.Array], tuple[list[np.ndarray], np.ndarray]],
    numerator: int,
    denominator: int,
) -> DataFrame:
    """Links (``a``, ``b``) between similar texts of one ``tile``; ``members`` has the
    columns ``tile`` and ``text``, each distinct text once per tile.

    A tile of more than TILE_BYTES is dealt into blocks, and every two blocks are
    compared in a task of their own: no pair is missed and no task holds a whole large
    group. ``read_sets`` gives each text's sorted distinct hashes and its node.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("i", "ascending"), ("j", "ascending")])
        key = np.stack([table.column(c).to_numpy() for c in ("tile", "i", "j")])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        texts = table.column("text")
        for start, end in zip([0, *cuts], [*cuts, table.num_rows]):
            if end - start > 1:
                sets, nodes = read_sets(texts.slice(start, end - start))
                pairs = np.array(links_in_tile(sets, numerator, denominator), np.int64).reshape(-1, 2)
                a.append(nodes[pairs[:, 0]])
                b.append(nodes[pairs[:, 1]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    # The number of tasks is given: comparing takes far longer than the texts' size suggests,
    # by which Spark would merge them into a few.
    tasks = session.shuffle_partitions(members.sparkSession)
    return deal_tiles(members).repartition(tasks, "bin").groupBy("bin").applyInArrow(compare, "a bigint, b bigint")
