"""Link documents whose sets of word n-grams are nearly equal (n-gram Jaccard join).

A document is left out at once if too many of its n-grams stand in no other document. Only 40
bits of a hash are sent to find that out: n-grams that agree in them count as the same here, so
a few documents more are compared and none is left out wrongly.

The sets of linked documents differ in few n-grams. Cutting the range of n-gram hashes into more
parts than two such sets may differ in leaves at least one part the same in both, so sets
that agree on no part are never compared. Sets that do, directly or through others, form a
block, and each block is joined in a prefix tree: its sets, in one global order of n-grams,
are visited as the tree's paths. The overlaps with all other sets are kept along the path,
shared by the sets below, and a subtree is left out when even its remaining n-grams can't
lift any overlap to the threshold, or when all that could be linked is linked already.

Sets are compared whole and no candidates are dropped. Equal sets are compared once. A block
with more than ``BLOCK`` n-grams is cut into chunks, and each pair of chunks is a task of its
own, so no task holds more than two chunks.

Documents with fewer words than an n-gram have their whole word sequence as one n-gram. Null
and empty texts have an empty set and are linked with nothing. Rows that repeat a doc_id
count as one document with several sets. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm import chunks, exchange
from listenlake.llm.components import components
from listenlake.llm.line_dedup import row_key
from listenlake.llm.stored import stored
from listenlake.llm.text_arrays import WHITE_SPACE, Texts, grams, mix, signed, slices
from listenlake.sources.tables import read_table

BLOCK = 3_000_000
#: Sets of one size class have at most this many times the n-grams of the smallest.
CLASS_WIDTH = 1.25
#: Text in a chunk; a task holds several numbers for each of its n-grams.
CHUNK_BYTES = 10 << 20
#: The part of a hash that is sent to find out whether an n-gram stands in other documents.
ROUGH = np.uint64((1 << 64) - (1 << 24))


def ngram_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, one after the other, and where each text's begin."""
    starts, ends = texts.spans(WHITE_SPACE)
    words, firsts = texts.hashes(starts, ends), texts.per_text(starts)
    at, hashes = grams(words, firsts, n)
    bounds = np.searchsorted(at, firsts)
    sets = []
    for text in range(len(texts)):
        own = hashes[bounds[text] : bounds[text + 1]]
        if not len(own) and firsts[text + 1] > firsts[text]:
            few = words[firsts[text] : firsts[text + 1]]
            own = grams(few, np.array([0, len(few)]), len(few))[1]
        own = np.sort(own)
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def chunk_sets(docs: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram sets of all texts of a chunk, as `ngram_sets` gives them."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, texts in slices(docs.column(1), lower=True):
        own, firsts = ngram_sets(texts, n)
        hashes.append(own)
        sizes.append(np.diff(firsts))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def ask_about(parts: int, chunk: int, hashes: np.ndarray) -> pa.RecordBatch:
    """What a chunk asks about the n-grams of its sets, and which of them several of its own sets hold."""
    keys = hashes & ROUGH
    order, begins, often = chunks.groups(keys)
    return chunks.asked(parts, chunk, keys[order[begins]], often > 1)


def set_keys(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A hash for each set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]])


def spare_parts(parts: int, size: float) -> int:
    """How many parts to add so that hardly any set of this size leaves more than those empty."""
    for deviations in (4, 3, 2, 1):
        for spare in range(parts + 1):
            empty = (parts + spare) * np.exp(-size / (parts + spare))
            if parts > 1 and spare >= empty + deviations * np.sqrt(empty):
                return spare
    return 0 if parts == 1 else 1


def size_class(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(class, parts, empty parts to spare) under which a set of this size is looked up.

    Two linked sets always share the class of the larger one.
    """
    found, low, number = [], 1, 0
    while low <= size or 100 * size >= percent * low:
        high = max(low + 1, int(low * CLASS_WIDTH))
        if size < high:
            differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
            spare = spare_parts(differ + 1, low * percent / 100)
            found.append((number, differ + 1 + spare, spare))
        low, number = high, number + 1
    return found


def signatures(hashes: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of every set, with the number of the set each belongs to."""
    sizes = np.diff(firsts)
    classes = {size: size_class(size, percent) for size in np.unique(sizes[sizes > 0]).tolist()}
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    spread = mix(hashes + np.uint64(1))
    for which in range(max(map(len, classes.values()), default=0)):
        chosen = np.array([classes[s][which] if s and which < len(classes[s]) else (0, 0, 0) for s in sizes.tolist()], dtype=np.int64).reshape(-1, 3)
        number, parts, spare = chosen[:, 0], chosen[:, 1], chosen[:, 2]
        owner = np.repeat(np.arange(len(sizes)), np.where(parts > 0, sizes, 0))
        if not len(owner):
            continue
        member = np.repeat(parts > 0, sizes)
        part = ((hashes[member] >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        owner, part = owner[begins], part[begins]
        content = np.add.reduceat(spread[member], begins)
        # A set with more empty parts than it can spare is looked up by them, too.
        full = np.bincount(owner, minlength=len(sizes))
        for text in np.flatnonzero((parts > 0) & (parts - full > spare)):
            empty = np.setdiff1d(np.arange(parts[text], dtype=np.uint64), part[owner == text])
            owner, part = np.append(owner, np.full(len(empty), text)), np.append(part, empty)
            content = np.append(content, np.zeros(len(empty), np.uint64))
        place = number[owner].astype(np.uint64) * np.uint64(1 << 32) + part
        keys.append(mix(content + mix(place + np.uint64(7))))
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a block that belong together: a spanning forest of the similarity graph.

    `sets` may lack n-grams that no other set has; `sizes` are the whole sizes.
    """
    tokens, inverse, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = often[inverse] > 1
    left = np.bincount(owner[shared], minlength=len(sets))
    shared &= (100 * left >= percent * sizes)[owner]  # the others can't reach the threshold with anyone
    # Frequent n-grams come first, so that similar sets share long paths from the root.
    rank = np.empty(len(tokens), dtype=np.int64)
    rank[np.lexsort((tokens, -often))] = np.arange(len(tokens))
    token, owner = rank[inverse[shared]], owner[shared]
    order = np.lexsort((token, owner))
    paths = np.split(token[order], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
    order = np.lexsort((owner, token))
    members, begins = owner[order], np.searchsorted(token[order], np.arange(len(tokens) + 1))

    def count(part: np.ndarray) -> np.ndarray:
        """How many of the given n-grams each set has."""
        lengths = begins[part + 1] - begins[part]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.bincount(members[np.repeat(begins[part], lengths) + steps], minlength=len(sets))

    live = [i for i, path in enumerate(paths) if len(path)]
    group = np.arange(len(sets))
    open_ = np.zeros(len(sets), dtype=bool)
    open_[live] = True
    groups = len(live)
    links: list[tuple[int, int]] = []
    path, overlap = np.zeros(0, np.int64), np.zeros(len(sets), np.int64)
    for i in sorted(live, key=lambda i: paths[i].astype(">i8").tobytes()):
        if groups == 1:
            break
        own = paths[i]
        common = min(len(path), len(own))
        apart = np.flatnonzero(path[:common] != own[:common])
        common = int(apart[0]) if len(apart) else common
        if common < len(path):
            overlap = overlap - count(path[common:])
            path = path[:common]
        others = open_ & (group != group[i])
        reach = overlap + len(own) - common
        if not (others & ((100 + percent) * reach >= percent * (sizes[i] + sizes))).any():
            continue
        if common < len(own):
            overlap = overlap + count(own[common:])
            path = own
        for j in np.flatnonzero(others & ((100 + percent) * overlap >= percent * (sizes[i] + sizes))):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
                groups -= 1
    return links


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (task, set, size, hashes) of a sorted partition, task by task."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if held and held[0][0] != row[0]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def duplicate_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked when 100 * |intersection| >= percent * |union| of their sets of
    `words`-word shingles; component_id is the smallest doc_id reachable over links.
    """
    parts = exchange.partitions(docs.sparkSession)
    texts = stored(chunks.chunked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), CHUNK_BYTES), "chunks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield ask_about(parts, chunk, chunk_sets(chunks.from_bytes(data.as_buffer()), words)[0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tell the chunks which n-grams stand in more than one document."""
        rows, (keys, several) = chunks.requests(batches, "u8", "?")
        order, begins, often = chunks.groups(keys)
        shared = np.zeros(len(keys), bool)
        if len(keys):
            shared[order] = np.repeat(np.logical_or.reduceat(several[order], begins) | (often > 1), often)
        for chunk, part, data in chunks.answers(rows, shared):
            yield pa.record_batch([pa.array([chunk]), pa.array([part], pa.int32()), pa.array([data])], names=["chunk", "part", "found"])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and key of every set; the n-grams, too, of each set that may be linked, once for a chunk."""
        for batch in batches:
            for data, found in zip(batch.column(1), batch.column(2)):
                rows = chunks.from_bytes(data.as_buffer())
                hashes, firsts = chunk_sets(rows, words)
                keys, _, number = chunks.numbered(hashes & ROUGH)
                shared = np.concatenate([[0], np.cumsum(chunks.answered(parts, keys, found, "?")[number])])
                sizes, own = np.diff(firsts), set_keys(hashes, firsts)
                once = np.zeros(len(own), bool)
                once[np.unique(own, return_index=True)[1]] = True
                near = once & (sizes > 0) & (100 * np.diff(shared[firsts]) >= percent * sizes)
                sets = [hashes[a:b].tobytes() if keep else None for a, b, keep in zip(firsts[:-1], firsts[1:], near)]
                yield pa.record_batch([rows.column(0), pa.array(sizes), signed(own), pa.array(sets, pa.binary())], names=["doc_id", "n_shingles", "set_key", "hashes"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = np.concatenate([[0], np.cumsum(batch.column(1).to_numpy())])
            keys, owners = signatures(exchange.blob(batch.column(2), "u8"), firsts, percent)
            yield exchange.pack(parts, keys, batch.column(0).to_numpy()[owners])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets = exchange.unpack(batches, "u8", "i8")
        order = np.argsort(keys, kind="stable")
        keys, sets = keys[order], sets[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        lowest = np.repeat(np.minimum.reduceat(sets, begins), np.diff(np.append(begins, len(keys)))) if len(keys) else sets
        apart = sets != lowest
        pairs = np.unique(np.stack([sets[apart], lowest[apart]], axis=1), axis=0)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    asked = exchange.deal(texts.mapInArrow(ask, "part int, keys binary, value0 binary, chunk long"), parts)
    answers = asked.mapInArrow(compare, "chunk long, part int, found binary")
    summaries = stored(chunks.with_answers(texts, answers).mapInArrow(summarize, "doc_id long, n_shingles long, set_key long, hashes binary"), "sets")
    near = stored(summaries.where("hashes is not null").groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("hashes").alias("hashes")), "near")
    dealt = exchange.deal(near.mapInArrow(look_up, exchange.schema(1)), parts)
    blocks = stored(components(dealt.mapInArrow(meet, "a long, b long")), "blocks")

    # Blocks over the limit are cut into chunks that meet in pairs.
    blocks = near.join(blocks, F.col("set_key") == F.col("node"))
    counts = blocks.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_key"), F.col("chunks")).cast("int")
    own_tasks = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64("component", F.least(chunk, other), F.greatest(chunk, other)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tasks(batches):
            found = {key: (size, hashes) for _, key, size, hashes in rows}
            keys = sorted(found)
            if len(keys) > 1:
                links = tree_links([np.frombuffer(found[k][1], np.uint64) for k in keys], np.array([found[k][0] for k in keys]), percent)
                if links:
                    yield pa.record_batch([pa.array([keys[i] for i, _ in links]), pa.array([keys[j] for _, j in links])], names=["a", "b"])

    tasks = blocks.join(counts, "component").select(F.explode(own_tasks).alias("task"), "set_key", "size", "hashes")
    tasks = tasks.repartition(parts, "task").sortWithinPartitions("task")

    # A repeated doc_id is one document: its sets belong together.
    own = summaries.where("doc_id is not null and n_shingles > 0")
    several = own.groupBy("doc_id").agg(F.min("set_key").alias("b"), F.max("set_key").alias("top")).where("b != top").select("doc_id", "b")
    linked = components(tasks.mapInArrow(join, "a long, b long").unionByName(own.join(several, "doc_id").select(F.col("set_key").alias("a"), "b")))

    # Sets get the smallest doc_id of their component. Each table is written before it is joined,
    # so that the join can split a component or a set that holds much of the corpus.
    sets = summaries.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    sets = stored(sets.join(linked, F.col("set_key") == F.col("node"), "left").select("set_key", "first", F.coalesce("component", "set_key").alias("component")), "components")
    lowest = stored(sets.groupBy("component").agg(F.min("first").alias("component_id")), "lowest")
    named = stored(sets.join(lowest, "component").select("set_key", "component_id"), "named")
    return summaries.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets overlap by 90 percent or more."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def keep_one(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (5-word shingles, 80 percent): the smallest doc_id.

    Rows are told apart by doc_id and text: different texts under one doc_id, or without any,
    are documents of their own. Rows without a doc_id come last. Of rows equal in both one stays.
    """
    rows = docs.select(row_key(docs).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    groups = duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").distinct()
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    kept = rows.select("row", "id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias("row"))
    keyed = docs.select(row_key(docs).alias("row"), F.struct(*(docs[name] for name in docs.columns)).alias("doc"))
    return keyed.join(kept.hint("shuffle_hash"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
