"""Score texts with an n-gram language model with Katz backoff.

A token that followed the last n - 1 tokens in the training texts gets the Good-Turing
discounted share of that n-gram's count. For all others the model backs off to the last n - 2
tokens, and so on down to the tokens' own add-half estimate. At each step a weight makes the
chances of all tokens after a context sum to exactly one. Every text ends with an end token,
which also stands before the first word; near the start of a text the context is shorter.

The texts are cut into chunks of bounded size. Each chunk asks once for every distinct n-gram
it holds; the counts are kept in a table dealt by hash, and the answers return to
the chunk. However frequent a token is, its count moves once for each chunk. Backoff weights
need the sum over all followers of a context: of the chunks that hold an n-gram, one is told to
report it, and the reports are added up by context in the same way. Training texts never back
off, so only contexts that also stand in held-out texts are reported.

Null and empty texts consist of the end token. Rows that repeat a doc_id are scored each.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm import chunks, exchange
from listenlake.llm.stored import PassingTables, stored
from listenlake.llm.text_arrays import WHITE_SPACE, mix, slices
from listenlake.sources.tables import read_table

#: Counts up to this one are discounted.
DISCOUNTED = 5

#: Tokens in an n-gram. Each further one adds a table of counts about as large as the texts.
ORDER = 3
#: Text in a chunk; a task holds all n-grams of one chunk.
CHUNK_BYTES = 8 << 20
#: Text hashed at once, which takes some 30 times its memory.
HASHED_BYTES = 512 << 10

_END = np.uint64(0x5DEECE66D00004)
_LEVEL = np.uint64(3)
#: Hashes of 56 bits: a byte less to send for every n-gram. Of 10^13 n-grams one in 7,000 shares its hash.
_BITS = np.uint64((1 << 56) - 1)
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Ngrams:
    """The distinct n-grams of a chunk, from single tokens up to `order` tokens, and where they stand.

    `keys` holds their hashes, shortest n-grams first; the last two bits say how many tokens stand
    before the last one. Level k is `keys[starts[k]:starts[k + 1]]`. `context` and `shorter` are the
    places of each n-gram without its last and without its first token.
    """

    def __init__(self, docs: pa.RecordBatch, order: int) -> None:
        words, sizes = [np.zeros(0, np.uint64)], []
        for _, _, texts in slices(docs.column(2), lower=True, size=HASHED_BYTES):
            starts, ends = texts.spans(WHITE_SPACE)
            words.append(texts.hashes(starts, ends))
            sizes.append(np.diff(texts.per_text(starts)))
            del texts, starts, ends  # larger than the text itself
        self.sizes = np.concatenate(sizes) + 1
        self.begins = np.cumsum(self.sizes) - self.sizes
        tokens = np.full(self.sizes.sum(), _END)
        is_word = np.ones(len(tokens), dtype=bool)
        is_word[self.begins + self.sizes - 1] = False
        tokens[is_word] = np.concatenate(words)
        del words, is_word
        tokens &= _BITS & ~_LEVEL
        singles, _, number = chunks.numbered(tokens)
        distinct, context, shorter = [singles], [np.zeros(len(singles), np.int32)], [np.zeros(len(singles), np.int32)]
        self.starts = [0, len(singles)]
        #: For each level, the positions in the texts where an n-gram ends, and its place in `keys`.
        self.at = [(np.arange(len(tokens), dtype=np.int32), number)]
        into_text = self.at[0][0] - np.repeat(self.begins.astype(np.int32), self.sizes)
        hashes = tokens
        for level in range(1, order):
            # Before the first word stands the end of another text: the last token of a chunk is an end, too.
            ends = np.flatnonzero(into_text >= level - 1).astype(np.int32)
            own = mix(tokens[ends] + mix(hashes[ends - 1]))
            own &= _BITS & ~_LEVEL
            own |= np.uint64(level)
            if level + 1 == order:
                del tokens, hashes
            keys, first, place = chunks.numbered(own)
            distinct.append(keys)
            context.append(number[ends[first] - 1])
            shorter.append(number[ends[first]])
            place += np.int32(self.starts[-1])
            self.at.append((ends, place))
            self.starts.append(self.starts[-1] + len(keys))
            if level + 1 < order:
                hashes, number = np.zeros_like(tokens), np.zeros(len(tokens), np.int32)
                hashes[ends], number[ends] = own, place
            del own, ends, first, place
        del number, into_text
        self.keys, self.context, self.shorter = map(np.concatenate, (distinct, context, shorter))

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key stands in the chosen documents."""
        each = np.repeat(chosen, self.sizes)
        return np.concatenate([np.bincount(places[each[ends]] - low, minlength=high - low).astype(np.int32) for (ends, places), low, high in zip(self.at, self.starts, self.starts[1:])])


def totals(keys: np.ndarray, seen: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """`found` for all keys that one part was asked about, and its summary, both as in `count_ngrams`.

    `seen` has twice a key's count in a chunk's training texts, plus one if it stands in a held-out text.
    """
    found = np.empty(len(keys), np.int64)
    summary = np.zeros(2 + (order - 1) * (DISCOUNTED + 1), np.int64)
    for at in chunks.nearby(keys):
        ranked, begins, often = chunks.groups(keys[at])
        ranked = at[ranked]
        own = seen[ranked]
        sums, held_out = np.add.reduceat(own >> 1, begins, dtype=np.int64), np.maximum.reduceat(own & 1, begins)
        found[ranked] = np.repeat(4 * sums + 2 * held_out, often)
        firsts = ranked[begins]
        found[firsts] += sums > 0
        level = keys[firsts] & _LEVEL
        tokens = sums[level == 0]
        counted = [np.count_nonzero(tokens), tokens.sum()]
        for longer in range(1, order):
            counted += np.bincount(np.minimum(sums[level == longer], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()
        summary += counted
    return found, summary


def count_ngrams(texts: DataFrame, parts: int, order: int) -> DataFrame:
    """The table of n-gram counts, dealt by hash: (chunk, part, found, summary).

    `found` has, for each key the chunk asked for, four times its count in all training texts, plus
    two if it stands in a held-out text, plus one if the chunk is to report the n-gram. Rows without a chunk sum a part up: distinct
    tokens, all tokens, and for pairs and each longer n-gram how many occur once, twice and so on.
    """

    def ask_for(chunk: int, docs: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = Ngrams(docs, order)
        held_out = docs.column(1).to_numpy(zero_copy_only=False).astype(bool)
        seen = 2 * ngrams.counts(~held_out)
        seen += ngrams.counts(held_out) > 0
        keys = ngrams.keys
        del ngrams  # the places of the n-grams are not needed to send them
        return chunks.asked(parts, chunk, keys, seen)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from chunks.singly(ask_for(chunk, chunks.from_bytes(data.as_buffer())))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, (keys, seen) = chunks.requests(batches, "u8", "i4")
        found, summary = totals(keys, seen, order)
        for chunk, part, data in chunks.answers(rows, found):
            yield pa.record_batch([pa.array([chunk]), pa.array([part], pa.int32()), pa.array([data]), pa.array([None], pa.list_(pa.int64()))], names=["chunk", "part", "found", "summary"])
        yield pa.record_batch([pa.array([None], pa.int64()), pa.array([None], pa.int32()), pa.array([None], pa.binary()), pa.array([summary.tolist()])], names=["chunk", "part", "found", "summary"])

    asked = texts.mapInArrow(ask, "part int, keys binary, value0 binary, chunk long")
    return exchange.deal(asked, parts).mapInArrow(total, "chunk long, part int, found binary, summary array<long>")


def discounts(often: list[int]) -> np.ndarray:
    """Good-Turing discounted values of the counts 0 to DISCOUNTED, as Katz sets them.

    `often` says how many n-grams of one length occur once, twice and so on up to DISCOUNTED + 1 times. Where
    these numbers are too uneven for an estimate, half a count is taken off.
    """
    values = np.arange(DISCOUNTED + 1, dtype=np.float64)
    if not often[0]:
        return np.maximum(values - 0.5, 0)
    beyond = (DISCOUNTED + 1) * often[DISCOUNTED] / often[0]
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * often[r] / (r * often[r - 1]) if often[r - 1] else 1.0
        kept = (ratio - beyond) / (1 - beyond) if beyond < 1 else 1.0
        values[r] = r * kept if 0 < kept < 1 else r - 0.5
    return values


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Token counts, unigram score and model score of (doc_id, held_out, text).

    The model learns n-grams of up to `order` tokens, 2 to 4, from the rows that are not held out.
    """
    if not 2 <= order <= 4:
        raise ValueError("the order is 2, 3 or 4")
    parts = exchange.partitions(docs.sparkSession)
    passing = PassingTables(docs.sparkSession)
    texts = passing.stored(chunks.chunked(docs.select("doc_id", "held_out", "text"), CHUNK_BYTES), "chunks")
    counts = passing.stored(count_ngrams(texts, parts, order), "counts", packed=True)
    sums = counts.where("summary is not null").agg(*(F.coalesce(F.sum(F.col("summary")[i]), F.lit(0)) for i in range(2 + (order - 1) * (DISCOUNTED + 1)))).first()
    distinct, total = sums[0], sums[1]
    worth = [discounts(list(sums[i : i + DISCOUNTED + 1])) for i in range(2, len(sums), DISCOUNTED + 1)]
    whole = total + 0.5 * (distinct + 1)

    def look_at(chunk: int, texts: pa.RecordBatch, found: pa.Scalar) -> tuple[pa.RecordBatch, ...]:
        """What a chunk asks about its tokens, and its own state until the answers come."""
        ngrams = Ngrams(texts, order)
        texts = texts.select([0, 1])
        count = chunks.answered(parts, ngrams.keys, found, "i8")
        report = np.flatnonzero(count & 1)
        report = report[(report >= ngrams.starts[1]) & (count[ngrams.context[report]] & 2 > 0)]
        count >>= 2
        chance = (count + 0.5) / whole
        for discounted, low, high in zip(worth, ngrams.starts[1:], ngrams.starts[2:]):
            own = count[low:high]
            # Half a count is left over after every context, so that there is always something to back off with.
            chance[low:high] = np.where(own > DISCOUNTED, own, discounted[np.minimum(own, DISCOUNTED)]) / (count[ngrams.context[low:high]] + 0.5)
        known = np.add.reduceat((count[ngrams.at[0][1]] > 0).astype(np.int64), ngrams.begins)
        score = np.log10(chance[ngrams.at[0][1]])
        base = np.add.reduceat(score, ngrams.begins)
        missed, contexts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for ends, places in ngrams.at[1:]:
            hit = count[places] > 0
            score[ends[hit]] = np.log10(chance[places[hit]])
            # After a context that was never seen the shorter one decides alone: its weight is one.
            back = ~hit & (count[ngrams.context[places]] > 0)
            missed.append(ends[back])
            contexts.append(ngrams.context[places[back]])
        score = np.add.reduceat(score, ngrams.begins)
        ngrams.at.clear()
        del count, own, ends, places, hit, back  # the rest is about distinct n-grams and needs room of its own
        missed, contexts = np.concatenate(missed), np.concatenate(contexts)
        by_text = np.argsort(missed, kind="stable")
        missed, contexts = missed[by_text], contexts[by_text]
        # An n-gram that was seen was also seen without its first token, so `chance` is what the model backs off to.
        kept = np.bincount(ngrams.context[report], chance[report], ngrams.starts[-2])
        below = np.bincount(ngrams.context[report], chance[ngrams.shorter[report]], ngrams.starts[-2])
        del chance, report
        asked = kept > 0
        asked[contexts] = True
        keys = ngrams.keys[: ngrams.starts[-2]][asked]
        packed, ends = exchange.places(parts, keys)
        position = np.zeros(len(asked), np.int32)
        position[np.flatnonzero(asked)[packed]] = np.arange(len(packed))
        misses = np.diff(np.searchsorted(missed, np.append(ngrams.begins, ngrams.sizes.sum())))
        state = pa.record_batch(
            [texts.column(0), texts.column(1), *map(pa.array, (ngrams.sizes, known, base, score, misses))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "misses"],
        )
        rows = chunks.asked(parts, chunk, keys, kept[asked], below[asked])
        nothing = pa.nulls(len(rows), pa.binary())
        asks = pa.record_batch([*rows.columns, nothing, nothing, nothing], names=[*rows.schema.names, "state", "missed", "ends"])
        own = [[None], [None], [None], [None], [chunk], [chunks.to_bytes(state)], [chunks.squeeze(position[contexts])], [chunks.squeeze(ends)]]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return *chunks.singly(asks), pa.record_batch([pa.array(v, k) for v, k in zip(own, kinds)], names=asks.schema.names)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                yield from look_at(chunk, chunks.from_bytes(data.as_buffer()), found)

    def back_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, (keys, kept, below) = chunks.requests(batches, "u8", "f8", "f8")
        ranked, begins, often = chunks.groups(keys)
        if len(keys):
            left, free = (np.maximum(1 - np.add.reduceat(v[ranked], begins), 1e-12) for v in (kept, below))
            weights = np.empty(len(keys))
            weights[ranked] = np.repeat(np.log10(left / free), often)
            for chunk, part, data in chunks.answers(rows, weights):
                yield pa.record_batch([pa.array([chunk]), pa.array([part], pa.int32()), pa.array([data])], names=["chunk", "part", "found"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state, missed, ends, found in zip(*batch.columns[1:]):
                docs = chunks.from_bytes(state.as_buffer())
                misses = docs.column(6).to_numpy()
                weights = chunks.collected(found, chunks.expand(ends.as_py(), "i8", parts), "f8")[chunks.expand(missed.as_py(), "i4", misses.sum())]
                scores = docs.column(5).to_numpy() + np.bincount(np.repeat(np.arange(len(docs)), misses), weights, len(docs))
                yield pa.record_batch([*docs.columns[:5], pa.array(scores)], names=docs.schema.names[:6])

    looked = stored(chunks.with_answers(texts, counts.where("chunk is not null")).mapInArrow(look, "part int, keys binary, value0 binary, value1 binary, chunk long, state binary, missed binary, ends binary"), "scores", packed=True)
    passing.remove()
    asks = exchange.deal(looked.where("part is not null").select("part", "keys", "value0", "value1", "chunk"), parts)
    # Stored, so that what was asked is off the disk before the answers are dealt out.
    weights = stored(asks.mapInArrow(back_off, "chunk long, part int, found binary"), "weights", packed=True)
    scored = chunks.with_answers(looked.where("part is null").select("chunk", "state", "missed", "ends"), weights).mapInArrow(finish, _SCORES)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False)))
    return score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
