"""Scores of texts under a bigram language model with Katz backoff.

Counts are discounted by Good-Turing estimates, and what a context thereby gives up is spread over
the words that never followed it, in proportion to their own probability. Every context's
probabilities sum to exactly 1, one share of which stands for all unknown words.

Texts are handled in batches. A batch sends each of its distinct words and word pairs once, as sorted and packed
hashes, to the part of the count table that holds them, and gets the totals back in the same order. So a word
that stands everywhere costs one entry a batch, and no part holds more than its share of the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.packed_numbers import pack as _pack
from nextword.llm.packed_numbers import unpack as _unpack
from nextword.llm.toxicity import held_out
from nextword.session import work_dir

#: Counts above this are trusted as they are (Katz, 1987).
TRUSTED_COUNT = 5
HELD_OUT_PARTS = 10
#: Texts of about so many bytes share a batch; a longer text is a batch by itself.
BATCH_BYTES = 12_000_000
#: Parts of the count tables hold about so many entries of all batches, or fewer.
PART_ENTRIES = 2_000_000
#: Stands after the last word and before the first. Hashes of words are odd, those of pairs even.
_END = np.uint64(1)
_ODD = np.uint64(1)
_MIXERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

_BATCH = "held array<boolean>, sizes array<bigint>, words binary, stream binary"
_ASKED = "batch bigint, part bigint, keys binary, amounts binary"
_ANSWERED = "batch bigint, part bigint, totals binary, own binary, spread array<bigint>, tokens bigint"


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """Hashes that are mostly in ascending order, as the steps between them."""
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def word_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` with an end after each text, and the tokens of each, its end included.

    Words are runs without ASCII white space, A-Z lower-cased.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owner = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled).dictionary_encode(), owner.filter(filled)
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64) | _ODD
    sizes = np.bincount(owner.to_numpy(), minlength=len(texts)) + 1
    stream = np.full(sizes.sum(), _END)
    is_word = np.ones(len(stream), bool)
    is_word[np.cumsum(sizes) - 1] = False
    stream[is_word] = hashes[words.indices.to_numpy()]
    return stream, sizes


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        ends = np.cumsum(pc.binary_length(rows.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(ends)]):
            if start == end:
                continue
            part = rows.slice(start, end - start)
            stream, sizes = word_stream(part.column("text"))
            words, stream, times = np.unique(stream, return_inverse=True, return_counts=True)
            # Common words get small numbers, which compress well; words about as common stay in order.
            order = np.lexsort((words, -np.log2(times).astype(int)))
            number = np.empty(len(words), np.uint32)
            number[order] = np.arange(len(words))
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [
                    whole(part.column("doc_id")), whole(part.column("held_out")), whole(pa.array(sizes, pa.int64())),
                    pa.array([_pack_hashes(words[order])], pa.binary()), pa.array([_pack(number[stream])], pa.binary()),
                ],
                names=["ids", "held", "sizes", "words", "stream"],
            )


class _Batch:
    """One stored batch: its distinct ``words``, then its distinct pairs, and where the tokens find theirs."""

    def __init__(self, columns: dict[str, pa.Array]):
        flat = lambda name: columns[name].flatten().to_numpy(zero_copy_only=False)
        self.words = _unpack_hashes(columns["words"][0].as_py())
        self.word = _unpack(columns["stream"][0].as_py(), np.uint32).astype(np.int64)
        self.sizes, self.held = flat("sizes"), flat("held").astype(bool)
        before = np.roll(self.word, 1)  # a batch ends as its first text starts
        pairs, self.pair = np.unique(before * len(self.words) + self.word, return_inverse=True)
        self.before, self.after = np.divmod(pairs, len(self.words))
        mixed = self.words[self.before] * _MIXERS[0] + self.words[self.after]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIXERS[1]
        self.keys = np.concatenate((self.words, (mixed ^ (mixed >> np.uint64(29))) & ~_ODD))
        self.order = np.argsort(self.keys)

    def times(self) -> np.ndarray:
        """How often each word and pair stands in texts to learn from."""
        trained = np.repeat(~self.held, self.sizes).astype(float)
        pairs = np.bincount(self.pair, trained, len(self.before))
        return np.concatenate((np.bincount(self.word, trained, len(self.words)), pairs))


def _ask(batch: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of the hash range, with the sorted ``keys`` in it and their columns of ``amounts``."""
    part = ((keys >> np.uint64(33)) * np.uint64(parts)) >> np.uint64(31)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    ends = np.append(starts[1:], len(keys))
    packed = [_pack_hashes(keys[a:b]) for a, b in zip(starts, ends)]
    sent = [_pack(amounts[:, a:b]) for a, b in zip(starts, ends)]
    columns = [np.full(len(starts), batch), part[starts].astype(np.int64), pa.array(packed, pa.binary()), pa.array(sent, pa.binary())]
    return pa.table(columns, names=["batch", "part", "keys", "amounts"])


def _answer(asked: pa.Table) -> pa.Table:
    """The sums of all batches for each batch's keys, and which keys are its own.

    A pair is that of the first batch to hold it; a word is a batch's own only if no other holds it.

    Where there are several columns of amounts, the last says which sums a batch wants back; others are 0.
    ``spread`` says how many words, then pairs, that the batch holds first have a total of 0, 1 and so on; its last
    number is for all greater totals. ``tokens`` sums the totals of those words.
    """
    asked = asked.sort_by("batch")
    keys = [_unpack_hashes(x) for x in asked.column("keys").to_pylist()]
    sizes = [len(x) for x in keys]
    amounts = [_unpack(x, float).reshape(-1, n) for x, n in zip(asked.column("amounts").to_pylist(), sizes)]
    keys, amounts = np.concatenate(keys), np.concatenate(amounts, axis=1)
    _, firsts, inverse, holders = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(keys), bool)
    first[firsts] = True
    wanted = amounts[-1:] if len(amounts) > 1 else 1
    totals = np.array([np.bincount(inverse, row)[inverse] for row in amounts[: max(1, len(amounts) - 1)]]) * wanted
    capped = np.minimum(totals[0], TRUSTED_COUNT + 2).astype(np.int64) + np.where(keys & _ODD, 0, TRUSTED_COUNT + 3)
    is_word = keys & _ODD > 0
    own = np.where(is_word, holders[inverse] == 1, first)
    rows = []
    for end, size in zip(np.cumsum(sizes), sizes):
        sent = slice(end - size, end)
        spread = np.bincount(capped[sent][first[sent]], minlength=2 * (TRUSTED_COUNT + 3))
        tokens = totals[0, sent][first[sent] & is_word[sent]].sum()
        rows.append((_pack(totals[:, sent]), np.packbits(own[sent]).tobytes(), spread, int(tokens)))
    packed, bits, spread, tokens = zip(*rows)
    return pa.table(
        [
            asked.column("batch"), asked.column("part"), pa.array(packed, pa.binary()), pa.array(bits, pa.binary()),
            pa.array(spread, pa.list_(pa.int64())), pa.array(tokens, pa.int64()),
        ],
        names=["batch", "part", "totals", "own", "spread", "tokens"],
    )


def _received(answers: pa.Array, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """``(totals, own)`` of a batch's keys in the order in which they were sent."""
    answers = sorted(answers[0].as_py() or [], key=lambda answer: answer["part"])
    totals = [np.zeros((columns, 0)), *(_unpack(x["totals"], float).reshape(columns, -1) for x in answers)]
    bits = [np.unpackbits(np.frombuffer(x["own"], np.uint8), count=t.shape[1]) for x, t in zip(answers, totals[1:])]
    return np.concatenate(totals, axis=1), np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)


def good_turing(sizes: dict[int, int], trusted: int = TRUSTED_COUNT) -> list[float]:
    """Discount factors for counts 1 to ``trusted``, given how many items have each count.

    Where the sizes are too few or too odd for the estimate, half a count is taken off instead.
    """
    sizes = {r: sizes.get(r, 0) for r in range(1, trusted + 2)}
    if all(sizes.values()):
        common = (trusted + 1) * sizes[trusted + 1] / sizes[1]
        found = [((r + 1) * sizes[r + 1] / (r * sizes[r]) - common) / (1 - common) if common != 1 else 0 for r in range(1, trusted + 1)]
        if all(0 < factor < 1 for factor in found):
            return found
    return [(r - 0.5) / r for r in range(1, trusted + 1)]


@dataclass
class BackoffModel:
    """What all batches need to know of the whole corpus; counts themselves stay in their partitioned tables."""

    tokens: int
    distinct: int
    word_factors: np.ndarray
    pair_factors: np.ndarray
    total: float
    unknown: float

    @classmethod
    def learn(cls, spread: list[int], tokens: int) -> BackoffModel:
        """``spread`` holds how many words, then pairs, have a total of 0, 1 and so on."""
        words, pairs = np.array(spread).reshape(2, -1).tolist()
        factors = [np.array([0.0, *good_turing(dict(enumerate(sizes[:-1]))), 1.0]) for sizes in (words, pairs)]
        freed = sum(n * r * (1 - factors[0][r]) for r, n in enumerate(words[: TRUSTED_COUNT + 1]))
        # Unknown words get what discounting frees; where all counts are trusted, one more token makes room.
        total = float(tokens + (freed <= 0))
        return cls(tokens, sum(words[1:]), *factors, total, 1.0 - (tokens - freed) / total)

    def word_chances(self, counts: np.ndarray) -> np.ndarray:
        """Each word's probability by itself; a word never seen has that of all unknown words together."""
        return np.where(counts > 0, _discounted(counts, self.word_factors) / self.total, self.unknown)


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, TRUSTED_COUNT + 1).astype(np.int64)]


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], _Batch]]:
    """Stored batches one by one, as their columns and unpacked."""
    for several in batches:
        for i in range(len(several)):
            columns = dict(zip(several.schema.names, several.slice(i, 1).columns))
            yield columns, _Batch(columns)


def _counted(batch: _Batch, answers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts of a batch's words and pairs, and which of them are its own."""
    totals, known = _received(answers, 1)
    counts, own = np.empty(len(batch.keys)), np.empty(len(batch.keys), bool)
    counts[batch.order], own[batch.order] = totals[0], known
    return counts, own


def _contexts(
    model: BackoffModel, batch: _Batch, counts: np.ndarray, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(freed, covered, sent, wanted)`` of a batch's words as contexts.

    ``freed`` is what discounting takes off the batch's own pairs, and ``covered`` the chance of their second words
    alone. They are sent for the words in ``sent``, to be summed over all batches; the sums are wanted back only for
    words with unseen pairs, or without any discounted one. A word that no other batch holds needs neither.
    """
    size = len(batch.words)
    alone, pairs, mine = own[:size], counts[size:], own[size:] & (counts[size:] > 0)
    taken = pairs - _discounted(pairs, model.pair_factors)
    chances = model.word_chances(counts[:size])[batch.after]
    freed, covered = (np.bincount(batch.before[mine], x[mine], size).astype(float) for x in (taken, chances))
    settled = np.bincount(batch.before, taken > 0, size) > 0
    settled &= np.bincount(batch.before, pairs == 0, size) == 0
    wanted = ~settled & (counts[:size] > 0)
    sent = np.flatnonzero((wanted | (covered > 0)) & ~alone)
    sent = sent[np.argsort(batch.words[sent])]
    return freed, covered, sent, wanted[sent]


def _context_sums(model: BackoffModel, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, batch in _each(batches):
            freed, covered, sent, wanted = _contexts(model, batch, *_counted(batch, columns["answers"]))
            amounts = np.array([freed[sent], covered[sent], wanted], float)
            yield from _ask(columns["batch"][0].as_py(), batch.words[sent], amounts, parts).to_batches()

    return run


def _scores(model: BackoffModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, batch in _each(batches):
            yield score(columns, batch)

    def score(columns: dict[str, pa.Array], batch: _Batch) -> pa.RecordBatch:
        counts, own = _counted(batch, columns["answers"])
        freed, covered, sent, wanted = _contexts(model, batch, counts, own)
        shared = ~own[: len(batch.words)]
        freed[shared], covered[shared] = 1.0, 0.0  # where the sums are not wanted, they only must not be 0 and 1
        freed[sent[wanted]], covered[sent[wanted]] = _received(columns["contexts"], 2)[0][:, wanted]
        # A word stands before another as often as it stands anywhere, as ends do before first words. A context
        # whose counts are all trusted gives nothing up; one more occurrence makes room.
        seen = counts[: len(batch.words)]
        total = seen + (freed <= 0)
        backoff = np.where(seen > 0, (1 - (seen - freed) / np.maximum(total, 1)) / (1 - covered), 1.0)
        size = len(batch.words)
        alone, pairs = model.word_chances(counts[:size]), counts[size:]
        backed = backoff[batch.before] * alone[batch.after]
        chance = np.where(pairs > 0, _discounted(pairs, model.pair_factors) / np.maximum(total, 1)[batch.before], backed)
        base = np.log10((counts[:size] + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
        starts = np.cumsum(batch.sizes) - batch.sizes
        known = np.add.reduceat((counts[:size] > 0)[batch.word].astype(np.int64), starts)
        sums = [np.add.reduceat(x, starts) for x in (base[batch.word], np.log10(chance)[batch.pair])]
        trained = np.full(len(starts), model.tokens, np.int64)
        return pa.RecordBatch.from_arrays(
            [columns["ids"].flatten(), *map(pa.array, (batch.held, batch.sizes, known, trained, *sums))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log probability, base 10, of every row of ``docs(doc_id, text)``, learned from nine documents in ten.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``n_known`` tokens occur
    in training, which has ``train_tokens`` in all; ``base_score`` is that of single words with 0.1 added to each
    count. Each token is looked up as a pair and, where that was never seen, as a word times its
    context's weight. Null and empty texts are one token, the end. Repeated rows are learned from as
    often as they occur and each keep their row; null ids count as the empty text when choosing who is held out.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out(F.col("doc_id"), HELD_OUT_PARTS).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    made = rows.mapInArrow(_batches, f"ids array<{kind}>, {_BATCH}").withColumn("batch", F.monotonically_increasing_id())
    # Few batches to a row group, so that readers hold few at a time.
    made.write.option("compression", "zstd").option("parquet.block.row.count.limit", 2).parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    entries = batches.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.lit(0))).first()[0]
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), entries // PART_ENTRIES)

    def ask(stored: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, batch in _each(stored):
            yield from _ask(columns["batch"][0].as_py(), batch.keys[batch.order], batch.times()[None, batch.order], parts).to_batches()

    asked = batches.drop("ids").mapInArrow(ask, _ASKED)
    asked.groupBy("part").applyInArrow(_answer, _ANSWERED).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    spread = [F.coalesce(F.sum(F.get("spread", F.lit(i))), F.lit(0)) for i in range(2 * (TRUSTED_COUNT + 3))]
    *spread, tokens = counts.agg(*spread, F.coalesce(F.sum("tokens"), F.lit(0))).first()
    model = BackoffModel.learn(spread, tokens)

    def by_batch(answers: DataFrame, name: str) -> DataFrame:
        return answers.groupBy("batch").agg(F.collect_list(F.struct("part", "totals", "own")).alias(name))

    # Both uses of this join read the same two shuffles.
    counted = batches.join(by_batch(counts, "answers"), "batch")
    contexts = counted.mapInArrow(_context_sums(model, parts), _ASKED).groupBy("part").applyInArrow(_answer, _ANSWERED)
    return counted.join(by_batch(contexts, "contexts"), "batch", "left").mapInArrow(
        _scores(model),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
