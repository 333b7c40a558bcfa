"""Scoring texts with a language model trained on the corpus.

Every text is spelled: each byte is a few binary decisions, and several predictors guess each one
from counts under a hashed context (the last 0 to 4 bytes, the whole word so far, and that
together with the kind of text).  Their guesses are mixed in the logistic domain with weights that
depend on how much the contexts have seen, learned online, and the result is refined by what came
of similar guesses before.  A text may also repeat a word that it has used before.

The last bytes run on over the ends of words, so a word's chance depends on what stands before it.
Only its first four bytes can see that far.  A word is therefore spelled in two pieces: its start
after the end of the word before (a joint), and the rest after its start.  Each different piece is
spelled once for all its places in a batch.

Words differ between kinds of text, such as languages.  The model weighs the kinds by how well
they predict the text, so no text needs to name its own.

Counts cover the whole training part.  For the score by plain word frequency, every task knows the
most frequent words; for the others, however many there are, documents and word counts meet in a join.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import mixed
from tessera.llm.staging import stored
from tessera.sources.tables import read_source

END = b"\n"
# Words whose counts and chances every task knows: 16 bytes each and 4 for each kind of text.
COMMON_WORDS = 1_000_000
# Kinds of text with frequencies of their own; further kinds share these.
KINDS = 8
# The chance that a word is drawn from those that the text has used so far.
AGAIN = 0.12
# Contexts of the last 0, 1, ... bytes; two more hold the whole word so far.
BYTES = 5
# Bytes at the front of a piece that are known before it is spelled: as many as the longest context has.
GIVEN = BYTES - 1
ORDERS = BYTES + 2
SLOT_BITS = 20
# Most tables that are counted side by side, and pieces that each is cut into to be summed up.
TABLES = 256
GATES = 4 * ORDERS
STEPS = 24
SEEN = 128
WORDS_PER_STEP = 1000
BATCH = 2000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case (A-Z only) words between ASCII white space."""
    return (text or "").encode().lower().split()


def word_ids(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False).view(np.int64)


def joints(texts: list[list[bytes]]) -> np.ndarray:
    """For every word of some texts, the last three bytes before it, the space between and its first four, as a number.

    A text starts after line ends, and a shorter word is filled up with spaces."""
    data = np.frombuffer(b"".join([b"\n\n\n " + b" ".join(words) for words in texts]) + b" " * 4, np.uint8)
    if not texts:
        return np.empty(0, np.int64)
    start = np.flatnonzero(data[:-4] == 32) + 1
    size = np.minimum(np.diff(start, append=len(data)) - 1, 4)
    size[np.cumsum([len(words) for words in texts]) - 1] = 1  # a text's end
    # Bytes after the end of a short word become spaces.
    after = np.array([(1 << 8 * (4 - n)) - 1 for n in range(5)], np.uint64)
    joint = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))[start - 4].astype(np.uint64)
    return (joint & ~after[size] | (after & np.uint64(0x20202020))[size]).view(np.int64)


def joint_bytes(joint: np.ndarray) -> list[bytes]:
    data = joint.astype(">i8").tobytes()
    return [data[at:at + 8].rstrip(b" ") for at in range(0, len(data), 8)]


def _objects(values: list) -> np.ndarray:
    out = np.empty(len(values), object)
    out[:] = values
    return out


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter[tuple[bytes, int]] = Counter()
    for batch in batches:
        for kind, texts in batch.groupby("kind")["text"]:
            here: Counter[bytes] = Counter()
            joined = []
            for at in range(0, len(texts), BATCH):
                some = [words_of(text) + [END] for text in texts.iloc[at:at + BATCH]]
                for words in some:
                    here.update(words)
                joined.append(joints(some))
            for word, n in here.items():
                seen[word, kind] += n
            n = pd.Series(np.concatenate(joined)).value_counts(sort=False)
            yield pd.DataFrame({"id": n.index.to_numpy(), "joint": True, "word": None, "kind": np.int32(kind), "n": n.to_numpy()})
        if len(seen) > 1_000_000:
            yield _word_frame(seen)
            seen = Counter()
    yield _word_frame(seen)


def _word_frame(seen: Counter[tuple[bytes, int]]) -> pd.DataFrame:
    words = _objects([w for w, _ in seen])
    return pd.DataFrame({"id": word_ids(words) if len(words) else np.empty(0, np.int64), "joint": False, "word": words,
                         "kind": np.fromiter((k for _, k in seen), np.int32, len(seen)),
                         "n": np.fromiter(seen.values(), np.int64, len(seen))})


def find(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each of ``wanted`` in the sorted ``ids``, and whether it is there."""
    if not len(ids):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return place, ids[place] == wanted


def text_log10(spelled: np.ndarray, code: np.ndarray, kinds: np.ndarray, before: np.ndarray, place: np.ndarray,
               starts: np.ndarray) -> np.ndarray:
    """The log probability of each text.

    ``spelled`` has the log10 chance of each distinct word by kind of text, ``code`` the texts'
    words, ``kinds`` the log10 share of each kind; ``before`` says how often the text has used a
    word before, ``place`` where in the text it stands, and ``starts`` where the texts start."""
    again = np.where(place > 0, AGAIN, 0.0)
    fresh = np.log10(1 - again)
    repeated = np.flatnonzero(before)
    repetition = np.log(again[repeated] * before[repeated] / place[repeated])
    by_kind = np.empty((len(starts), len(kinds)))
    for k, share in enumerate(kinds):
        chance = spelled[code, k] + fresh
        chance[repeated] = np.logaddexp(chance[repeated] * np.log(10), repetition) / np.log(10)
        by_kind[:, k] = np.add.reduceat(chance, starts) + share
    best = by_kind.max(axis=1)
    return best + np.log10((10 ** (by_kind - best[:, None])).sum(axis=1))


def _earlier(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each value stood earlier in ``key``, and how often it stands there at all."""
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    size = np.diff(new, append=len(key))
    before, times = np.empty(len(key), np.int64), np.empty(len(key), np.int64)
    before[order] = np.arange(len(key)) - np.repeat(new, size)
    times[order] = np.repeat(size, size)
    return before, times


def spelled_bytes(words: list[bytes], given: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some words, with the word and the place in it of each; where the words start; and which bytes are spelled.

    The ``given`` bytes at the front of a word are not.  If they end with a space, they belong to the text
    before the word, and only its first bytes are spelled."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(data)) - np.repeat(first, size)
    if not given:
        return data, word, place, first, np.arange(len(data))
    joint = (size > given + 1) & (data.take(first + given - 1, mode="clip") == 32)
    end = np.where(joint, given + GIVEN, size)
    return data, word, place, first + given * joint, np.flatnonzero((place >= given) & (place < end[word]))


@dataclass
class Decisions:
    """The binary decisions that spell a word or a piece of one, under short codes for frequent bytes."""

    code: np.ndarray  # of each byte
    length: np.ndarray
    given: int = field(default=0, kw_only=True)  # bytes at the front of each word that are not spelled

    def decisions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash of each context but the last order's, the bit, and the word of every decision."""
        data, word, place, first, here = spelled_bytes(words, self.given)
        context = np.zeros((BYTES + 1, len(here)), np.uint64)
        for k in range(1, BYTES):
            before = np.where(place[here] >= k, data[np.maximum(here - k, 0)] + np.uint64(1), np.uint64(0))
            context[k] = context[k - 1] * np.uint64(257) + before
        # The sum of a word's bytes, each spread by its place, tells what has been spelled so far.
        spread = mixed((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1))
        so_far = np.cumsum(spread) - spread
        data, word = data[here], word[here]
        context[BYTES] = so_far[here] - so_far[first[word]]
        length = self.length[data]
        at = np.repeat(np.arange(len(data)), length)
        step = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
        left = length[at] - step
        code = self.code[data][at]
        node = ((1 << step) | (code >> left)).astype(np.uint64)
        order = np.arange(BYTES + 1, dtype=np.uint64)[:, None]
        slot = mixed(context[:, at] * np.uint64(0x9E3779B97F4A7C15) + node * np.uint64(ORDERS) + order)
        return slot, (code >> (left - 1)) & 1, word[at]

    @staticmethod
    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def in_kind(self, hashes: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
        """The slot of the last order: the whole word so far in a kind of text."""
        return self.slots(mixed(hashes[BYTES] + np.asarray(kind).astype(np.uint64) + np.uint64(1)))

    @staticmethod
    def _step(mix: np.ndarray) -> np.ndarray:
        return ((mix + 12) * (STEPS / 24)).astype(np.int64)


@dataclass
class Speller(Decisions):
    """Learns to spell words byte by byte."""

    counts: np.ndarray  # [order, slot, bit]
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, ORDERS + 1), 0.2, np.float32))
    refined: np.ndarray = field(default_factory=lambda: np.zeros((GATES, STEPS, 2), np.float64))

    def __getstate__(self) -> dict:
        """Most counts are small or none, so they travel compressed."""
        return self.__dict__ | {"counts": zlib.compress(self.counts.tobytes(), 1)}

    def __setstate__(self, state: dict) -> None:
        counts = np.frombuffer(zlib.decompress(state["counts"]), np.float32).reshape(ORDERS, -1, 2)
        self.__dict__.update(state | {"counts": counts})

    @classmethod
    def empty(cls, byte_counts: np.ndarray, kind: type = np.float32, given: int = 0) -> "Speller":
        """Short codes for frequent bytes (Huffman's), so that a word takes few decisions."""
        heap = [(float(n) + 0.01, b, [b]) for b, n in enumerate(byte_counts)]
        heapq.heapify(heap)
        code, length = np.zeros(256, np.int64), np.zeros(256, np.int64)
        while len(heap) > 1:
            (a, _, low), (b, tie, high) = heapq.heappop(heap), heapq.heappop(heap)
            code[high] += 1 << length[high]
            length[low + high] += 1
            heapq.heappush(heap, (a + b, tie, low + high))
        return cls(code, length, np.zeros((ORDERS, 1 << SLOT_BITS, 2), kind), given=given)

    def learn_counts(self, words: list[bytes], kind: np.ndarray, n: np.ndarray) -> None:
        hashes, bit, word = self.decisions(words)
        slot = np.vstack([self.slots(hashes), self.in_kind(hashes, kind[word])])
        for order in range(ORDERS):
            np.add.at(self.counts[order].reshape(-1), slot[order] * 2 + bit, n[word].astype(self.counts.dtype))

    @staticmethod
    def guesses(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The guesses that follow from counts of both bits, and how much was counted."""
        return np.log((seen[..., 1] + np.float32(0.2)) / (seen[..., 0] + np.float32(0.2))), seen[..., 0] + seen[..., 1]

    def mix(self, guesses: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gate that chooses the weights, and the mixed guess; the last of ``guesses`` is always 1."""
        order = (total[1:] > 1).sum(axis=0)
        gate = order * 4 + self.sureness(total[order, np.arange(len(order))])
        return gate, np.clip(sum(w.take(gate) * g for w, g in zip(self.weights.T, guesses, strict=True)), -11.5, 11.5)

    @staticmethod
    def sureness(total: np.ndarray) -> np.ndarray:
        """How much a guess has seen, in four steps."""
        return np.minimum(np.log2(total + 1) / 4, 3).astype(np.int64)

    def learn_weights(self, words: list[bytes], kind: np.ndarray, n: np.ndarray, rate: float) -> None:
        """One online step over some words, each used ``n`` times, and a record of how the guesses came out."""
        hashes, bit, word = self.decisions(words)
        slot = np.vstack([self.slots(hashes), self.in_kind(hashes, kind[word])])
        seen = self.counts[np.arange(ORDERS)[:, None], slot]
        # What this use of the word has added itself does not count.
        at = np.arange(len(bit))
        seen[:, at, bit] = np.maximum(seen[:, at, bit] - 1, 0)
        guesses, total = self.guesses(seen)
        guesses = np.vstack([guesses, np.ones((1, len(bit)), np.float32)])
        gate, mix = self.mix(guesses, total)
        uses = n[word]
        miss = uses * (bit - 1 / (1 + np.exp(-mix)))
        met = np.bincount(gate, uses, GATES) + 20
        for i in range(ORDERS + 1):
            self.weights[:, i] += rate * np.bincount(gate, miss * guesses[i], GATES) / met
        self.refined += np.bincount((gate * STEPS + self._step(mix)) * 2 + bit, uses, self.refined.size).reshape(self.refined.shape)

    def settled(self) -> "SettledSpeller":
        """The speller with everything worked out that doesn't depend on a word."""
        guess, total = self.guesses(self.counts)
        came = self.refined.sum(axis=2) + 20
        # A chance p becomes the mean of itself and of what came of similar guesses, which is a line in p.
        return SettledSpeller(self.code, self.length, guess, self.sureness(total).astype(np.uint8) + np.uint8(SEEN) * (total > 1),
                              self.weights.T.copy(), (0.5 + 10 / came).astype(np.float32).ravel(),
                              (self.refined[:, :, 1] / came / 2).astype(np.float32).ravel(), given=self.given)


@dataclass
class SettledSpeller(Decisions):
    """A trained speller that only reads its tables."""

    guess: np.ndarray  # [order, slot]
    seen: np.ndarray  # [order, slot]: how sure a guess is, and SEEN if it rests on more than one use
    weights: np.ndarray  # [order or 1, gate]
    slope: np.ndarray  # [gate and step of the guess]
    shift: np.ndarray

    def log10(self, words: list[bytes], kinds: list[int]) -> np.ndarray:
        """The log probability of each word in each of some kinds of text."""
        out = np.zeros((len(words), len(kinds)), np.float32)
        for at in range(0, len(words), WORDS_PER_STEP):
            some = words[at:at + WORDS_PER_STEP]
            hashes, bit, word = self.decisions(some)
            slots = self.slots(hashes)
            guess, seen = np.empty((ORDERS, len(bit)), np.float32), np.empty((ORDERS, len(bit)), np.uint8)
            for order in range(ORDERS - 1):
                guess[order], seen[order] = self.guess[order].take(slots[order]), self.seen[order].take(slots[order])
            known = (seen[1:-1] >= SEEN).sum(axis=0, dtype=np.uint8)
            here, sign = np.arange(len(bit)), np.where(bit == 1, np.float32(1), np.float32(-1))
            for i, kind in enumerate(kinds):
                last = self.in_kind(hashes, kind)
                guess[-1], seen[-1] = self.guess[-1].take(last), self.seen[-1].take(last)
                order = (known + (seen[-1] >= SEEN)).astype(np.int64)
                gate = order * 4 + (seen.ravel().take(order * len(bit) + here) & 3)
                mix = self.weights[ORDERS].take(gate)
                for k in range(ORDERS):
                    mix += self.weights[k].take(gate) * guess[k]
                np.clip(mix, -11.5, 11.5, out=mix)
                cell = gate * STEPS + self._step(mix)
                # The chance of the bit that came: for a 0, one less the chance of a 1.
                shift = self.shift.take(cell)
                slope = self.slope.take(cell)
                p = slope / (1 + np.exp(-mix * sign)) + np.where(bit == 1, shift, 1 - slope - shift)
                out[at:at + len(some), i] = np.bincount(word, np.log10(p), len(some))
        return out


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Some words at a time, with a kind of text and the number of their uses there."""
    for batch in batches:
        uses = batch[[f"n{k}" for k in range(KINDS)]].to_numpy(float)
        row, kind = np.nonzero(uses)
        words = batch["word"].tolist()
        for at in range(0, len(row), WORDS_PER_STEP):
            r, k = row[at:at + WORDS_PER_STEP], kind[at:at + WORDS_PER_STEP]
            yield [bytes(words[i]) for i in r], k, uses[r, k]


def train_speller(words: DataFrame, given: int = 0) -> SettledSpeller:
    """Learn to spell from ``words`` (word, and n0, n1, ... by kind of text): first all counts, then weights on top of them.

    The first ``given`` bytes of each are known before it is spelled."""

    def bytes_seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(256, np.int64)
        for some, _, n in _steps(batches):
            data, word, _, _, here = spelled_bytes(some, given)
            seen += np.bincount(data[here], n[word[here]], 256).astype(np.int64)
        yield pd.DataFrame({"byte": np.arange(256), "n": seen})

    seen = np.zeros(256)
    for r in words.mapInPandas(bytes_seen, "byte int, n long").groupBy("byte").sum("n").collect():
        seen[r[0]] = r[1]
    model = Speller.empty(seen, given=given)
    table_size = model.counts.size

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Speller.empty(seen, np.int64, given)
        for some, kind, n in _steps(batches):
            own.learn_counts(some, kind, n)
        for block, part in enumerate(np.split(own.counts.reshape(-1), TABLES)):
            if len(at := np.flatnonzero(part)):
                yield pd.DataFrame({"block": [block], "at": [at.astype("<i4").tobytes()], "n": [part[at].tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(table_size // TABLES, np.int64)
        for at, n in zip(parts["at"], parts["n"], strict=True):
            total[np.frombuffer(at, "<i4")] += np.frombuffer(n, np.int64)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "n": [total.astype(np.float32).tobytes()]})

    # However many words there are, the pieces that meet in a task are together no larger than one table.
    blocks = (words.coalesce(TABLES).mapInPandas(count, "block int, at binary, n binary").groupBy("block")
              .applyInPandas(add, "block int, n binary").collect())
    flat = model.counts.reshape(TABLES, -1)
    for r in blocks:
        flat[r["block"]] = np.frombuffer(r["n"], np.float32)
    shared = words.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = shared.value
        own, steps = Speller(base.code, base.length, base.counts, given=given), 0
        for some, kind, n in _steps(batches):
            own.learn_weights(some, kind, n, 0.1 / (1 + steps / 200))
            steps += 1
        if steps:
            yield pd.DataFrame({"steps": [steps], "weights": [own.weights.tobytes()], "refined": [own.refined.tobytes()]})

    learned = words.mapInPandas(weigh, "steps long, weights binary, refined binary").collect()
    if learned:
        steps = sum(r["steps"] for r in learned)
        model.weights = sum(np.frombuffer(r["weights"], np.float32) * (r["steps"] / steps) for r in learned).reshape(
            GATES, ORDERS + 1).astype(np.float32)
        model.refined = sum(np.frombuffer(r["refined"], np.float64) for r in learned).reshape(GATES, STEPS, 2)
    shared.destroy()
    return model.settled()


def _least_uses(pieces: DataFrame) -> int:
    """How often a piece must be used to be common: more than once, and so often that every task can know all that are."""
    repeated = pieces.where("n > 1")
    many = repeated.count()
    if many <= COMMON_WORDS:
        return 2
    return int(repeated.agg(F.percentile_approx("n", 1 - COMMON_WORDS / many, 100_000)).first()[0]) + 1


def score(docs: DataFrame, training: DataFrame, kind: str | None = None) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text) with a model of ``training`` (text).

    ``kind`` names a column of ``training`` that tells kinds of text apart, such as its language.
    Returns doc_id, n_tokens (words and one end), n_known (of them in training), train_tokens,
    base_score (log10 under smoothed word frequencies), score (log10 under the model) and
    bits_per_byte.  A null text is an empty one; repeated rows get a row each; without training
    texts every word is spelled by an untrained model; no documents give no rows."""
    spark = docs.sparkSession
    group = F.pmod(F.xxhash64(F.col(kind).cast("string")), F.lit(KINDS)) if kind else F.lit(0)
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(KINDS)]
    # A joint's id is the joint itself.
    joint = F.expr("binary(rtrim(string(unhex(lpad(hex(id), 16, '0')))))")
    pieces = stored(training.select("text", group.cast("int").alias("kind"))
                    .mapInPandas(_count_words, "id long, joint boolean, word binary, kind int, n long")
                    .groupBy("id", "joint").agg(F.first("word").alias("word"), F.sum("n").alias("n"), *by_kind)
                    .withColumn("word", F.coalesce("word", joint)), "words")
    words, joined = pieces.where("NOT joint"), pieces.where("joint")
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"),
                     *[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(KINDS)]).first()
    total, distinct = sums[:2]
    least = _least_uses(words)
    kinds = [k for k in range(KINDS) if sums[2 + k]] or [0]
    shares = np.log10([max(sums[2 + k], 1) / max(total, 1) for k in kinds])
    trained = spark.sparkContext.broadcast(train_speller(pieces.drop("id", "joint", "n"), GIVEN))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows as arrays, as the driver needs far less memory for these."""
        for batch in batches:
            chance = trained.value.log10([bytes(w) for w in batch["word"]], kinds)
            yield pd.DataFrame({"ids": [batch["id"].to_numpy(np.int64).tobytes()],
                                "counts": [batch["n"].to_numpy(np.int64).tobytes()], "spelled": [chance.tobytes()]})

    # The common words and joints are spelled once for all tasks, the others where they stand.
    packed = (pieces.where(F.col("n") >= F.when(F.col("joint"), _least_uses(joined)).otherwise(least)).select("id", "word", "n")
              .mapInPandas(spell, "ids binary, counts binary, spelled binary").collect())
    ids = np.frombuffer(b"".join(r["ids"] for r in packed), np.int64)
    counts = np.frombuffer(b"".join(r["counts"] for r in packed), np.int64)
    chances = np.frombuffer(b"".join(r["spelled"] for r in packed), np.float32).reshape(-1, len(kinds))
    del packed
    rare = words.where(F.col("n") < least)
    order = np.argsort(ids)
    model = spark.sparkContext.broadcast((ids[order], counts[order], chances[order]))
    scale = np.log10(total + 0.1 * (distinct + 1))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller, (ids, counts, chances) = trained.value, model.value
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                texts = [words_of(t) + [END] for t in part["text"]]
                size = np.fromiter(map(len, texts), np.int64, len(texts))
                starts = np.cumsum(size) - size
                code, distinct_words = pd.factorize(_objects([w for t in texts for w in t]))
                place, common = find(ids, word := word_ids(distinct_words))
                spelled = np.empty((len(word), len(kinds)), np.float32)
                spelled[common] = chances[place[common]]
                spelled[~common] = speller.log10(distinct_words[~common].tolist(), kinds)
                joint_code, distinct_joints = pd.factorize(joints(texts))
                at_joint, listed = find(ids, distinct_joints)
                started = np.empty((len(listed), len(kinds)), np.float32)
                started[listed] = chances[at_joint[listed]]
                started[~listed] = speller.log10(joint_bytes(distinct_joints[~listed]), kinds)
                doc = np.repeat(np.arange(len(texts)), size)
                before, times = _earlier(doc * len(word) + code)
                known = common[code]
                base = np.zeros(len(code))
                base[known] = np.log10(counts[place[code[known]]] + 0.1)
                first = ~known & (before == 0)
                cuts = np.cumsum(np.bincount(doc[first], minlength=len(texts)))[:-1]
                yield pd.DataFrame({
                    "row": part["row"].to_numpy(), "doc_id": part["doc_id"].astype("Int64").array, "n_tokens": size,
                    "known": np.bincount(doc, known, len(texts)).astype(np.int64),
                    "base": np.bincount(doc, base, len(texts)) - size * scale,
                    "score": text_log10(spelled[code] + started[joint_code], np.arange(len(code)), shares, before,
                                        np.arange(len(code)) - starts[doc], starts),
                    "bytes": [len((t or "").encode()) for t in part["text"]],
                    "id": np.split(word[code[first]], cuts), "times": np.split(times[first], cuts)})

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
                    .mapInPandas(weigh, "row long, doc_id long, n_tokens long, known long, base double, score double, "
                                        "bytes long, id array<long>, times array<long>"), "scores")
    seen = F.col("n").isNotNull()
    others = (scored.select("row", F.inline(F.arrays_zip("id", "times"))).join(rare.select("id", "n"), "id", "left")
              .groupBy("row").agg(F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("more"),
                                  F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest")))
    return scored.drop("id", "times").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A tenth of the ids, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = read_source(spark, sf_dir, "documents")
    return score(docs, docs.where(~held_out()), "lang").withColumn("held_out", held_out())
