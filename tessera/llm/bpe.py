"""BPE encoding and decoding as streams with bounded memory.

Merging looks at a whole word, yet a merge can only be prevented by what stands near its right
end: by a merge of higher priority that takes its last part away, which in turn may lose its own
last part, and so on.  The merge list says how far such chains can reach.  With that many
symbols known after a token, nothing that follows can change the token, and it is emitted.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_source

# What a task remembers of words and of word parts before it starts afresh.
REMEMBERED = 1_000_000
BATCH = 1000
IDS_PER_BLOCK = 65_536


class Merges:
    """A merge list with the lookahead that it needs."""

    def __init__(self, pairs: list[tuple[str, str]], word_end: str = ""):
        self.rank = {p: i for i, p in reversed(list(enumerate(pairs)))}
        self.word_end = word_end
        self.lookahead = self._lookahead(pairs)

    def _size(self, token: str) -> int:
        return len(token) - len(self.word_end) if self.word_end and token.endswith(self.word_end) else len(token)

    def _lookahead(self, pairs: list[tuple[str, str]]) -> int:
        """Symbols after a token's end that can decide whether the token stays as it is."""
        reach: dict[str, int] = {}  # part -> how far to see whether a merge takes it to the right
        ends: dict[str, set[str]] = {}  # token -> itself and the parts at its right end
        for left, right in pairs:
            needed = max((reach.get(p, 0) for p in ends.get(right, {right})), default=0)
            reach[left] = max(reach.get(left, 0), self._size(right) + needed)
            ends.setdefault(left + right, {left + right}).update(ends.get(right, {right}))
        return max((reach.get(p, 0) for parts in ends.values() for p in parts), default=0)

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to ``parts``: always the first in the list, leftmost first."""
        rank, none = self.rank.get, len(self.rank)
        ranks = [rank(p, none) for p in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
        return parts

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, each as soon as it can't change any more."""
        window = 2 * self.lookahead + 64
        held: list[str] = []
        for symbol in symbols:
            if len(held) >= window:
                at = 0
                for token in self.merge(held.copy()):
                    if at + len(token) + self.lookahead > len(held):
                        break
                    at += len(token)
                    yield token
                held = held[at:]
                window = len(held) + self.lookahead + 64
            held.append(symbol)
        if held:
            held[-1] += self.word_end
            yield from self.merge(held)


class Encoder:
    """Texts -> ids (little-endian 32-bit integers) under a tokenizer file with BPE merges.

    The file's own normalizer and word splitter prepare the text; they must not look beyond
    white space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.merges = Merges([tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.code = {t: i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            known = b"".join(self.code[t] for t in self.merges.stream(part) if t in self.code)
            if len(part) <= 64:
                self.parts[part] = known
        return known

    def _text(self, text: str) -> bytes:
        pieces = self.find_special.split(text) if self.find_special else [text]
        return b"".join(self.special[p] if i % 2 else b"".join(
            self._part(s) for s, _ in self.split(self.normalize(p))) for i, p in enumerate(pieces) if p)

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the words of ``texts`` that are new, many in one call of the word splitter."""
        if len(self.words) > REMEMBERED or len(self.parts) > REMEMBERED:
            self.parts, self.words = {}, {"": b""}
        new = []
        for word in set().union(*texts).difference(self.words):
            if word.split() == [word]:
                new.append(word)
            else:  # other white space would part it, or vanish, among the rest
                self.words[word] = self._text(word)
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            line = self.normalize(" ".join(some))
            sizes = [len(w) for w in line.split(" ")]
            if len(sizes) != len(some) or (self.find_special and self.find_special.search(" ".join(some))):
                for word in some:
                    self.words[word] = self._text(word)
                continue
            codes: list[list[bytes]] = [[] for _ in some]
            k, end = 0, sizes[0]
            for part, (start, _) in self.split(line):
                while start >= end:
                    k += 1
                    end += 1 + sizes[k]
                codes[k].append(self._part(part))
            for word, code in zip(some, codes, strict=True):
                self.words[word] = b"".join(code)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        self.learn(words)
        for w in words:
            yield b"".join(map(self.words.__getitem__, w))


class Decoder:
    """Ids -> text in blocks, holding back only an unfinished character.

    A file that names a byte-level decoder gets the bytes back as UTF-8 text; one that names
    none gets its tokens as they are, with blanks between them."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in spec["model"]["vocab"].items()} | self.special
        self.bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        if self.bytes:
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = [b for b in range(256) if b not in plain]
            value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
            self.token = {i: t.encode() if i in self.special else bytes(value[c] for c in t)
                          for i, t in self.token.items()}

    def blocks(self, ids: bytes) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * IDS_PER_BLOCK):
            tokens = map(self.token.__getitem__, np.frombuffer(ids[at:at + 4 * IDS_PER_BLOCK], "<u4").tolist())
            yield state.decode(b"".join(tokens)) if self.bytes else " " * (at > 0) + " ".join(tokens)
        if self.bytes:
            yield state.decode(b"", True)


def encoded(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text) and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers),
    decoded_sha256 (of the decoded text) and, if wanted, the ``ids``.  A null text is an empty
    one; repeated rows get a row each; no documents give no rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = Encoder(tokenizer_file), Decoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                rows = []
                for ids in encoder.encode(part["text"].tolist()):
                    text = hashlib.sha256()
                    for block in decoder.blocks(ids):
                        text.update(block.encode())
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), text.hexdigest(),
                                 np.frombuffer(ids, "<i4") if with_ids else None))
                out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"])
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").array)
                yield out if with_ids else out.drop(columns="ids")

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, schema + (", ids array<int>" if with_ids else ""))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the ids and decoded text of every document."""
    return encoded(read_source(spark, sf_dir, "documents"),
                   os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
