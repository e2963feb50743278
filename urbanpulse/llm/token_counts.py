"""Count subword tokens by merging all distinct pre-tokens of a batch at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm import fingerprints as fp

LONG_WORD = 256
CACHED_WORDS = 1 << 20
NO_PAIR = np.int32(2**31 - 1)
PRE_TOKENS = re.compile(r" *[^ ]+| +")
PROBES = ("", " ", "a  b", " The quick\nbrown fox, 1234 times!  ", "été 你好 <s> </s> ▁x", "aaaaaaaaaaaaaaa")


class PieceCounter:
    """Token counts of a byte-fallback BPE model in sentencepiece format.

    A text is cut before every run of spaces, which no piece crosses.  The
    symbols of all new pre-tokens lie end to end in one array; each round
    merges the best pair of every pre-token that still has one, until none is
    left.  Pre-tokens of over ``LONG_WORD`` characters go to the library.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
        symbols = {p: k for k, p in enumerate(pieces)}
        for p in pieces:
            for c in p:
                symbols.setdefault(c, len(symbols))
        rank = {s: k for k, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted((symbols[p[:i]] << 32 | symbols[p[i:]], rank[s], symbols[p]) for p, s in pieces.items()
                       for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self.pairs, self.ranks, self.merged = np.array([x[0] for x in pairs] + [2**63 - 1]), \
            np.array([x[1] for x in pairs] + [NO_PAIR], np.int32), np.array([x[2] for x in pairs] + [0], np.int64)
        chars = sorted((ord(p), k) for p, k in symbols.items() if len(p) == 1)
        self.chars, self.char_symbols = np.array([c for c, _ in chars]), np.array([k for _, k in chars], np.int64)
        self.size = len(symbols)
        self.weights = np.ones(self.size + 5, np.int64)  # a character that is no piece costs its UTF-8 bytes
        for p, k in symbols.items():
            if p not in pieces:
                self.weights[k] = len(p.encode())
        self.weights[self.size:] = range(5)
        self.known: dict[str, int] = {}
        if any("▁" in p.lstrip("▁") for p in pieces) or self.count(list(PROBES)) != [len(x) for x in sp.encode(list(PROBES))]:
            raise ValueError("not a plain byte-fallback BPE model with a leading-space prefix")

    def _best(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        hit = self.pairs[at] == keys
        return np.where(hit, self.ranks[at], NO_PAIR), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token (leading spaces written as U+2581)."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        extra = self.size + 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        symbols = np.where(self.chars[at] == codes, self.char_symbols[at], extra)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        counts = np.zeros(len(words), np.int64)
        rank, into = np.full(len(symbols), NO_PAIR), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner], into[inner] = self._best(symbols[inner], symbols[inner + 1])
        while len(symbols):
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(heads, len(owner)))
            least = np.minimum.reduceat(rank, heads)
            alive = np.repeat(least < NO_PAIR, lengths)
            if not alive.all():  # finished: count and put away
                np.add.at(counts, owner[~alive], self.weights[symbols[~alive]])
                symbols, owner, rank, into = symbols[alive], owner[alive], rank[alive], into[alive]
                lengths, least = lengths[least < NO_PAIR], least[least < NO_PAIR]
                if not len(symbols):
                    break
            best = np.flatnonzero(rank == np.repeat(least, lengths))
            best = best[np.diff(owner[best], prepend=-1) != 0]
            symbols[best] = into[best]
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            best = best - np.arange(len(best))
            symbols, owner, rank, into = symbols[keep], owner[keep], rank[keep], into[keep]
            for i in (best, best[best > 0] - 1):
                same = (i + 1 < len(owner)) & (owner[i] == owner[np.minimum(i + 1, len(owner) - 1)])
                rank[i] = NO_PAIR
                i = i[same]
                rank[i], into[i] = self._best(symbols[i], symbols[i + 1])
        return counts

    def count(self, texts: list[str]) -> list[int]:
        split = []
        for t in texts:
            if "▁" in t:
                t = t.replace("▁", " ")
            plain = t and t[0] != " " and t[-1] != " " and "  " not in t
            split.append(t.split(" ") if plain else [w[1:] for w in PRE_TOKENS.findall(" " + t)] if t else [])
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        short = [w for w in new if len(w) < LONG_WORD]
        self.known.update(zip(short, self.merge(["▁" + w.replace(" ", "▁") for w in short]).tolist()))
        self.known.update((w, len(self.library.encode(w)) if w else 1) for w in new if len(w) >= LONG_WORD)
        return [sum(map(self.known.__getitem__, words)) for words in split]


_counters: dict[str, PieceCounter] = {}


def _counter(name: str) -> PieceCounter:
    if name not in _counters:
        with open(SparkFiles.get(name), "rb") as f:
            _counters[name] = PieceCounter(f.read())
    return _counters[name]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``) of each whole text.

    ``model_path`` is sent to the executors by Spark.  Null text is empty and
    has no tokens; repeated rows are counted each.
    """
    name = model_path.rsplit("/", 1)[-1]
    docs.sparkSession.sparkContext.addFile(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            for lo, hi, _, offsets in fp.slices(batch.column("text")):
                texts = batch.column("text").slice(lo, hi - lo).fill_null("").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(lo, hi - lo), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                    "n_tokens": pa.array(counter.count(texts), pa.int64())})

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
