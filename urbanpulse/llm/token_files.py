"""Write a corpus as compressed token ids in document order, and read it back."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.llm import fingerprints as fp
from urbanpulse.llm import range_coder

STRIPE_IDS = 1 << 21
CACHED_WORDS = 700_000
GROUPED_WORDS = 5000
SLICE_BYTES = 1 << 22
FULL, LETTER, STOP, LEAD, TAIL = 1, 2, 4, 8, 16
KINDS = np.zeros(256, np.uint8)
#: First bytes of characters that are no white space.
KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xEA)]] |= FULL
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] |= LETTER
KINDS[list(b".,;:!?\n*#$%&")] |= STOP
#: Bytes of accented Latin letters: none is 0xC3 with 0x97 or 0xB7, the signs for times and divided by.
KINDS[0xC3:0xCA] |= LEAD
KINDS[[i for i in range(0x80, 0xC0) if i not in (0x97, 0xB7)]] |= TAIL
#: Words that byte-level tokenizers keep whole: letters or marks with at most a space before them.
WHOLE = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[!-/:-@\[-`{-~]+)")
#: Byte-level vocabularies write visible bytes as their Latin-1 characters and the others from U+0100 on.
CHARACTERS = np.arange(256, dtype="<u4")
_unseen = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
CHARACTERS[_unseen] = np.arange(0x100, 0x100 + len(_unseen))
CHARACTERS[0x0A] = 0x0A
STRIPES = ("part int, stripe int, doc_ids array<long>, lengths array<int>, n_ids long, "
           "frequencies binary, digits binary, sizes binary, checks binary")


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where texts can be cut without changing a token.

    Byte-level tokenizers split texts into words first.  Their patterns never
    cross these places: before a space with a visible character behind it, between a
    Latin letter and a stop, sign or line break, and between a single line break and a
    letter.  Every text begins a word.
    """
    kinds = KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & (kinds[1:] & FULL > 0)
    letter = kinds[:-1] & LETTER > 0
    letter[1:] |= (kinds[:-2] & LEAD > 0) & (kinds[1:-1] & TAIL > 0)
    cut[1:-1] |= (kinds[1:] & STOP > 0) & letter
    cut[2:-1] |= (kinds[2:] & LETTER > 0) & (data[1:-1] == 0x0A) & (kinds[:-2] & FULL > 0)
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class WordTokenizer:
    """Encodes texts word by word with a byte-level BPE tokenizer, each new word once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        special = [(t.content, i) for i, t in self.library.get_added_tokens_decoder().items()
                   if t.special and not (t.lstrip or t.rstrip or t.normalized or t.single_word)]
        self.mark, self.mark_id = special[0] if special else ("", -1)
        vocabulary, added = self.library.get_vocab(), self.library.get_added_tokens_decoder()
        #: Bytes behind every id: a byte-level token has one character a byte.
        self.n_bytes = np.zeros(1 + max(vocabulary.values()), np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token.encode()) if i in added else len(token)
        #: The same merges without the search for words, for words that are known to stay whole.
        self.merges = None
        cut = self.library.pre_tokenizer
        if isinstance(self.library.model, models.BPE) and isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space \
                and self.library.normalizer is None and not any(WHOLE.fullmatch(t.content) for t in added.values()):
            self.merges = Tokenizer(self.library.model)
            self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.clear()

    def clear(self) -> None:
        """Forget all words.  The ids of word c are size[c] items of ``flat`` from begin[c]."""
        self.codes: dict[str, int] = {}
        self.flat, self.size, self.begin = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the half of the words that stood in the most calls."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:CACHED_WORDS // 2])
        words = list(self.codes)
        self.codes = {words[old]: new for new, old in enumerate(keep.tolist())}
        self.flat = self.flat[fp.ragged_ranges(self.begin[keep], self.size[keep])]
        self.size, self.uses = self.size[keep], self.uses[keep] // 2
        self.begin = np.cumsum(self.size) - self.size

    def _add(self, words: list[str]) -> None:
        """Encode new words, many in one call.

        Words that stay whole only need the library's merges, and stand one a line.
        Of the others, those with a space and a visible character in front follow
        each other as in a text, and the rest get a special token before them.  The
        bytes behind the ids tell where each word ends.
        """
        whole, plain, odd = [], [], []
        for w in words:
            (whole if self.merges and WHOLE.fullmatch(w) else plain if self.mark and self.mark not in w else odd).append(w)
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i in range(0, len(whole), GROUPED_WORDS):
            lines = np.frombuffer(("\n".join(whole[i:i + GROUPED_WORDS]) + "\n").encode(), np.uint8)
            lengths.append(np.diff(np.flatnonzero(lines == 0x0A), prepend=-1) - 1)
            characters = CHARACTERS[lines].tobytes().decode("utf-32-le")
            ids.append(np.array(self.merges.encode_batch_fast([characters], add_special_tokens=False)[0].ids, np.int32))
        apart = [w if w[0] == " " and "!" <= w[1:2] <= "~" else self.mark + w for w in plain]
        for i in range(0, len(apart), GROUPED_WORDS):
            found = np.array(self.library.encode_batch_fast(["".join(apart[i:i + GROUPED_WORDS])], add_special_tokens=False)[0].ids, np.int32)
            ids.append(found[found != self.mark_id])
        lengths.append(np.array([len(w.encode()) for w in plain], np.int64))
        ids = [np.concatenate(ids)]
        sizes = [np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids[0]]), np.cumsum(np.concatenate(lengths)), "right"), prepend=0)]
        for w in odd:
            ids.append(np.array(self.library.encode(w, add_special_tokens=False).ids, np.int32))
            sizes.append(np.array([len(ids[-1])]))
        self.codes.update(zip(whole + plain + odd, range(len(self.size), len(self.size) + len(words))))
        self.flat, self.size = np.concatenate([self.flat, *ids]), np.concatenate([self.size, *sizes])
        self.begin = np.cumsum(self.size) - self.size
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def _look_up(self, words: list[str]) -> np.ndarray:
        """The code of every one of different words; new ones are encoded first."""
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(codes < 0)):
            unknown = [words[i] for i in new.tolist()]
            self._add(unknown)
            codes[new] = [self.codes[w] for w in unknown]
        self.uses[codes] += 1
        return codes

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end with ``end`` after each text, and the number per text.

        Takes the texts' UTF-8 bytes, and where each begins and the last ends.
        """
        if len(self.codes) > CACHED_WORDS:
            self._forget_rare()
        starts = word_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        bounds = np.append(starts, len(data)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        codes = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        size = self.size[codes]
        ids = self.flat[fp.ragged_ranges(self.begin[codes], size)]
        ends = np.cumsum(np.append(0, size))[np.searchsorted(starts, offsets[1:])]
        return np.insert(ids, ends, end), np.diff(ends, prepend=0) + 1


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(name: str) -> WordTokenizer:
    """The worker process keeps its tokenizer, and the words it knows, for later tasks."""
    if name not in _tokenizers:
        _tokenizers[name] = WordTokenizer(SparkFiles.get(name))
    return _tokenizers[name]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every text, append ``end_id``, and store all ids in ascending doc_id order below ``folder``.

    The files are Parquet with one row per stripe: whole documents of about
    ``STRIPE_IDS`` ids together, range-coded in blocks that are reset and
    checksummed one by one.  Part and stripe number give the order.  Null text
    is empty; rows without a doc_id come first; repeated rows are stored each.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, stripe = _tokenizer(name), TaskContext.get().partitionId(), 0
        held, count = [], 0

        def flush():
            ids = np.concatenate([h[1] for h in held])
            frequencies, digits, sizes, checks = range_coder.encode(ids)
            row = {"part": part, "stripe": stripe, "doc_ids": [d for h in held for d in h[0]], "lengths": np.concatenate([h[2] for h in held]).tolist(),
                   "n_ids": len(ids), "frequencies": frequencies, "digits": digits.tobytes(), "sizes": sizes.tobytes(), "checks": checks.tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("stripe", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                ("n_ids", pa.int64()), ("frequencies", pa.binary()), ("digits", pa.binary()), ("sizes", pa.binary()), ("checks", pa.binary())]))

        for batch in batches:
            for lo, hi, data, offsets in fp.slices(batch.column("text"), SLICE_BYTES):
                ids, lengths = tokenizer.encode(data, offsets, end_id)
                held.append((batch.column("doc_id").slice(lo, hi - lo).to_pylist(), ids.astype(np.int32), lengths))
                count += len(ids)
                if count >= STRIPE_IDS:
                    yield from flush()
                    held, count, stripe = [], 0, stripe + 1
        if held:
            yield from flush()

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, STRIPES).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: doc_id, start (ids before it), n_tokens and ``ids``, little-endian 32-bit integers.

    Raises an error in the task that meets a damaged block.
    """
    stripes = spark.read.schema(STRIPES).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("part").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    parts = stripes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    starts = stripes.select("part", "stripe", F.coalesce(F.sum("n_ids").over(own), F.lit(0)).alias("inner")) \
        .join(parts, "part").select("part", "stripe", (F.col("part_start") + F.col("inner")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                ids = range_coder.decode(row["frequencies"].as_py(), np.frombuffer(row["digits"].as_py(), "<u2"), np.frombuffer(row["sizes"].as_py(), np.uint16),
                                         np.frombuffer(row["checks"].as_py(), np.uint32), row["n_ids"].as_py())
                lengths = row["lengths"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                for lo in range(0, len(lengths), 1000):
                    hi = min(lo + 1000, len(lengths))
                    raw = [ids[a:b].astype("<u4").tobytes() for a, b in zip((ends - lengths)[lo:hi], ends[lo:hi])]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([row["part"].as_py()] * (hi - lo), pa.int32()), "stripe": pa.array([row["stripe"].as_py()] * (hi - lo), pa.int32()),
                        "doc_id": row["doc_ids"].values.slice(lo, hi - lo), "inner": pa.array((ends - lengths)[lo:hi], pa.int64()),
                        "n_tokens": pa.array(lengths[lo:hi], pa.int64()), "ids_crc32": pa.array([zlib.crc32(r) for r in raw], pa.int64()),
                        "ids": pa.array(raw, pa.binary())})

    return stripes.mapInArrow(run, "part int, stripe int, doc_id long, inner long, n_tokens long, ids_crc32 long, ids binary") \
        .join(starts, ["part", "stripe"]) \
        .select("doc_id", (F.col("start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", "ids")
