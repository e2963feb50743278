"""A range coder for token ids that codes many independent blocks side by side.

Ids are cut into blocks of ``BLOCK`` ids.  Every block is coded on its own and has
its own checksum, so damage stays in one block.  Step t codes id t of all blocks
with one set of NumPy operations.

The model mixes three orders.  After the last two ids, and after the last one, it
expects the id that followed most often.  The symbol coded says which expectation
came true; its share of the range depends on how reliable both are.  If none did,
the id follows with its order-0 share: its frequency among all ids given.  All of
this is counted once over the ids given and stored beside the blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 512
PAIR_BITS = 16
#: An expectation counts from so many hits on, and is the more reliable the larger its part of all followers.
LEAST_HITS = 6
RELIABLE = np.array([0.06, 0.2, 0.5])
SHARE_BITS = 12
LEAST_SHARE = 16
#: Shares by the reliability of both expectations and the symbol; a fourth symbol is never used.
KINDS = 64
RANGE_BITS = 48
TOP = RANGE_BITS - 16
LEAST = 1 << TOP
REST = LEAST - 1
#: With more ids, the range is widened between the symbol and the id, too.
FEW = 1 << 22
#: So many steps are prepared together.
SLAB = 16


def _pair(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A number below 2**PAIR_BITS for the last two ids."""
    return last * 773 + before & (1 << PAIR_BITS) - 1


def _expect(contexts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """By context, the id that followed most often plus 1, and in the two low bits how reliable it is; 0 for none."""
    bits = int(ids.max()).bit_length()
    follows = contexts << bits | ids
    if size << bits <= 1 << 32:
        follows = follows.astype(np.uint32)
    follows.sort()
    begin = np.flatnonzero(np.append(True, follows[1:] != follows[:-1]))
    hits = np.diff(begin, append=len(follows))
    often = np.flatnonzero(hits >= LEAST_HITS)
    often = often[np.argsort(hits[often], kind="stable")]
    best = follows[begin[often]].astype(np.int64)
    context = best >> bits
    level = np.searchsorted(RELIABLE, hits[often] / np.bincount(contexts, minlength=size)[context], "right")
    table = np.zeros(size, np.int64)
    table[context] = np.where(level > 0, (best & (1 << bits) - 1) + 1 << 2 | level, 0)  # the last one stays: most hits
    return table


class _Model:
    """What was counted over all ids, as read-only tables."""

    def __init__(self, often: np.ndarray, single: np.ndarray, pair: np.ndarray, shares: np.ndarray):
        self.tables = often, single, pair, shares
        self.total, self.no_id = int(often.sum()), len(often)
        #: Behind the last id stands one that takes the whole range.
        self.often, self.below = np.append(often, self.total), np.append(np.cumsum(often) - often, 0)
        self.single = single >> 2 << 6 | (single & 3) << 2
        self.pair = pair >> 2 << 6 | (pair & 3) << 4
        self.shares = shares
        self.starts = (np.cumsum(shares.reshape(-1, 4), axis=1) - shares.reshape(-1, 4)).reshape(-1)

    def expected(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """64 times the ids, plus 1, expected by two and by one id, with their reliability; and where their shares begin."""
        two, one = self.pair.take(_pair(last, before)), self.single.take(last)
        return two, one, two & 48 | one & 12

    def pack(self) -> bytes:
        return zlib.compress(b"".join(t.astype("<u4").tobytes() for t in self.tables), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> _Model:
        values = np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64)
        ids = (len(values) - (1 << PAIR_BITS) - KINDS) // 2
        return cls(*np.split(values, [ids, 2 * ids, 2 * ids + (1 << PAIR_BITS)]))


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The packed model, 16-bit digits of all blocks end to end, digits per block, and a CRC-32 per block.

    Ids may be any numbers from 0 that a vocabulary has; the model takes room in
    proportion to the largest.
    """
    if not len(ids):
        return b"", np.zeros(0, "<u2"), np.zeros(0, np.uint16), np.zeros(0, np.uint32)
    if ids.min() < 0 or ids.max() >= 1 << 28:
        raise ValueError("token ids must be from 0 to 2^28 - 1")
    lanes = -(-len(ids) // BLOCK)
    table = np.full((lanes, BLOCK), ids[-1], "<u4")
    table.reshape(-1)[:len(ids)] = ids
    checks = np.array([zlib.crc32(row) for row in table], np.uint32)
    steps = np.zeros((BLOCK + 2, lanes), np.int64)  # two ids 0 stand before each block
    steps[2:] = table.T
    before, last, now = (steps[i:BLOCK + i] for i in range(3))
    often = np.bincount(now.reshape(-1))
    single = _expect(last.reshape(-1), now.reshape(-1), len(often))
    pair = _expect(_pair(last, before).reshape(-1), now.reshape(-1), 1 << PAIR_BITS)
    model = _Model(often, single, pair, np.ones(KINDS, np.int64))
    kinds, seen = np.zeros((BLOCK, lanes), np.int8), np.zeros(KINDS, np.int64)
    for t in range(0, BLOCK, SLAB):
        two, one, kind = model.expected(last[t:t + SLAB], before[t:t + SLAB])
        found = now[t:t + SLAB] + 1
        missed = (two >> 6 != found).view(np.int8)
        kind += missed + missed * (one >> 6 != found)
        kinds[t:t + SLAB] = kind
        seen += np.bincount(kind.reshape(-1), minlength=KINDS)
    seen = seen.reshape(-1, 4)
    shares = LEAST_SHARE + seen * ((1 << SHARE_BITS) - 3 * LEAST_SHARE) // np.maximum(seen.sum(1), 1)[:, None]
    shares[:, 3] = 0
    shares[:, 2] += (1 << SHARE_BITS) - shares.sum(1)
    model = _Model(often, single, pair, shares.reshape(-1))

    low, size = np.zeros(lanes, np.int64), np.full(lanes, (1 << RANGE_BITS) - 1, np.int64)
    digits = np.zeros((4 * BLOCK + 4, lanes), np.int32)
    cells, at = digits.reshape(-1), np.arange(lanes)

    def shift() -> None:
        while len(small := np.flatnonzero(size < LEAST)):
            held, place = low[small], at[small]
            cells[place] = held >> TOP  # bit 16 is a carry, settled at the end
            at[small] = place + lanes
            low[small] = (held & REST) << 16
            size[small] <<= 16

    for t in range(BLOCK):
        if t % SLAB == 0:
            kind = kinds[t:t + SLAB].astype(np.int64)
            found = np.where(kind & 3 == 2, now[t:t + SLAB], model.no_id)
            spans = [values.take(at_) for values, at_ in ((model.starts, kind), (model.shares, kind), (model.below, found), (model.often, found))]
        start, share, below, width = (span[t % SLAB] for span in spans)
        size >>= SHARE_BITS
        low += size * start
        size *= share
        if model.total > FEW:
            shift()
        size //= model.total
        low += size * below
        size *= width
        shift()
    for _ in range(RANGE_BITS // 16):
        cells[at] = low >> TOP
        at += lanes
        low = (low & REST) << 16
    count = at // lanes
    digits = digits[:count.max()]
    for row in range(len(digits) - 1, 0, -1):
        digits[row - 1] += digits[row] >> 16
    digits, used = digits.T, np.arange(len(digits)) < count[:, None]
    return model.pack(), (digits[used] & 0xFFFF).astype("<u2"), count.astype(np.uint16), checks


def decode(packed: bytes, digits: np.ndarray, count: np.ndarray, checks: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids behind the output of ``encode``; raises ValueError if a block is damaged."""
    lanes = len(count)
    if not lanes:
        return np.zeros(0, np.int32)
    model = _Model.unpack(packed)
    by_share = np.repeat(np.arange(model.no_id, dtype=np.int32), model.often[:-1])
    symbols = np.repeat(np.tile(np.arange(4, dtype=np.int8), KINDS // 4), model.shares)
    at = np.cumsum(count.astype(np.int64)) - count
    # A damaged block may read on behind the last digit.
    digits = np.append(digits.astype(np.int64), np.zeros(4 * BLOCK + 4, np.int64))
    value, size = digits[at] << 32 | digits[at + 1] << 16 | digits[at + 2], np.full(lanes, (1 << RANGE_BITS) - 1, np.int64)
    at += 3
    last = before = np.zeros(lanes, np.int64)
    out = np.zeros((BLOCK, lanes), np.int32)

    def shift() -> None:
        while len(small := np.flatnonzero(size < LEAST)):
            place = at[small]
            value[small] = value[small] << 16 | digits[place]
            at[small] = place + 1
            size[small] <<= 16

    for t in range(BLOCK):
        two, one, kind = model.expected(last, before)
        size >>= SHARE_BITS
        target = np.minimum(value // size, (1 << SHARE_BITS) - 1)
        target += kind << SHARE_BITS - 2
        symbol = symbols.take(target)
        kind += symbol
        value -= size * model.starts.take(kind)
        size *= model.shares.take(kind)
        if model.total > FEW:
            shift()
        size //= model.total
        new = symbol == 2
        found = np.where(new, by_share.take(value // size, mode="clip"), model.no_id)
        value -= size * model.below.take(found)
        size *= model.often.take(found)
        shift()
        before, last = last, np.where(new, found, (np.where(symbol == 0, two, one) >> 6) - 1)
        out[t] = last
    table = np.ascontiguousarray(out.T)
    for row, check in zip(table, checks.tolist()):
        if zlib.crc32(row) != check:
            raise ValueError("a block of token ids does not match its checksum")
    return table.reshape(-1)[:total]
