"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict the next id. The order-0 model counts the ids seen so far in the block. The order-1 and
order-2 models predict the id that most recently followed the same one or two ids. The distributions are mixed
linearly, weighted by each model's accuracy so far, and the mixture drives a range coder. Orders 1 and 2 are
updated after every id; the counts and weights are updated at increasing intervals.

The model is reset for every block, so blocks can be decoded independently. Coding within a block is sequential,
so it is vectorized across blocks, which run in lockstep with one block per NumPy lane. A block's encoded bytes do
not depend on the other lanes.

Block layout (header fields are little-endian)::

    4 bytes   magic "OBR1"
    uint32    CRC-32 of everything after this field
    uint32    CRC-32 of the ids as little-endian uint32
    uint32    number of ids
    uint32    size of the alphabet field
    alphabet  the block's sorted distinct ids as uint32 deltas, split into byte planes and deflated
    payload   the range coder's output, as big-endian 32-bit words
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from offblock.llm.batches import sizes_to_offsets

MAX_BLOCK_IDS = 2**16

# Limits on the ids and blocks per lockstep batch. Larger batches are faster but use 10 to 20 bytes of memory per id.
_ENCODED_IDS = 3_000_000
_DECODED_IDS = 18_000_000
_STEPPED_BLOCKS = 4096
_MODELLED_BLOCKS, _STEPS_AT_ONCE = 24, 32

_MAGIC = b"OBR1"
_FRAME, _HEADER = "<4sI", "<III"
_FRAME_BYTES = struct.calcsize(_FRAME)
_HEADER_BYTES = struct.calcsize(_HEADER)

# The range is renormalized by one word when it falls below 2 ** _LOW_BITS. It stays within 52 bits, so doubles
# represent the coder's integers exactly, and floating-point division is much faster than integer division.
_LOW_BITS, _WORD_BITS = 20, 32
_RENORM_FACTORS = np.array([1.0, 2.0**_WORD_BITS])

_ORDER2_SLOTS, _ORDER2_MULTIPLIER = 2**11, 1267
# Keeps the total frequency below the minimum range.
_MAX_WEIGHT = 2**18


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


class _ContextMixer:
    """Context-mixing model for a batch of blocks, indexed along the last axis.

    A symbol is an id's index in its block's alphabet. Its frequency is its order-0 count plus a boost from each
    higher-order model that predicts it. `predictions` and `boosts` hold orders 1 and 2 along their first axis.
    All arithmetic is integer, so results are deterministic across platforms.
    """

    def __init__(self, alphabet_sizes: Sequence[int]):
        self._sizes = np.array(alphabet_sizes, np.int32)
        self.first = sizes_to_offsets(self._sizes)[:-1]
        # Store each symbol's count next to its exclusive prefix sum so that one memory access reads both.
        self._order0 = np.ones((self._sizes.sum(), 2), np.int32)
        # Counts of order-1 hits, order-2 hits and misses per block, split by whether the predictions differ or agree.
        self._outcomes = np.zeros((3, 2, len(self._sizes)), np.int64)
        self._reweigh()

    def _reweigh(self) -> None:
        counts = self._order0[:, 0]
        self._total = np.add.reduceat(counts, self.first, dtype=np.int32)
        self._origin, self._symbol_at = sizes_to_offsets(self._total)[:-1], None
        self._order0[:, 1] = sizes_to_offsets(counts)[:-1] - np.repeat(
            self._origin, self._sizes
        )
        # If both orders agree, their weights sum to their odds of being correct. Otherwise each gets half its own odds.
        weights = self._total * (self._outcomes[:2] + 1) // (2 * self._outcomes[2] + 16)
        # Store a base weight and an agreement bonus, which is cheaper to apply than a conditional select.
        self._weights = (
            np.diff(np.minimum(weights, _MAX_WEIGHT), axis=1, prepend=0)
            .swapaxes(0, 1)
            .astype(np.int32, "C")
        )

    def learn(self, symbols: np.ndarray, predictions: np.ndarray) -> None:
        """Update the counts and weights from a sequence of steps."""
        indices = np.add(self.first, symbols, order="F").ravel(order="F")
        self._order0[:, 0] += 2 * np.bincount(indices, minlength=len(self._order0))
        hits = predictions == symbols
        agree = predictions[0] == predictions[1]
        for outcome_counts, outcome in zip(
            self._outcomes, [*hits, ~(hits[0] | hits[1])]
        ):
            outcome_counts += [
                (outcome & mask).sum(axis=0, dtype=np.uint16)
                for mask in (~agree, agree)
            ]
        self._reweigh()

    def mix(self, predictions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequency boost for each prediction, and the total frequency."""
        agree = predictions[0] == predictions[1]
        base, bonus = self._weights if agree.ndim == 1 else self._weights[:, :, None]
        boosts = base + bonus * agree
        return boosts, self._total + boosts[0] + boosts[1]

    def interval(
        self, symbols: np.ndarray, predictions: np.ndarray, boosts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and width of each symbol's cumulative frequency interval."""
        order0 = self._order0.take(self.first + symbols, axis=0)
        start_boosts = boosts * (predictions < symbols)
        width_boosts = boosts * (predictions == symbols)
        return (
            order0[..., 1] + start_boosts[0] + start_boosts[1],
            order0[..., 0] + width_boosts[0] + width_boosts[1],
        )

    def locate(
        self, target: np.ndarray, predictions: np.ndarray, boosts: np.ndarray
    ) -> np.ndarray:
        """Return the symbol whose interval contains `target`."""
        if self._symbol_at is None:
            symbols = np.arange(len(self._order0)) - np.repeat(self.first, self._sizes)
            self._symbol_at = np.repeat(symbols.astype(np.uint16), self._order0[:, 0])
        # Subtract the part of each boost that precedes the target to get a position in the order-0 counts.
        offsets = target - self._order0.take(self.first + predictions, axis=0)[..., 1]
        order2_is_lower = predictions[1] < predictions[0]
        offsets[0] -= boosts[1] * order2_is_lower
        offsets[1] -= boosts[0] * ~order2_is_lower
        preceding_boosts = np.minimum(
            np.maximum(offsets, np.zeros_like(offsets)), boosts
        )
        return self._symbol_at.take(
            self._origin + (target - preceding_boosts[0] - preceding_boosts[1])
        )


def _epoch_slices(num_steps: int) -> list[slice]:
    """Split the steps into epochs between mixer updates. Epochs grow to amortize the cost of rebuilding its tables."""
    starts = [
        start
        for start in (0, 32, 128, 512, 1024, 2048, *range(4096, num_steps, 4096))
        if start < num_steps
    ]
    return list(map(slice, starts, [*starts[1:], num_steps]))


def _order2_context(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash two consecutive symbols into an order-2 context slot."""
    return (first * _ORDER2_MULTIPLIER + second) & (_ORDER2_SLOTS - 1)


def _context_predictions(symbols: np.ndarray) -> np.ndarray:
    """Return the order-1 and order-2 predictions for each step: the context's latest successor, or 0 if unseen."""
    padded = np.concatenate([np.zeros(2, np.uint16), symbols])
    predictions = np.zeros((2, len(symbols)), np.uint16)
    for order_predictions, contexts in zip(
        predictions, (padded[1:-1], _order2_context(padded[:-2], padded[1:-1]))
    ):
        sorted_contexts, indices = _sort_with_indices(contexts)
        order_predictions[indices[1:]] = symbols.take(indices[:-1]) * (
            sorted_contexts[1:] == sorted_contexts[:-1]
        )
    return predictions


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort a block's values and return them with their original indices."""
    dtype = np.uint32 if values.itemsize <= 2 else np.uint64
    packed = np.sort(values.astype(dtype) << 16 | np.arange(len(values), dtype=dtype))
    return packed >> 16, (packed & 0xFFFF).astype(np.intp)


def _words_to_int(words: np.ndarray) -> int:
    return int.from_bytes(words.astype(">u4").tobytes())


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _build_alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `ids`, returning the sorted distinct ids and each id's index among them."""
    sorted_ids, indices = _sort_with_indices(ids)
    is_new = np.concatenate([[True], sorted_ids[1:] != sorted_ids[:-1]])
    symbols = np.empty(len(ids), np.uint16)
    symbols[indices] = np.cumsum(is_new, dtype=np.uint16) - 1
    return sorted_ids[is_new], symbols


def _serialize_frame(ids: np.ndarray, alphabet: np.ndarray, payload: bytes) -> bytes:
    deltas = np.diff(alphabet, prepend=0).astype("<u4")
    compressed = zlib.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
    body = (
        struct.pack(_HEADER, _checksum(ids), len(ids), len(compressed))
        + compressed
        + payload
    )
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body)) + body


class _ParsedFrame(NamedTuple):
    checksum: int
    length: int
    alphabet: np.ndarray
    payload: np.ndarray


def _parse_frame(block: bytes) -> _ParsedFrame:
    body = memoryview(block)[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("a block's bytes do not match its checksum")
    checksum, num_ids, alphabet_bytes = struct.unpack_from(_HEADER, body)
    planes = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES:][:alphabet_bytes]), np.uint8
    )
    alphabet = np.cumsum(planes.reshape(4, -1).T.copy().view("<u4"), dtype="<u4")
    return _ParsedFrame(
        checksum,
        num_ids,
        alphabet,
        np.frombuffer(body[_HEADER_BYTES + alphabet_bytes :], ">u4"),
    )


def _fill_intervals(
    blocks: Sequence[np.ndarray], intervals: np.ndarray
) -> list[np.ndarray]:
    """Write each step's interval start, width and total frequency to `intervals`, and return the blocks' alphabets."""
    # The first axis holds the symbols, the order-1 predictions and the order-2 predictions.
    inputs = np.zeros((3, intervals.shape[1], len(blocks)), np.uint16)
    alphabets = []
    for lane, ids in enumerate(blocks):
        alphabet, symbols = _build_alphabet(ids)
        inputs[0, : len(ids), lane], inputs[1:, : len(ids), lane] = (
            symbols,
            _context_predictions(symbols),
        )
        alphabets.append(alphabet)
    mixer = _ContextMixer([len(alphabet) for alphabet in alphabets])
    for epoch in _epoch_slices(intervals.shape[1]):
        symbols = inputs[0, epoch]
        predictions = inputs[1:, epoch]
        boosts, intervals[2, epoch] = mixer.mix(predictions)
        intervals[0, epoch], intervals[1, epoch] = mixer.interval(
            symbols, predictions, boosts
        )
        if epoch.stop < intervals.shape[1]:
            mixer.learn(symbols, predictions)
    for lane, ids in enumerate(blocks):
        # Pad shorter blocks with probability-1 intervals, which leave the coder state unchanged.
        intervals[:, len(ids) :, lane] = [[0], [1], [1]]
    return alphabets


def _encode(blocks: Sequence[np.ndarray]) -> list[bytes]:
    if not all(1 <= len(ids) <= MAX_BLOCK_IDS for ids in blocks):
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    # All ids are known up front, so model a few blocks at a time to keep their tables in the CPU cache.
    intervals = np.empty((3, max(map(len, blocks)), len(blocks)), np.int32)
    alphabets = []
    for lanes in (
        slice(offset, offset + _MODELLED_BLOCKS)
        for offset in range(0, len(blocks), _MODELLED_BLOCKS)
    ):
        alphabets += _fill_intervals(blocks[lanes], intervals[:, :, lanes])

    # Only the range depends on the previous step. Record the increments to its lower bound and sum them afterwards.
    range_size = np.full(len(blocks), 2.0**_LOW_BITS)
    num_steps = intervals.shape[1]
    increments = np.zeros((len(blocks), num_steps + 1))
    starts_word = np.ones((len(blocks), num_steps + 1), bool)
    for chunk in (
        slice(offset, min(offset + _STEPS_AT_ONCE, num_steps))
        for offset in range(0, num_steps, _STEPS_AT_ONCE)
    ):
        starts, widths, units = intervals[:, chunk].astype(float)
        renorm_mask = np.empty(starts.shape, bool)
        for width, unit, needs_renorm in zip(widths, units, renorm_mask):
            np.floor(range_size / unit, out=unit)
            range_size = unit * width
            range_size *= _RENORM_FACTORS.take(
                np.less(range_size, 2.0**_LOW_BITS, out=needs_renorm)
            )
        increments[:, chunk], starts_word[:, 1:][:, chunk] = (
            starts * units
        ).T, renorm_mask.T

    frames = []
    for ids, alphabet, lane_increments, lane_starts_word in zip(
        blocks, alphabets, increments, starts_word
    ):
        # A word's increments sum to at most 52 bits; the high bits carry into the preceding words.
        word_sums = np.bincount(lane_starts_word.cumsum(), lane_increments)[1:].astype(
            np.int64
        )
        code = _words_to_int(word_sums) + (
            _words_to_int(word_sums >> _WORD_BITS) << _WORD_BITS
        )
        frames.append(
            _serialize_frame(ids, alphabet, code.to_bytes(4 * len(word_sums)))
        )
    return frames


def _decode(blocks: Sequence[_ParsedFrame]) -> Iterator[np.ndarray]:
    checksums, lengths, alphabets, payloads = zip(*blocks)
    mixer = _ContextMixer([len(alphabet) for alphabet in alphabets])
    symbols = np.empty((max(lengths), len(blocks)), np.uint16)
    words = np.concatenate(payloads, dtype=np.uint32)
    cursor = sizes_to_offsets([len(payload) for payload in payloads])[:-1]
    code = words[cursor].astype(float)
    range_size = np.full(len(blocks), 2.0**_LOW_BITS)
    # A single table stores the latest successor of each context: all order-1 contexts, then all order-2 contexts.
    order2_offsets = sum(map(len, alphabets)) + np.arange(len(blocks)) * _ORDER2_SLOTS
    successors = np.zeros(order2_offsets[-1] + _ORDER2_SLOTS, np.uint16)
    contexts = np.stack([mixer.first, order2_offsets])
    previous = np.zeros(len(blocks), np.uint16)

    for epoch in _epoch_slices(len(symbols)):
        should_update = epoch.stop < len(symbols)
        epoch_predictions = []
        for symbol in symbols[epoch]:
            predictions = successors.take(contexts)
            if should_update:
                epoch_predictions.append(predictions)
            boosts, total = mixer.mix(predictions)
            range_size = np.floor(range_size / total)
            # Lanes past the end of their block decode garbage, so clamp the code to keep table lookups in bounds.
            code = np.minimum(code, range_size * total - 1)
            symbol[:] = mixer.locate(
                (code / range_size).astype(np.int32), predictions, boosts
            )
            start, width = mixer.interval(symbol, predictions, boosts)
            code -= range_size * start
            range_size *= width
            (renorm_lanes,) = (range_size < 2**_LOW_BITS).nonzero()
            cursor[renorm_lanes] = next_cursor = cursor[renorm_lanes] + 1
            code[renorm_lanes] = code[renorm_lanes] * 2**_WORD_BITS + words.take(
                next_cursor, mode="clip"
            )
            range_size[renorm_lanes] *= 2**_WORD_BITS

            successors[contexts[0]] = successors[contexts[1]] = symbol
            np.add(mixer.first, symbol, out=contexts[0])
            np.add(order2_offsets, _order2_context(previous, symbol), out=contexts[1])
            previous = symbol
        if should_update:
            mixer.learn(symbols[epoch], np.stack(epoch_predictions, axis=1))

    for lane_symbols, checksum, length, alphabet in zip(
        np.ascontiguousarray(symbols.T), checksums, lengths, alphabets
    ):
        ids = alphabet.take(lane_symbols[:length])
        if _checksum(ids) != checksum:
            raise CorruptBlockError("a block's ids do not match its checksum")
        yield ids


def _process_in_lockstep(
    blocks: Iterable, get_length: Callable, process_batch: Callable, max_ids: int
) -> Iterator:
    batch, max_length = [], 0
    for block in blocks:
        batch.append(block)
        max_length = max(max_length, get_length(block))
        if len(batch) * max_length >= max_ids or len(batch) == _STEPPED_BLOCKS:
            yield from process_batch(batch)
            batch, max_length = [], 0
    if batch:
        yield from process_batch(batch)


def encode_blocks(blocks: Iterable[np.ndarray]) -> Iterator[bytes]:
    """Compress a stream of blocks, each containing 1 to `MAX_BLOCK_IDS` unsigned 32-bit ids."""
    return _process_in_lockstep(blocks, len, _encode, _ENCODED_IDS)


def decode_blocks(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Decompress a stream of blocks into arrays of ids. Raises `CorruptBlockError` if a block is corrupt."""
    return _process_in_lockstep(
        map(_parse_frame, blocks), lambda block: block.length, _decode, _DECODED_IDS
    )
