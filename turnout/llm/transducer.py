"""Tokenizer state machines: a byte-level BPE transducer and an incremental UTF-8 decoder."""

import base64
import os
import struct

# End-of-piece sentinel. This byte never appears in valid UTF-8.
_END = 0xFF
_NO_RANK = 2**32


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse one base64-encoded token and its rank per line. The rank is also the token ID."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BpeTransducer(dict):
    """A lazily built deterministic transducer from bytes to token IDs.

    A state represents bytes that have been read but not yet emitted. For any continuation, they
    end in a prefix of some token, and the bytes before that prefix merge independently. Each such
    prefix gives one candidate tokenization. An arc emits the leading tokens shared by all
    candidates, so lookahead depends on the vocabulary rather than the text length.

    The transducer maps ``state + byte`` to the next state and the emitted IDs, as little-endian
    32-bit integers. Arcs are computed and cached on first use. The cache is cleared when it would
    exceed ``max_arcs``, which bounds memory use at the cost of recomputation.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 800_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._ids = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self._beginnings = {token[:end] for token in ranks for end in range(len(token))}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece of UTF-8 text as packed token IDs. Pieces in the vocabulary are not split."""
        if piece in self._ids:
            return self._ids[piece]
        state, ids = 0, bytearray()
        for byte in piece:
            state, emitted = self[state + byte]
            ids += emitted
        return bytes(ids + self[state + _END][1])

    @property
    def longest_lookahead(self) -> int:
        return max(map(len, self._pending))

    def __missing__(self, arc: int) -> tuple[int, bytes]:
        state_index, byte = divmod(arc, 256)
        pending = self._pending[state_index]
        if byte == _END:
            final_tokens = self._merge(pending)
        else:
            pending += bytes([byte])
            final_tokens = self._settled(pending)
        remaining = pending[sum(map(len, final_tokens)) :]
        emitted = b"".join([self._ids[token] for token in final_tokens])
        if len(self) >= self._max_arcs:
            self._forget()
            return self._state(remaining), emitted
        return self.setdefault(arc, (self._state(remaining), emitted))

    def _settled(self, pending: bytes) -> list[bytes]:
        """Return the leading tokens of ``pending`` that further input cannot change."""
        if pending in self._beginnings:
            return []
        splits = [
            split
            for split in range(1, len(pending) + 1)
            if pending[split:] in self._beginnings
        ]
        return os.path.commonprefix([self._merge(pending[:split]) for split in splits])

    def _merge(self, data: bytes) -> list[bytes]:
        """Apply BPE by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
        get_rank = self._ranks.get
        tokens = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], _NO_RANK) for i in range(len(data) - 1)]
        while (min_rank := min(ranks, default=_NO_RANK)) != _NO_RANK:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(tokens[i] + tokens[i + 1], _NO_RANK)
        return tokens

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = 256 * len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _forget(self) -> None:
        self.clear()
        self._states, self._pending = {b"": 0}, [b""]


# Byte ranges of well-formed UTF-8 sequences (Unicode Standard, table 3-7).
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_RANGES_BY_LEAD_BYTE = {
    lead: rest
    for (low, high), *rest in _UTF8_SEQUENCES
    for lead in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder for tokens that may end in the middle of a character.

    The state is the valid ranges for the next bytes. Invalid sequences are replaced with U+FFFD,
    exactly as if the entire input had been decoded at once.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete sequence."""
        data = self._held + chunk
        expected, n_pending = [], 0
        # An incomplete sequence has at most three bytes, so earlier bytes cannot affect the state.
        for byte in data[-3:]:
            if expected and expected[0][0] <= byte <= expected[0][1]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _RANGES_BY_LEAD_BYTE.get(byte, [])
                n_pending = 1
        split = len(data) - n_pending if expected else len(data)
        self._held = data[split:]
        return data[:split].decode(errors="replace")

    def finish(self) -> str:
        buffered, self._held = self._held, b""
        return "�" if buffered else ""
