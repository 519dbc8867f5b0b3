"""Token ids of whole columns of texts with a byte-level BPE tokenizer.

The tokenizer's pattern always begins a new piece at a single space or line break before a visible
character, and where a letter or digit is followed by a common mark. So a text's ids are those of its parts cut at such
places, one after another. Most parts are frequent words; their ids are kept in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadflow.llm.shared import ranges
from leadflow.llm.words import blocks, span_hashes

#: The table has 2 to this power places, for parts of at most so many ids.
_TABLE_BITS, _TABLE_IDS = 20, 10
#: New parts are joined to texts of about so many bytes; the library is slower with longer ones.
_JOINED_BYTES = 1 << 12

#: First bytes of characters that are certainly not white space.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False
#: Bytes that a space before a visible character is cut at, and marks that end a run of letters or digits.
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x0A, 0x20]] = True
_WORD = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?)")] = True


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which tasks carry with them: executors need no file."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes columns of texts; adds no special tokens of its own.

    It takes about 100 MB, so tasks make their own: worker processes outlive them and go on to other stages.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.keys = np.zeros(1 << _TABLE_BITS, dtype=np.uint64)
        self.sizes = np.zeros(1 << _TABLE_BITS, dtype=np.uint8)
        self.used = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.ids = np.zeros((1 << _TABLE_BITS, _TABLE_IDS), dtype=np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        # A vocabulary entry has a character for each byte; added tokens are plain text.
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.n_bytes[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.n_bytes[i] = len(token.content.encode())

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By blocks of texts: the first text's place, all ids, and the bounds of each text's ids.

        ``end_id`` follows the ids of every text; a null text has only that.
        """
        for row, data, offsets in blocks(column):
            cut = np.zeros(len(data) + 1, dtype=bool)
            if len(data) > 1:
                cut[:-2] = _BREAK[data[:-1]] & _VISIBLE[data[1:]]
                cut[1:-1] |= _WORD[data[:-1]] & _MARK[data[1:]]
            # What follows a text's last byte belongs to the next text.
            cut[offsets[1:] - 1] = False
            cut[offsets] = True
            starts = np.flatnonzero(cut)
            starts, ends = starts[:-1], starts[1:]
            sizes, ids = self._parts(data, starts, ends)
            before = np.concatenate([[0], np.cumsum(sizes)])
            bounds = before[np.searchsorted(starts, offsets)] + np.arange(len(offsets))
            out = np.full(bounds[-1], end_id, dtype=np.uint32)
            own = np.ones(len(out), dtype=bool)
            own[bounds[1:] - 1] = False
            out[own] = ids
            yield row, out, bounds

    def _parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = span_hashes(data, starts, ends)
        places = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        known = self.keys[places] == hashes
        new = np.flatnonzero(~known)
        distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        lengths, fresh = self._encode(data, starts[new[first]], ends[new[first]])
        begins = np.cumsum(lengths) - lengths

        sizes = np.empty(len(hashes), dtype=np.int64)
        sizes[known], sizes[new] = self.sizes[places[known]], lengths[which]
        at = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), dtype=np.uint32)
        out[ranges(at[known], sizes[known])] = self.ids.reshape(-1)[ranges(places[known] * _TABLE_IDS, sizes[known])]
        out[ranges(at[new], sizes[new])] = fresh[ranges(begins[which], sizes[new])]

        # A part that was found again keeps its place once when another wants it.
        self.used[places[known]] = True
        short = np.flatnonzero(lengths <= _TABLE_IDS)
        slots = (distinct[short] >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        slots, last = np.unique(slots, return_index=True)
        free = ~self.used[slots]
        self.used[slots] = False
        slots, short = slots[free], short[last[free]]
        self.keys[slots], self.sizes[slots] = distinct[short], lengths[short]
        self.ids.reshape(-1)[ranges(slots * _TABLE_IDS, lengths[short])] = fresh[ranges(begins[short], lengths[short])]
        return sizes, out

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each part, and all ids.

        The parts that begin with a space or line break before a visible character are encoded as few texts: no token crosses from one
        to the next, so the tokens' bytes tell where each part ends. The others, marks and first parts of texts, follow one by one.
        """
        spaced = ends - starts > 1
        spaced[spaced] = _BREAK[data[starts[spaced]]] & _VISIBLE[data[starts[spaced] + 1]]
        part_ends = np.cumsum((ends - starts)[spaced])
        joined = data[ranges(starts[spaced], (ends - starts)[spaced])].tobytes()
        cuts = [0, *part_ends[np.flatnonzero(np.diff(part_ends // _JOINED_BYTES))].tolist(), len(joined)]
        found = [x for a, b in zip(cuts[:-1], cuts[1:], strict=True) for x in self._ids([joined[a:b]])]
        single = self._ids([data[a:b].tobytes() for a, b in zip(starts[~spaced], ends[~spaced], strict=True)])
        found, rest = np.concatenate(found), np.concatenate([np.zeros(0, np.uint32), *single])
        lengths = np.empty(len(starts), dtype=np.int64)
        lengths[~spaced] = [len(ids) for ids in single]
        lengths[spaced] = np.diff(np.searchsorted(np.cumsum(self.n_bytes[found]), part_ends) + 1, prepend=0)
        ids = np.empty(int(lengths.sum()), dtype=np.uint32)
        begins = np.cumsum(lengths) - lengths
        ids[ranges(begins[spaced], lengths[spaced])] = found
        ids[ranges(begins[~spaced], lengths[~spaced])] = rest
        return lengths, ids

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in found]
