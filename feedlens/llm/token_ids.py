"""Encoding whole texts with a public tokenizer, each distinct piece of text once.

Byte-pair encoding works inside the pieces that a tokenizer's pre-tokenizer
cuts, so a text may be cut beforehand wherever the pre-tokenizer always cuts.
Texts repeat their words, and encoding only the distinct pieces of a batch gives
the ids of the whole texts for a fraction of the time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space followed by more white space: the only place where cutting before a
# space could part what a byte-level pre-tokenizer keeps together.
_WIDE_GAP = r" [\s\x0b\x1c-\x1f\x{85}\p{Z}]|\x00"
_JOINED = 500  # pieces encoded in one call


class TextEncoder:
    """Ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``splits_on``: ``"white space"`` for tokenizers that drop white space, or
    ``"leading space"`` for byte-level ones, whose pieces begin with their space.
    ``remembered`` bounds the pieces whose ids are kept between batches.
    """

    def __init__(self, tokenizer_json: str, splits_on: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_white_space = splits_on == "white space"
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as the bytes of 32-bit integers."""
        own = [i for i, p in enumerate(pieces) if not self.by_white_space and not p.startswith(" ")]
        out: list[bytes] = [b""] * len(pieces)
        for i, e in zip(own, self.tokenizer.encode_batch_fast([pieces[i] for i in own], add_special_tokens=False), strict=True):
            out[i] = np.array(e.ids, np.int32).tobytes()
        rest = sorted(set(range(len(pieces))) - set(own)) if own else range(len(pieces))
        gap = " " if self.by_white_space else ""
        groups = [rest[i : i + _JOINED] for i in range(0, len(rest), _JOINED)]
        texts = [gap.join(pieces[i] for i in g) for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, np.int32)
            first = np.fromiter((a for a, _ in e.offsets), np.int64, len(ids))
            ends = np.cumsum([len(pieces[i]) + len(gap) for i in group])
            cuts = np.searchsorted(first, ends)
            start = 0
            for i, cut in zip(group, cuts.tolist(), strict=True):
                out[i] = ids[start:cut].tobytes()
                start = cut
        return out

    def _pieces(self, texts: pa.Array) -> pa.Array:
        if self.by_white_space:
            return pc.ascii_split_whitespace(texts)
        return pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")

    def _encode_split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self._pieces(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        ids = [self.known.get(w) for w in words]
        new = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(new, self._encode_pieces([words[i] for i in new]), strict=True):
            ids[i] = x
            if len(self.known) < self.remembered:
                self.known[words[i]] = x
        flat = np.frombuffer(b"".join(ids), np.int32)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        each = sizes[codes]
        ends = np.cumsum(each)
        at = np.repeat(starts[codes] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate([[0], ends])[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
        return flat[at], bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids begin and end.

        Null texts count as empty and give no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.zeros(len(texts), bool)
        if not self.by_white_space:
            whole = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)
        ids, bounds = self._encode_split(texts.filter(pa.array(~whole)))
        if not whole.any():
            return ids, bounds
        encoded = self.tokenizer.encode_batch_fast(texts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False)
        others = iter([np.array(e.ids, np.int32) for e in encoded])
        split = (ids[a:b] for a, b in zip(bounds, bounds[1:]))
        parts = [next(others) if w else next(split) for w in whole]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_encoders: dict[tuple[int, str], TextEncoder] = {}


def encoder_for(tokenizer_json: str, splits_on: str) -> TextEncoder:
    """This worker process's encoder, which keeps the pieces of earlier tasks."""
    key = (hash(tokenizer_json), splits_on)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json, splits_on)
    return _encoders[key]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices whose ``column`` takes about ``most_bytes`` at most.

    A row that is longer than that has a slice of its own.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(size) // most_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip(chain([0], cuts.tolist()), chain(cuts.tolist(), [batch.num_rows])):
            if b > a:
                yield batch.slice(a, b - a)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read once where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
