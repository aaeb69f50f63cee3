"""Token ids of many texts, asking the tokenizer once for each distinct pre-token.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each on its own. A
pre-token always begins at a space that a printing character follows, so texts can be cut
there first. The parts are looked up by number in an Arrow dictionary, and only parts not
seen before reach the tokenizer.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Characters whose class is the same in every Unicode version; other parts go to the tokenizer whole.
SETTLED = re.compile("[\t\n\r -~ -ɏ]*")
#: Spaces that don't begin a pre-token: before other white space or at the end.
LOOSE_SPACE = r" ([\s\x1c-\x1f\x{85}\p{Z}]|$)"
#: Distinct pre-tokens a Python worker remembers. Frequent ones come early, so later ones
#: beyond this number are encoded each time they appear in a block.
KEPT = 300_000


def byte_letters() -> list[str]:
    """The letter that byte-level BPE writes for each byte: printing ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class PieceTable:
    """Encodes arrays of texts with the tokenizer in a ``tokenizers`` JSON file.

    No begin, end or other special tokens are added; special strings inside a text get
    their own ids, as the library does by default. Nulls count as empty texts.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        cut = settings.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = (
            cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
            and settings["model"].get("type") == "BPE"
            and not settings.get("normalizer")
        )
        self.specials = [x["content"] for x in settings.get("added_tokens", [])]
        self.letters = dict(enumerate(byte_letters()))
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids of a text as the library gives them, as little-endian 32-bit integers."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
            found = [x.id for x in self.model.tokenize(spelled)]
            ids = struct.pack(f"<{len(found)}I", *found)
            if len(self.pieces) < KEPT:
                self.pieces[piece] = ids
        return ids

    def cut(self, text: str) -> bytes:
        """Ids of a text without special strings."""
        if (ids := self.pieces.get(text)) is not None:
            return ids
        if not SETTLED.fullmatch(text):
            return self.whole(text)
        return b"".join(map(self.piece, PRE_TOKEN.findall(text)))

    def _coded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """First part of each text, the entry of each part, and the ids of each entry."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, LOOSE_SPACE)
        special = pa.array(np.zeros(len(texts), bool))
        for content in self.specials:
            special = pc.or_(special, pc.match_substring(texts, content))
        if not self.by_piece:
            special = pa.array(np.ones(len(texts), bool))
        alone = np.flatnonzero(pc.or_(odd, special).to_numpy(zero_copy_only=False))
        cut = pc.split_pattern(pc.if_else(pc.or_(odd, special), "", texts), " ")
        first = cut.offsets.to_numpy().astype(np.int64)
        coded = cut.values.dictionary_encode()
        ids = [self.cut(" " + x) for x in coded.dictionary.to_pylist()]
        entry = coded.indices.to_numpy().astype(np.int64)
        # A text's first part has no space before it; texts that can't be cut are one part.
        entry[first[:-1]] = len(ids) + np.arange(len(texts))
        opening = [self.cut(x) for x in cut.values.take(pa.array(first[:-1])).to_pylist()]
        whole = special.to_numpy(zero_copy_only=False)
        for k in alone:
            text = texts[int(k)].as_py()
            opening[k] = self.whole(text) if whole[k] else self.cut(text)
        return first, entry, ids + opening

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text, summed from its parts without building its ids."""
        if not len(texts):
            return np.zeros(0, np.int64)
        first, entry, ids = self._coded(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.add.reduceat(sizes[entry], first[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids begin, with a last entry for the end, and all ids."""
        if not len(texts):
            return np.zeros(1, np.int64), np.zeros(0, np.uint32)
        first, entry, ids = self._coded(texts)
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        starts = np.concatenate([[0], ends])
        table = pa.LargeListArray.from_arrays(
            pa.array(starts), pa.array(np.frombuffer(b"".join(ids), "<u4"))
        )
        sizes = np.diff(starts)[entry]
        bounds = np.concatenate([[0], np.cumsum(np.add.reduceat(sizes, first[:-1]))])
        return bounds, table.take(pa.array(entry)).flatten().to_numpy()


_TABLES: dict[str, PieceTable] = {}


def piece_table(path: str) -> PieceTable:
    """The table of this Python worker, which later tasks of the same worker go on using."""
    if path not in _TABLES:
        _TABLES[path] = PieceTable(path)
    return _TABLES[path]
