"""Token ids of whole texts by a byte-level BPE tokenizer, with every distinct piece of text encoded once per process.

Such a tokenizer never joins characters across the last white space before a
word. So a text may be cut there, and the pieces, mostly single words, give the
same ids alone as in place. That holds for tokenizers with the usual byte-level
split pattern and no normalizer; others encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: Pieces kept per process, about 200 MB; later ones are encoded each time.
KEPT_PIECES = 1 << 20
#: The same where a process holds more besides, about 50 MB.
FEW_PIECES = 1 << 18
JOINED_PIECES = 1 << 12
#: Before white space that a word follows. Control characters that only Python counts as white space don't cut.
_CUT = re.compile(r"(?=[^\S\x1c-\x1f]\S)")


class TokenIds:
    """Encodes texts with the tokenizer of a file.

    The string of a special token in a text gives that token, as is the library's
    default; with ``plain`` it is ordinary text. ``kept`` pieces are remembered.
    """

    def __init__(self, path: str, plain: bool = False, kept: int = KEPT_PIECES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added if not (plain and token.special)]
        about = json.loads(self.tokenizer.to_str())
        split = about["pre_tokenizer"] or {}
        self.by_piece = (about["normalizer"] is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.sizes = np.fromiter(map(len, vocabulary_bytes(self.tokenizer)), np.int64) if self.by_piece else None
        self.kept = kept
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids (unsigned 32-bit) of every text; none for a null or empty one."""
        texts = [text or "" for text in texts]
        if not self.by_piece:
            return self.encode_whole(texts)
        if marked := [k for k, text in enumerate(texts) if self.has_special(text)]:
            whole = dict(zip(marked, self.encode_whole([texts[k] for k in marked])))
            rest = iter(self._encode_pieces([text for k, text in enumerate(texts) if k not in whole]))
            return [whole[k] if k in whole else next(rest) for k in range(len(texts))]
        return self._encode_pieces(texts)

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, by the library alone."""
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def has_special(self, text: str) -> bool:
        """Whether the text holds a string that the tokenizer sets apart before it splits the rest."""
        return any(token in text for token in self.special)

    def _encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [_CUT.split(text) if "\0" in text else text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0") for text in texts]
        lacking = self._lacking(pieces)
        odd = set(filter(_is_odd, lacking))
        if odd:
            pieces = [parts if odd.isdisjoint(parts) else _CUT.split(text) for parts, text in zip(pieces, texts)]
            lacking = self._lacking(pieces)
        more = self._encode_new(list(lacking))
        self.known.update(more)
        made = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u4") for parts in pieces]
        # Odd pieces depend on the text after them.
        for piece in more if len(self.known) > self.kept else odd.intersection(more):
            del self.known[piece]
        return made

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of every piece. Those that begin with a cut are encoded as one text, which takes half the time."""
        alone = [piece for piece in pieces if not _CUT.match(piece)]
        found = {piece: ids.tobytes() for piece, ids in zip(alone, self.encode_whole(alone))}
        joined = [piece for piece in pieces if piece not in found]
        for k in range(0, len(joined), JOINED_PIECES):
            part = joined[k:k + JOINED_PIECES]
            ids = self.encode_whole([text := "".join(part)])[0]
            sizes = np.fromiter(map(len, part if text.isascii() else map(str.encode, part)), np.int64, len(part))
            cuts = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes), "right")).tolist()]
            data = ids.tobytes()
            found.update(zip(part, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        return found

    def _lacking(self, pieces: list[list[str]]) -> set[str]:
        return set().union(*pieces).difference(self.known)


def _is_odd(piece: str) -> bool:
    """Whether a piece starts with white space that no word follows, so that it wasn't a place to cut."""
    return piece[:1].isspace() and (len(piece) == 1 or piece[1].isspace())


def vocabulary_bytes(tokenizer) -> list[bytes]:
    """What every id of a byte-level tokenizer stands for.

    Such a vocabulary spells each byte as one character: printable ones of
    Latin-1 as themselves, the others in order from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}
    tokens = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
    return [bytes(spelled[c] for c in t) if all(c in spelled for c in t) else t.encode() for t in tokens]


@lru_cache(maxsize=2)
def token_ids(path: str, plain: bool = False, kept: int = KEPT_PIECES) -> TokenIds:
    """The encoder of a tokenizer file, shared by all tasks of a Python worker."""
    return TokenIds(path, plain, kept)
