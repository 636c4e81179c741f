"""Token ids of whole text columns with a tokenizer file of the tokenizers library.

Most words of a corpus repeat. Each worker process has the library encode a piece of
text the first time it sees it and looks it up afterwards. Texts are cut only where the
tokenizer itself always starts anew: at white space, and between an ASCII letter and
ASCII punctuation other than an apostrophe.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa

from shopmarts.llm.wordhash import per_text, text_bytes, words

MOST_PIECES = 2_000_000
_BATCH = 2_000

_ENCODERS: dict[str, "Encoder"] = {}


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "Encoder":
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def _cuts(window: np.ndarray) -> np.ndarray:
    """True where a letter meets punctuation, in either order."""
    letter = (window - np.uint8(97)) < 26
    digit = (window - np.uint8(48)) < 10
    mark = (window > 32) & (window < 127) & ~letter & ~digit & (window != 39)
    out = np.zeros(len(window), dtype=bool)
    out[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    return out


def _one_word(piece: str) -> bool:
    """Whether the tokenizer takes the piece as it is, as a single word."""
    return piece.isalpha() and (piece.isascii() or (
        piece == piece.lower() and unicodedata.is_normalized("NFC", piece)))


class Encoder:
    """Encodes columns of texts as flat id arrays, remembering up to ``MOST_PIECES`` pieces.

    Pieces are used with tokenizers that drop white space and mark word ends; others
    encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        # The same vocabulary for pieces that are single words already.
        self.words = Tokenizer.from_file(path)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if self.suffix:
            self.ends_word[[i for x, i in self.tokenizer.get_vocab().items() if x.endswith(self.suffix)]] = True
        self.special = [x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes, ids = [], []
        for k in range(0, len(texts), _BATCH):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[k:k + _BATCH], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter((i for x in found for i in x), np.uint32))
        return np.array(sizes, np.int64), np.concatenate(ids) if ids else np.zeros(0, np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and the ids of all; single words share a call."""
        single = np.fromiter(map(_one_word, pieces), bool, len(pieces))
        alone = [pieces[i] for i in np.flatnonzero(single)]
        joined = [" ".join(alone[k:k + 500]) for k in range(0, len(alone), 500)]
        found = [np.array(x.ids, np.uint32) for x in self.words.encode_batch_fast(joined, add_special_tokens=False)]
        word_ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        word_sizes = np.diff(np.flatnonzero(self.ends_word[word_ids]), prepend=-1)
        rest_sizes, rest_ids = self._library([pieces[i] for i in np.flatnonzero(~single)])
        sizes = np.zeros(len(pieces), np.int64)
        sizes[single], sizes[~single] = word_sizes, rest_sizes
        ids = np.zeros(sizes.sum(), np.uint32)
        owner = np.repeat(single, sizes)
        ids[owner], ids[~owner] = word_ids, rest_ids
        return sizes, ids

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Remember new pieces; ``hashes`` are sorted and not yet known."""
        if len(self.keys) + len(hashes) > MOST_PIECES:
            self._forget()
        sizes, ids = self._encode_pieces(texts)
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate((self.ids, ids))
        place = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, place, hashes)
        self.at = np.insert(self.at, place, at)
        self.sizes = np.insert(self.sizes, place, sizes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and where each text's ids start (and the last end).

        The same ids as the library gives for each whole text; null texts are empty.
        """
        data, offsets = text_bytes(column)
        raw = data.tobytes().lower()  # A-Z only, as the hashes see it
        if not self.suffix or any(x in raw for x in self.special):
            sizes, ids = self._library([x or "" for x in column.to_pylist()])
            return ids, np.concatenate(([0], np.cumsum(sizes)))
        starts, ends, hashes = words(data, offsets, _cuts)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.searchsorted(self.keys, unique)
        new = np.ones(len(unique), dtype=bool)
        inside = known < len(self.keys)
        new[inside] = self.keys[known[inside]] != unique[inside]
        if len(self.keys) + new.sum() > MOST_PIECES:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(unique[new], [raw[a:b].decode() for a, b in zip(
                starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = np.searchsorted(self.keys, unique)[inverse]
        sizes = self.sizes[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.at[place] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[per_text(starts, offsets)]
