"""Byte-level byte-pair encoding with the tokenizers library, one call for many new words.

Such a tokenizer cuts a text into words before it merges bytes, and no word reaches from ink into
the white space after it. So a text's ids are those of its words side by side, and a word that was
encoded before is looked up. New words go to the library in one string, parted by a special token.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

MODEL = "byte_bpe_50k.json"
#: Words of one generation that a task remembers. It keeps the last full generation besides.
REMEMBERED = 600_000
#: White space and the ink after it. Python takes 1C to 1F for white space, the tokenizer doesn't.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Marks that never merge with a letter before them.
MARKS = ".,;:!?%&$#*|"


def model_file(folder: str | None = None, name: str = MODEL) -> bytes:
    """The bytes of a tokenizer file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian ids of ``dtype``, exactly as the library does for whole texts.

    With ``plain`` the strings of special tokens are ordinary text.
    """

    def __init__(self, model: bytes, plain: bool = False) -> None:
        self.library, self.direct = (Tokenizer.from_str(model.decode()) for _ in range(2))
        self.direct.encode_special_tokens = plain
        settings = json.loads(model)
        added = settings["added_tokens"]
        self.special = [t["content"] for t in added]
        self.parting = self.library.token_to_id(self.special[0]) if added else None
        cut = settings["pre_tokenizer"] or {}
        self.by_word = (bool(added) and not settings["normalizer"] and cut.get("type") == "ByteLevel"
                        and cut.get("use_regex", True) and not cut["add_prefix_space"] and all(
                            t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]))
                            for t in added))
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.remembered = REMEMBERED
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.direct.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        known, older, width = self.known, self.older, self.dtype.itemsize
        tails, parts = {}, set()
        for w in words:
            if w in older:
                known[w] = older[w]
            elif (ink := w.rstrip(MARKS)) != w and ink[-1:].isalpha():
                tails[w] = len(ink)
                parts.add(ink)
                parts.add(w[len(ink):])
            else:
                parts.add(w)
        new = list(parts.difference(known))
        joined = self.special[0].join(new)
        if joined.count(self.special[0]) >= len(new) or any(s in joined for s in self.special[1:]):
            special = [w for w in new if any(s in w for s in self.special)]
            known.update(zip(special, self._whole(special)))
            new = list(set(new).difference(special))
            joined = self.special[0].join(new)
        if new:
            ids = np.array(self.library.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.dtype)
            raw, at = ids.tobytes(), 0
            for w, end in zip(new, [*(np.flatnonzero(ids == self.parting) * width).tolist(), len(raw)]):
                known[w], at = raw[at:end], end + width
        for w, k in tails.items():
            known[w] = known[w[:k]] + known[w[k:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as bytes."""
        if not self.by_word:
            return self._whole(texts)
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        parts = [WORD.findall(t) for t in texts]
        new = set().union(*parts).difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


@cache
def word_encoder(model: bytes, plain: bool = False) -> WordEncoder:
    """One encoder per Python worker, so that tasks share what it remembers."""
    return WordEncoder(model, plain)
