"""Token ids of texts, with a cache of words.

For tokenizers that drop white space and treat the runs between it one by one,
such as word-level BPE with word ends: the ids of a text are then those of its
runs in order.  Frequent runs are tokenised once per Python worker instead of
once per occurrence, which is several times faster and gives the same ids.
"""

from __future__ import annotations

import json
from array import array

import regex

from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Runs kept per worker, and as many of their pieces (words without the
#: punctuation around them): roughly 100 MB.  Later ones are tokenised each time.
CACHED_RUNS = 200_000

#: Characters for which composing and lower-casing work letter by letter.
_LATIN = regex.compile(r"[\x21-\x7E\xC0-įı-ſ]+")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: itself
    if it is a visible Latin-1 character, else the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextIds:
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    Built from the tokenizer's JSON.  Broadcast it: a Python worker then keeps
    one, with its cache, for all of its tasks."""

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        self.tokenizer = None

    def __getstate__(self):
        return self.json

    def __setstate__(self, state):
        self.__init__(state)

    def _load(self) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.json)
        self.model = self.tokenizer.model
        parts = json.loads(self.json)
        # Texts with an id of their own, which the tokenizer finds before it looks at runs.
        self.added = [token["content"] for token in parts["added_tokens"]]
        split = parts["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.table = _byte_letters()
        self.runs = _Runs(self._run)
        self.words = _Runs(self._piece)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, run: str) -> bytes:
        if not _LATIN.fullmatch(run):
            return self._encode(run)
        return b"".join(map(self.words.__getitem__, self.pieces(run.lower())))

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.table)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if self.tokenizer is None:
            self._load()
        text = text or ""
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to Python only
            return self._encode(text)
        if any(token in text for token in self.added):
            return b"".join(self._encode(run) if any(token in run for token in self.added) else self.runs[run]
                            for run in text.split())
        return b"".join(map(self.runs.__getitem__, text.split()))


class _Runs(dict):
    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, run: str) -> bytes:
        ids = self.compute(run)
        if len(self) < CACHED_RUNS and len(run) <= 64:
            self[run] = ids
        return ids
