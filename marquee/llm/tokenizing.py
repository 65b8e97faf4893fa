"""Encode whole texts to token ids, running the tokenizer once per distinct word of a worker.

Words repeat far more often than they change, so texts are cut at single spaces, the distinct
units of a block go through the tokenizer and the ids of each text are put together with array
operations.  Cutting there never changes a token: neither kind of tokenizer joins characters
across a space that follows a non-space.  Texts for which that does not hold (longer runs of
white space) are encoded whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import take_ranges

#: Distinct units whose ids a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED_UNITS = 1 << 19
#: Bytes of text encoded in one step; larger steps repeat fewer words.
STEP_BYTES = 4_000_000


class UnitEncoder:
    """Base of encoders that work unit by unit.

    ``whole_texts`` matches texts that can't be cut at their spaces, ``mark`` stands before every
    unit but the first, ``first_mark`` before the first.
    """

    whole_texts = r"$^"
    mark = first_mark = ""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def encode_units(self, units: list[str]) -> list[Sequence[int]]:
        """Ids of distinct units."""
        raise NotImplementedError

    def encode_text(self, text: str) -> list[int]:
        """Ids of one text that can't be cut."""
        raise NotImplementedError

    def _places(self, units: list[str]) -> np.ndarray:
        """Where each unit's ids are remembered, after encoding those not met before."""
        known = self._known
        places = np.fromiter(map(known.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(places < 0).tolist()
        unmet = [units[i] for i in missing]
        new = list(dict.fromkeys(unmet))
        found = self.encode_units(new)
        known.update(zip(new, count(len(known))))
        lengths = np.fromiter(map(len, found), np.int64, len(new))
        self._ends.frombytes((self._ends[-1] + np.cumsum(lengths)).tobytes())
        self._ids.extend(chain.from_iterable(found))
        places[missing] = [known[u] for u in unmet]
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and each text's number of ids."""
        whole = pc.match_substring_regex(texts, self.whole_texts).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_cut(texts)
        ids, counts = self._encode_cut(texts.filter(pa.array(~whole)))
        rest = [self.encode_text(t) for t in texts.filter(pa.array(whole)).to_pylist()]
        lengths = np.zeros(len(texts), np.int64)
        lengths[~whole], lengths[whole] = counts, [len(r) for r in rest]
        starts = np.zeros(len(texts), np.int64)
        starts[~whole] = np.cumsum(counts) - counts
        starts[whole] = len(ids) + np.cumsum(lengths[whole]) - lengths[whole]
        return take_ranges(np.concatenate([ids, *(np.array(r, np.int32) for r in rest)]), starts, lengths), lengths

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > REMEMBERED_UNITS:
            self._forget()
        cut = pc.split_pattern(texts, " ")
        bounds = cut.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        units = cut.flatten().dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = self._places([self.mark + u for u in distinct] if self.mark else distinct)[units.indices.to_numpy()]
        if self.mark != self.first_mark and len(texts):
            heads = bounds[:-1]
            place[heads] = self._places([self.first_mark + distinct[i] for i in units.indices.to_numpy()[heads]])
        ends = np.array(self._ends)
        lengths = (ends[1:] - ends[:-1])[place]
        ids = take_ranges(np.array(self._ids), ends[place], lengths)
        totals = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        return ids, np.diff(totals)


_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


class LibraryEncoder(UnitEncoder):
    """Ids as the tokenizers library gives them, special tokens taken as plain text.

    Byte-level BPE files, with or without lower-casing, take the fast way: units of Latin-1
    characters are split into the library's words here and only new words go through its model.
    Any other unit goes through the library's whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._lower = "Lowercase" in str(self._tokenizer.normalizer)
        if not self._lower:
            self.mark = " "
            self.whole_texts = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{3}|[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}$"
        blank = "" if self._lower else " ?"
        self._words = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d|{blank}[{_LETTERS}]+|"
            + (f"[0-9]|[^ \n{_LETTERS}0-9]+" if self._lower else f" ?[0-9]+| ?[^ \n{_LETTERS}0-9]+|[ \n]+(?![^ \n])|[ \n]+")
        ).findall
        self._simple = re.compile("[\n -~À-ÿ]*").fullmatch
        self._word_ids: dict[str, tuple[int, ...]] = {}
        # Byte-level models show each byte as a printable character.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self._bytes = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in shown)}
        self._hidden = re.compile("[\nÀ-ÿ]+")

    def _forget(self) -> None:
        super()._forget()
        self._word_ids = {}

    def _shown(self, words: list[str]) -> list[str]:
        """The words as byte-level models show them, changed in one go."""
        text = "\0".join(words).replace(" ", chr(self._bytes[32]))
        return self._hidden.sub(lambda m: m[0].encode().decode("latin-1").translate(self._bytes), text).split("\0")

    def encode_units(self, units: list[str]) -> list[Sequence[int]]:
        if not units:
            return []
        known, tokenize = self._word_ids, self._model.tokenize
        all_simple = self._simple("".join(units))
        cut = [self._words(u.lower() if self._lower else u) if all_simple or self._simple(u) else None for u in units]
        new = list(set(chain.from_iterable(filter(None, cut))).difference(known))
        known.update((word, tuple([t.id for t in tokenize(shown)])) for word, shown in zip(new, self._shown(new)))
        return [
            self.encode_text(unit) if words is None else known[words[0]] if len(words) == 1 else tuple(chain.from_iterable([known[w] for w in words]))
            for unit, words in zip(units, cut)
        ]

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(2)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder per worker and file, so that later tasks find its words remembered."""
    return LibraryEncoder(path)
