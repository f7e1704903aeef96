"""Byte-pair encoding of whole Arrow batches with numpy, equal to the ``tokenizers`` library id for id.

A tokenizer file gives three things: how a text is cut into pre-tokens, the id
of each single byte, and the ordered list of merges. :class:`PairMerges` keeps
them as arrays. A slice of texts is cut into pre-tokens with array operations,
equal pre-tokens are reduced to one, and only the distinct ones are merged, all
at the same time.

Texts that hold a special token's string, or a character that Unicode had not
assigned when this Python was built, go through the library itself, and so do
pre-tokens of more than 64 bytes.
"""

from __future__ import annotations

import functools
import json
import os
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linetally.llm.textarrays import ragged_positions, span_hashes, text_bytes

WHITE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
# Characters from here on (rare scripts, private use) are left to the library.
CLASSED_CHARACTERS = 0x30000
LONGEST = 64
NO_PAIR = np.int32(2**31 - 1)

BYTE_STYLE, WORD_STYLE = "byte", "word"


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each character as the split patterns see it: white space, letter, number, other, or unknown."""
    classes = np.full(sys.maxunicode + 1, UNKNOWN, dtype=np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(CLASSED_CHARACTERS):
        category = unicodedata.category(chr(code))
        if category not in ("Cn", "Cs"):
            white = chr(code).isspace() and not 0x1C <= code <= 0x1F
            classes[code] = WHITE if white else kinds.get(category[0], OTHER)
    return classes


@functools.lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, with the byte's value."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def _library(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PairMerges:
    """The merges of a byte-level BPE file, as lookup tables for arrays of ids."""

    def __init__(self, definition: str):
        self.definition = definition
        content = json.loads(definition)
        model = content["model"]
        self.specials = [t["content"] for t in content["added_tokens"]]
        self.suffix = model["end_of_word_suffix"] or ""
        self.style = WORD_STYLE if self.suffix else BYTE_STYLE
        vocabulary, letters = model["vocab"], _byte_letters()
        self.inner, self.final = (np.zeros(256, dtype=np.int32) for _ in range(2))
        for letter, value in letters.items():
            self.inner[value], self.final[value] = vocabulary[letter], vocabulary[letter + self.suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in merges], dtype=np.uint64)
        right = np.array([vocabulary[b] for _, b in merges], dtype=np.uint64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int32)
        self._fill(left << np.uint64(20) | right)
        self._prove_whole(vocabulary, letters)

    def _fill(self, keys: np.ndarray) -> None:
        """Hash tables of (pair, rank); pairs whose place is taken go to the next, smaller table."""
        self.tables, ranks, bits, factor = [], np.arange(len(keys), dtype=np.uint64), 18, 0x9E3779B97F4A7C15
        while len(keys):
            slots = keys * np.uint64(factor) >> np.uint64(64 - bits)
            _, chosen = np.unique(slots, return_index=True)
            table = np.full(1 << bits, np.uint64(2**64 - 1))
            table[slots[chosen]] = keys[chosen] << np.uint64(20) | ranks[chosen]
            self.tables.append((np.uint64(factor), np.uint64(64 - bits), table))
            rest = np.ones(len(keys), dtype=bool)
            rest[chosen] = False
            keys, ranks, bits, factor = keys[rest], ranks[rest], max(bits - 2, 12), (factor * 3 + 2) % 2**64 | 1

    def _prove_whole(self, vocabulary: dict[str, int], letters: dict[str, int]) -> None:
        """Finds the vocabulary strings that, standing alone as a pre-token, are merged into exactly one id."""
        self.whole_hashes, self.whole_ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        spans = []
        for word in vocabulary:
            if self.suffix and not word.endswith(self.suffix):
                continue
            body = word[: len(word) - len(self.suffix)]
            if 0 < len(body) <= LONGEST and all(c in letters for c in body):
                spans.append(bytes(letters[c] for c in body))
        data = np.frombuffer(b"".join(spans), dtype=np.uint8)
        ends = np.cumsum([len(s) for s in spans])
        starts = ends - np.array([len(s) for s in spans])
        ids, first = self.merge(data, starts, ends)
        single = np.diff(first) == 1
        hashes = span_hashes(data, starts[single], ends[single])
        order = np.argsort(hashes)
        self.whole_hashes, self.whole_ids = hashes[order], ids[first[:-1][single]][order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the list of merges; ``NO_PAIR`` where it is not there or an id is negative."""
        keys = left.astype(np.uint64) << np.uint64(20) | right.astype(np.uint64)
        found = np.full(keys.shape, NO_PAIR, dtype=np.int32)
        for factor, shift, table in self.tables:
            entries = table[keys * factor >> shift]
            np.copyto(found, (entries & np.uint64(0xFFFFF)).astype(np.int32), where=entries >> np.uint64(20) == keys)
        found[(left < 0) | (right < 0)] = NO_PAIR
        return found

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, first)``: the ids of byte span ``i``, a whole pre-token, are ``ids[first[i]:first[i + 1]]``."""
        lengths = ends - starts
        counts = np.zeros(len(starts), dtype=np.int64)
        groups, narrower = [], 0
        for width in (2, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, LONGEST):
            members = np.flatnonzero((lengths > narrower) & (lengths <= width))
            narrower = width
            for at in range(0, len(members), 8192):
                rows = members[at : at + 8192]
                symbols = self._merge_group(data, starts[rows], lengths[rows], width)
                counts[rows] = (symbols >= 0).sum(axis=0)
                groups.append((rows, symbols))
        long = {
            i: np.array(self.library_ids(data[starts[i] : ends[i]].tobytes().decode("utf-8")), dtype=np.int32)
            for i in np.flatnonzero(lengths > LONGEST)
        }
        for i, ids in long.items():
            counts[i] = len(ids)
        first = np.concatenate(([0], np.cumsum(counts)))
        out = np.zeros(first[-1], dtype=np.int32)
        for rows, symbols in groups:
            out[ragged_positions(first[rows], counts[rows])] = symbols.T[symbols.T >= 0]
        for i, ids in long.items():
            out[first[i] : first[i + 1]] = ids
        return out, first

    def _merge_group(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """One column of ids per pre-token, padded with -1: the first pair of lowest rank is merged until none is left."""
        places = np.arange(width)[:, None]
        source = np.minimum(starts + places, max(len(data) - 1, 0))
        symbols = np.where(places < lengths, self.inner[data[source]], -1).astype(np.int32)
        columns = np.arange(len(starts))
        symbols[lengths - 1, columns] = self.final[data[starts + lengths - 1]]
        ranks = self.ranks(symbols[:-1], symbols[1:])
        done = np.full_like(symbols, -1)
        while len(columns):
            at = ranks.argmin(axis=0)
            here = np.arange(len(columns))
            best = ranks[at, here]
            open_ = best < NO_PAIR
            if not open_.all():
                done[:, columns[~open_]] = symbols[:, ~open_]
                columns, symbols, ranks, at, best = columns[open_], symbols[:, open_], ranks[:, open_], at[open_], best[open_]
                here = np.arange(len(columns))
                if not len(columns):
                    break
            later = places > at
            symbols[:-1] = np.where(later[:-1], symbols[1:], symbols[:-1])
            symbols[-1] = -1
            symbols[at, here] = self.merged[best]
            if len(ranks) > 1:
                ranks[:-1] = np.where(later[:-2], ranks[1:], ranks[:-1])
            ranks[-1] = NO_PAIR
            follower = np.minimum(at + 1, len(ranks))
            right = np.where(at + 1 < len(symbols), symbols[follower, here], -1)
            ranks[np.minimum(at, len(ranks) - 1), here] = self.ranks(symbols[at, here], right)
            before = np.flatnonzero(at > 0)
            ranks[at[before] - 1, before] = self.ranks(symbols[at[before] - 1, before], symbols[at[before], before])
        return done

    def with_specials(self, texts: pa.Array) -> np.ndarray:
        """Whether each text holds the string of a special token."""
        found = [pc.fill_null(pc.match_substring(texts, special), False).to_numpy(zero_copy_only=False) for special in self.specials]
        return np.any([np.zeros(len(texts), dtype=bool), *found], axis=0)

    def library_ids(self, text: str) -> list[int]:
        """The ids of any text as the library gives them, without added special tokens."""
        return _library(self.definition).encode(text, add_special_tokens=False).ids

    def pieces(self) -> list[str]:
        """The vocabulary string of every id, special tokens included."""
        vocabulary = _library(self.definition).get_vocab(with_added_tokens=True)
        return [word for word, _ in sorted(vocabulary.items(), key=lambda item: item[1])]


def load_merges(path: str) -> PairMerges:
    """The merges of a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        return PairMerges(file.read())


def normalized(texts: pa.Array, style: str) -> pa.Array:
    """The texts as the split sees them: composed and lower-cased for word-style files, unchanged for byte-style ones."""
    if style == BYTE_STYLE:
        return texts
    # Lower-casing must not depend on neighbours, so capital sigma never becomes a final sigma.
    return pa.array([unicodedata.normalize("NFC", t or "").replace("Σ", "σ").lower() for t in texts.to_pylist()], pa.large_string())


def pretokens(data: np.ndarray, offsets: np.ndarray, style: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first, unknown)``: byte spans of the pre-tokens of normalised texts.

    Text ``i`` holds pre-tokens ``first[i]:first[i + 1]``; ``unknown[i]`` tells
    that it has a character whose class is not known, so its cut can't be trusted.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    classes = character_classes()[codes]
    bounds = np.searchsorted(at_byte, offsets)
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    head = np.zeros(len(codes) + 4, dtype=bool)
    head[heads] = True
    head[len(codes) :] = True
    start = head.copy()
    start[1 : len(codes)] |= classes[1:] != classes[:-1]
    if style == BYTE_STYLE:
        # Before other text, the last white-space character stands apart, and a plain space joins what follows.
        follows = np.flatnonzero(start[: len(codes)] & ~head[: len(codes)] & (classes != WHITE))
        follows = follows[classes[follows - 1] == WHITE]
        start[follows - 1] = True
        start[follows[codes[follows - 1] == 0x20]] = False
    else:
        start[: len(codes)] |= classes == NUMBER
    quotes = np.flatnonzero((codes == 0x27) & start[: len(codes)])
    padded = np.concatenate((codes, np.zeros(4, dtype=np.uint32)))
    second, third = padded[quotes + 1], padded[quotes + 2]
    one = np.isin(second, [ord(c) for c in "stmd"]) & ~head[quotes + 1]
    two = ((second == ord("r")) & (third == ord("e")) | (second == ord("v")) & (third == ord("e")) | (second == ord("l")) & (third == ord("l"))) & ~head[quotes + 1] & ~head[quotes + 2]
    start[quotes[one | two] + 1] = False
    start[quotes[one] + 2] = True
    start[quotes[two] + 3] = True
    starts = np.flatnonzero(start[: len(codes)])
    ends = np.append(starts[1:], len(codes))
    if style == WORD_STYLE:
        kept = classes[starts] != WHITE
        starts, ends = starts[kept], ends[kept]
    unknown = np.zeros(len(offsets) - 1, dtype=bool)
    unknown[np.searchsorted(bounds, np.flatnonzero(classes == UNKNOWN), side="right") - 1] = True
    at_byte = np.append(at_byte, len(data))
    return at_byte[starts], at_byte[ends], np.searchsorted(starts, bounds), unknown


class EncodedSlice:
    """The pre-tokens of a slice of texts with each distinct one encoded once."""

    def __init__(self, merges: PairMerges, texts: pa.Array):
        known = normalized(texts, merges.style)
        data, offsets = text_bytes(known)
        starts, ends, self.first, aside = pretokens(data, offsets, merges.style)
        aside |= merges.with_specials(texts)
        hashes, sample, self.inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(merges.whole_hashes, hashes), len(merges.whole_hashes) - 1)
        whole = merges.whole_hashes[place] == hashes
        rest_ids, rest_first = merges.merge(data, starts[sample[~whole]], ends[sample[~whole]])
        self.lengths = np.ones(len(hashes), dtype=np.int64)
        self.lengths[~whole] = np.diff(rest_first)
        self.begins = np.zeros(len(hashes), dtype=np.int64)
        self.begins[whole] = np.arange(whole.sum()) + len(rest_ids)
        self.begins[~whole] = rest_first[:-1]
        self.distinct_ids = np.concatenate((rest_ids, merges.whole_ids[place[whole]]))
        self.aside = {i: np.array(merges.library_ids(texts[i].as_py()), dtype=np.int32) for i in np.flatnonzero(aside)}

    def counts(self) -> np.ndarray:
        """The number of ids of each text."""
        total = np.concatenate(([0], np.cumsum(self.lengths[self.inverse])))
        counts = total[self.first[1:]] - total[self.first[:-1]]
        for i, ids in self.aside.items():
            counts[i] = len(ids)
        return counts

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, first)``: text ``i`` is encoded as ``ids[first[i]:first[i + 1]]``."""
        flat = self.distinct_ids[ragged_positions(self.begins[self.inverse], self.lengths[self.inverse])]
        total = np.concatenate(([0], np.cumsum(self.lengths[self.inverse])))
        first = total[self.first]
        if not self.aside:
            return flat, first
        parts = [self.aside.get(i, flat[first[i] : first[i + 1]]) for i in range(len(first) - 1)]
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
