"""Byte-pair encoding of whole text columns with a published word vocabulary.

Text of ASCII and Western European letters is cut into words here, for a whole
column at once; the ``tokenizers`` library normalises and cuts the rest. The
merges are done here: distinct words go into a trie, and each node keeps the
last token of the encoding of its prefix. That token follows from the states
above it, so a prefix that many words share is encoded once, and a word's
tokens are read off its path, back to front.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadfeed.llm.words import pieces, text_buffers


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: Byte-level vocabularies write a byte as the letter with its number; bytes without a visible one get letters from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = np.zeros(1 << 16, np.uint8)
BYTES[VISIBLE] = VISIBLE
BYTES[0x100 : 0x200 - len(VISIBLE)] = np.setdiff1d(np.arange(256), VISIBLE)


def as_bytes(words: list[str]) -> pa.Array:
    """Words in the letters of a byte-level vocabulary, as the bytes that they stand for."""
    letters = BYTES[np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)]
    return byte_strings(letters, np.fromiter(map(len, words), np.int64, len(words)))


def byte_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given lengths that stand one after the other in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def filled(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from each start, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class Merges:
    """The vocabulary's tokens by number, and which two tokens can stand next to each other.

    A word is a row of bytes; its last one is a letter of its own kind. Tokens
    are known by a hash of their letters, whatever stands before them.
    """

    _BASE = np.uint64(0xD6E8FEB86659FD93)
    _INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    _LETTERS = 1 << 9
    _ENDS = 1 << 8
    _SLOTS = 20

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.names, self.word_end = list(ids), word_end
        self.ids = np.array(list(ids.values()), np.int32)
        number = {name: i for i, name in enumerate(self.names)}
        n = len(number)
        self.values = np.random.default_rng(7).integers(1, 1 << 63, self._LETTERS, dtype=np.uint64)
        spelt = [self.letters(name) for name in self.names]
        self.number = {tuple(letters.tolist()): i for i, letters in enumerate(spelt)}
        self.sizes = np.array([len(letters) for letters in spelt])
        self.longest = int(self.sizes.max())
        self.powers = self.raised(self._BASE, self.longest)
        hashes = np.array([(self.values[letters] * self.powers[: len(letters)]).sum(dtype=np.uint64) for letters in spelt])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.present = np.zeros(1 << 22, bool)
        self.present[self.hashes >> np.uint64(42)] = True
        # The merge that makes each token, its rank and its two parts; letters have none.
        self.rank, self.left, self.right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        pairs = np.array([(number[a], number[b], number[a + b]) for a, b in merges])
        self.rank[pairs[:, 2]], self.left[pairs[:, 2]], self.right[pairs[:, 2]] = np.arange(len(pairs)), pairs[:, 0], pairs[:, 1]
        if len(set(pairs[:, 2].tolist())) < len(pairs) or (self.rank[pairs[:, :2]].max(axis=1) >= np.arange(len(pairs))).any():
            raise ValueError("only vocabularies that make each token by one merge of earlier tokens are supported")
        keys = pairs[:, 0] * n + pairs[:, 1]
        self.pair_ranks = np.argsort(keys)
        self.pairs = keys[self.pair_ranks]
        self.seen = np.full(1 << self._SLOTS, -1), np.zeros(1 << self._SLOTS, bool)
        self.whole = np.ones(n, bool)
        made = np.flatnonzero(self.rank >= 0)
        self.whole[made] = self.stay_apart(self.left[made], self.right[made], self.rank[made])

    @staticmethod
    def raised(base: np.uint64, n: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        return np.cumprod(factors)

    def letters(self, name: str) -> np.ndarray:
        ends = name.endswith(self.word_end)
        codes = BYTES[[ord(letter) for letter in (name[: -len(self.word_end)] if ends else name)]].astype(np.int64)
        codes[-1] += self._ENDS * ends
        return codes

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """The token with each hash, or -1."""
        found = np.full(len(hashes), -1)
        some = np.flatnonzero(self.present[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[some]
        found[some[same]] = self.order[at[same]]
        return found

    def stay_apart(self, before: np.ndarray, after: np.ndarray, until: np.ndarray | int = 1 << 40) -> np.ndarray:
        """Whether no merge of a rank below ``until`` joins the texts of two neighbours across their border.

        The merges that made the two tokens are undone, the latest first. The parts
        that touch at the border then must not merge before the next merge takes one
        of them away; of equal merges the left one comes first.
        """
        before, after = before.copy(), after.copy()
        left_until, right_until = np.broadcast_to(until, before.shape).copy(), np.broadcast_to(until, before.shape) - 1
        apart, open_pairs = np.ones(len(before), bool), np.arange(len(before))
        while len(open_pairs):
            x, y = before[open_pairs], after[open_pairs]
            keys = x * len(self.names) + y
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == keys, self.pair_ranks[at], 1 << 41)
            joined = (rank < left_until[open_pairs]) & (rank <= right_until[open_pairs])
            apart[open_pairs[joined]] = False
            latest_right = self.rank[y] >= self.rank[x]
            going = ~joined & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            undone = open_pairs[going & latest_right]
            right_until[undone] = self.rank[after[undone]]
            after[undone] = self.left[after[undone]]
            undone = open_pairs[going & ~latest_right]
            left_until[undone] = self.rank[before[undone]]
            before[undone] = self.right[before[undone]]
            open_pairs = open_pairs[going]
        return apart

    def can_follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether merging the text of both tokens gives these two again; ``before`` is -1 at the start of a word."""
        pairs = before * len(self.names) + token
        keys, answers = self.seen
        slot = (pairs.astype(np.uint64) * self._BASE >> np.uint64(64 - self._SLOTS)).astype(np.int64)
        found, new = answers[slot], (keys[slot] != pairs) & (before >= 0)
        if new.any():
            found[new] = self.stay_apart(before[new], token[new])
            keys[slot[new]], answers[slot[new]] = pairs[new], found[new]
        return np.where(before >= 0, found, True) & self.whole[token]


class WordTrie:
    """Encodes words by byte-pair merges, sharing the work between words with a common prefix.

    Sorted words are a trie: a word continues the path of the one before it as far
    as their letters agree. All nodes of one depth get their last token at once.
    """

    #: Words with more letters are encoded one by one, so that one long word doesn't widen the table for all.
    WIDEST = 48

    def __init__(self, merges: Merges):
        self.merges = merges
        self.powers = merges.raised(merges._BASE, self.WIDEST)
        self.inverse = merges.raised(merges._INVERSE, self.WIDEST)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of distinct words, and where each word's ids start and how many it has."""
        data, offsets = text_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        order = pc.array_sort_indices(words).to_numpy().astype(np.int64)
        order = order[lengths[order] <= self.WIDEST]
        row, tokens = self._short_words(data, starts[order], lengths[order])
        rows, found = [order[row]], [tokens]
        for i in np.flatnonzero(lengths > self.WIDEST):
            found.append(np.array(self._long_word(data[offsets[i] : offsets[i + 1]].tolist())))
            rows.append(np.full(len(found[-1]), i))
        row, tokens = np.concatenate(rows), np.concatenate(found)
        # Each word's tokens stand together, so its first place and their number tell them all.
        first = np.flatnonzero(np.diff(row, prepend=-1))
        at, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at[row[first]], sizes[row[first]] = first, np.diff(first, append=len(row))
        return self.merges.ids[tokens], at, sizes

    def _short_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of sorted words, and the word of each. Tables have a row for each depth, so that one depth is read in one go."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        merges, width, n = self.merges, int(lengths.max()), len(starts)
        last, sums = np.full((width, n), -1, np.int32), np.zeros((width, n), np.uint64)

        def last_tokens(rows: np.ndarray, ends: np.ndarray, sums_at_end: np.ndarray) -> np.ndarray:
            """The last token of each row's prefix of ``ends`` letters, given those of all shorter prefixes."""
            tokens = np.full(len(rows), -1)
            left = np.arange(len(rows))
            for size in range(1, min(merges.longest, width) + 1):
                if not len(left):
                    break
                places = ends[left] - size
                token = merges.tokens((sums_at_end[left] - sums[places, rows[left]]) * self.inverse[places])
                known = np.flatnonzero(token >= 0)
                good = known[merges.can_follow(last[places[known], rows[left[known]]].astype(np.int64), token[known])]
                tokens[left[good]] = token[good]
                left = left[(tokens[left] < 0) & (ends[left] > size)]
            if (tokens < 0).any():
                word = rows[tokens.argmin()]
                raise ValueError(f"the vocabulary lacks a symbol of {data[starts[word] :][: lengths[word]].tobytes()!r}")
            return tokens

        # Words that go on beyond this depth, and which of them share so many letters with the word before.
        shared = np.ones(n, bool)
        shared[0] = False
        inside = lengths > 0
        for depth in range(1, width):
            shared[1:] &= inside[:-1]
            inside = lengths > depth
            letters = data[starts + np.minimum(depth, lengths) - 1]
            shared[1:] &= (letters[1:] == letters[:-1]) & inside[:-1]
            sums[depth] = sums[depth - 1] + merges.values[letters] * self.powers[depth - 1]
            new = inside & ~shared
            rows = np.flatnonzero(new)
            last[depth, rows] = last_tokens(rows, np.full(len(rows), depth), sums[depth, rows])
            last[depth] = last[depth, np.maximum.accumulate(np.where(new, np.arange(n), 0))]
        rows = np.arange(n)
        final = data[starts + lengths - 1].astype(np.int64)
        token = last_tokens(rows, lengths, sums[lengths - 1, rows] + merges.values[final + merges._ENDS] * self.powers[lengths - 1])
        found_rows, found, at = [rows], [token], lengths - merges.sizes[token]
        while len(rows := rows[at[rows] > 0]):
            token = last[at[rows], rows]
            found_rows.append(rows)
            found.append(token)
            at[rows] -= merges.sizes[token]
        # The tokens were read back to front.
        row, tokens = np.concatenate(found_rows[::-1]), np.concatenate(found[::-1])
        order = np.argsort(row, kind="stable")
        return row[order], tokens[order]

    def _long_word(self, word: list[int]) -> list[int]:
        merges, last, follows = self.merges, [-1], {}
        word[-1] += merges._ENDS
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(0, end - merges.longest) - 1, -1):
                token = merges.number.get(tuple(word[start:end]))
                if token is None:
                    continue
                pair = last[start], token
                if pair not in follows:
                    follows[pair] = bool(merges.can_follow(np.array([pair[0]]), np.array([token]))[0])
                if follows[pair]:
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary lacks a symbol of {bytes(letter % 256 for letter in word[:99])!r}")
        tokens, at = [], len(word)
        while at:
            tokens.append(last[at])
            at -= int(merges.sizes[last[at]])
        return tokens[::-1]


#: Kinds of bytes. Words are runs of letters, single digits, or runs of other signs.
WHITE, LETTER, DIGIT, SIGN, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[:128] = [LETTER if chr(i).isalpha() else DIGIT if chr(i).isdigit() else WHITE if chr(i) in " \t\n\v\f\r" else SIGN for i in range(128)]
KINDS[ord("'")] = OTHER  # it can start a word of its own, such as 's
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: The first byte of the letters from U+00C0 to U+00FF, and the second one of the two signs among them.
WESTERN, NO_LETTERS = 0xC3, (0x97, 0xB7)


class TextEncoder:
    """Encodes columns of text; each distinct word of a column is encoded once.

    A chunk is a run of bytes other than ASCII white space. Chunks with other
    letters than Western European ones, apostrophes or special tokens are cut into words by the library.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        vocabulary = {token: i for token, i in model["vocab"].items() if token not in self.special}
        self.trie = WordTrie(Merges(vocabulary, [tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"]))
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.kinds = KINDS.copy()
        self.kinds[[name.encode()[0] for name in self.special]] = OTHER

    def words(self, parts: list[str]) -> tuple[list[str], np.ndarray]:
        """The normalised words of all parts, and the offset of each part in them. Parts without white space take one call."""
        normal, cut = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        joined = normal(" ".join(parts))
        lengths = np.array([len(part) for part in joined.split(" ")])
        if len(lengths) != len(parts):
            found = [[word for word, _ in cut(normal(part))] for part in parts]
            return [word for words in found for word in words], np.cumsum([0, *map(len, found)])
        cut = cut(joined)
        starts = np.fromiter((span[0] for _, span in cut), np.int64, len(cut))
        return [word for word, _ in cut], np.searchsorted(starts, np.cumsum([0, *(lengths + 1)]))

    def ids(self, words: list[str], offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of each part of a text; a part's words start at its offset."""
        distinct = as_bytes(words).dictionary_encode()
        found, starts, sizes = self.trie.encode(distinct.dictionary)
        each = distinct.indices.to_numpy()
        data = filled(found, starts[each], sizes[each])
        cuts = np.concatenate([[0], np.cumsum(sizes[each])])[offsets].tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]

    def other_chunks(self, chunks: list[str]) -> list[np.ndarray]:
        """Token ids of chunks that the library has to cut."""
        odd = {chunk: self.split_special.split(chunk) for chunk in chunks if self.split_special.search(chunk) or len(chunk.split()) != 1}
        plain = [chunk for chunk in chunks if chunk not in odd]
        known = dict(zip(plain, self.ids(*self.words(plain)))) if plain else {}
        parts = list({part for some in odd.values() for part in some} - self.special.keys())
        found = dict(zip(parts, self.ids(*self.words(parts)))) if parts else {}
        found |= {name: np.array([i], np.int32) for name, i in self.special.items()}
        known |= {chunk: np.concatenate([found[part] for part in some]) for chunk, some in odd.items()}
        return [known[chunk] for chunk in chunks]

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text in lower case, each word's start and end, and whether it is a whole chunk for the library, left as it was."""
        kinds, lower = self.kinds[data], LOWER[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        second = np.flatnonzero(data[:-1] == WESTERN) + 1
        second = second[~np.isin(data[second], NO_LETTERS)]
        kinds[second - 1] = kinds[second] = LETTER
        lower[second] += np.where(data[second] < 0x9F, 32, 0).astype(np.uint8)
        other = np.flatnonzero(kinds == OTHER)
        if len(other):
            white = kinds == WHITE
            starts = np.flatnonzero(~white & (edge[:-1] | np.concatenate([[True], white[:-1]])))
            ends = np.flatnonzero(~white & (edge[1:] | np.concatenate([white[1:], [True]]))) + 1
            chunks = np.unique(np.searchsorted(starts, other, "right") - 1)
            places = filled(np.arange(len(data)), starts[chunks], (ends - starts)[chunks])
            kinds[places], lower[places] = OTHER, data[places]
        change = edge[:-1] | (kinds == DIGIT)
        change[1:] |= kinds[1:] != kinds[:-1]
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], len(data))
        solid = kinds[starts] != WHITE
        starts, ends = starts[solid], ends[solid]
        return lower[kinds != WHITE], starts, ends, kinds[starts] == OTHER

    def encode(self, text: pa.Array) -> pa.Array:
        data, offsets = text_buffers(text)
        if not len(data):
            return pa.array([[]] * len(text), pa.list_(pa.int32()))
        letters, starts, ends, other = self.cut(data, offsets)
        distinct = byte_strings(letters, ends - starts).dictionary_encode()
        each, words = distinct.indices.to_numpy(), distinct.dictionary
        whole = np.zeros(len(words), bool)
        whole[each[other]] = True
        at, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        found, at[~whole], sizes[~whole] = self.trie.encode(words.filter(pa.array(~whole)))
        if whole.any():
            more = self.other_chunks(words.filter(pa.array(whole)).cast(pa.string()).to_pylist())
            sizes[whole] = [len(ids) for ids in more]
            at[whole] = len(found) + np.cumsum(sizes[whole]) - sizes[whole]
            found = np.concatenate([found, *more])
        places = np.concatenate([[0], np.cumsum(sizes[each])])[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(filled(found, at[each], sizes[each])))


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def encode(definition: str) -> Callable[[Column], Column]:
    """A column function from text to token ids, without special tokens around it; a null text is empty.

    ``definition`` is the content of a ``tokenizers`` file of the word kind.
    The result is what that library gives, special tokens inside a text included.
    """

    @F.arrow_udf("array<int>")
    def run(text: pa.Array) -> pa.Array:
        found = [encoder(definition).encode(text.slice(start, end - start)) for start, end in pieces(text, 1 << 22)]
        return pa.concat_arrays(found)

    return run


def decode(definition: str) -> Callable[[Column], Column]:
    """A column function from token ids to the text that the library's ``decode`` gives: tokens joined by a space."""
    parts = json.loads(definition)
    if parts["decoder"] is not None:
        raise ValueError("only vocabularies without a decoder of their own are supported")

    tokens = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
    names = [""] * (max(tokens.values()) + 1)
    for name, i in tokens.items():
        names[i] = name

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([])
        offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pa.array(names).take(ids.flatten())), " ")

    return run
