"""Byte-level byte-pair encoding, by guessing and verifying.

A text is split into words as the tokenizer's pattern does.  For the words not
seen before in a task, greedy longest match proposes tokens.  A proposal is the
exact encoding when no merge of the vocabulary would have crossed any boundary
between two neighbouring tokens, which a vectorised check decides for all
neighbours of all new words at once.  Only the words that fail are merged step
by step.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library without
normaliser; its path is an argument.  Added tokens, such as an end-of-text
mark, are recognised in the text, as that library does by default.

Null texts count as empty; an empty text has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_CACHED_WORDS = 400_000
#: Longer words, in bytes, are merged right away and one by one, so that a few don't hold up many short ones.
LONG_WORD = 500


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairEncoder:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        of_letter = {letter: b for b, letter in byte_letters().items()}
        to_bytes = lambda token: bytes(of_letter[c] for c in token)
        ids = spec["model"]["vocab"]
        self.ids = {to_bytes(token): i for token, i in ids.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[side]] for m in merges]) for side in (0, 1))
        made = np.array([ids[a + b] for a, b in merges])
        self.ranks = {pair: rank for rank, pair in reversed([*enumerate(zip(left.tolist(), right.tolist()))])}
        self.made = made
        # By token: the merge that made it (-1: a single byte) and its two halves.
        size = max(ids.values()) + 1
        self.rank_of, self.left, self.right = (np.full(size, -1) for _ in range(3))
        first = np.unique(made, return_index=True)[1]
        self.rank_of[made[first]], self.left[made[first]], self.right[made[first]] = first, left[first], right[first]
        codes = left * size + right
        order = np.argsort(codes, kind="stable")
        self.pair_codes, self.pair_ranks, self.size = codes[order], order, size
        self.words = regex.compile(WORD_PATTERN)
        self.at_added = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self._index_starts()
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.cache: dict[str, tuple[int, ...]] = {}
        self.id_texts: dict[str, str] = {}  # the same ids as text
        self.decoded: dict[str, bytes] = {}  # and the bytes that they stand for

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or a number above all ranks."""
        codes = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[at] == codes, self.pair_ranks[at], len(self.made))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether encoding each pair's joined bytes gives back the pair.

        Undoes the merges inside both tokens from the latest to the earliest.
        Between two of them the pieces at the boundary are known; a merge of
        these two that ranks before the next merge inside would have come first.
        """
        a, b = a.copy(), b.copy()
        fits = np.ones(len(a), bool)
        # Ranks of the merges that next consumed the boundary piece on either side; nothing did so far.
        until_a = np.full(len(a), len(self.made))
        until_b = until_a.copy()
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            crossing = self.merge_rank(x, y)
            # Of equal ranks the one further left merges first: that is the merge inside the left token.
            crossed = (crossing < until_a[open_]) & (crossing <= until_b[open_]) & (crossing < len(self.made))
            fits[open_[crossed]] = False
            rank_x, rank_y = self.rank_of[x], self.rank_of[y]
            going = ~crossed & ((rank_x >= 0) | (rank_y >= 0))
            open_, x, y, rank_x, rank_y = open_[going], x[going], y[going], rank_x[going], rank_y[going]
            undo_left = rank_x > rank_y  # the same merge in both tokens: the right one came later
            at = open_[undo_left]
            until_a[at], a[at] = rank_x[undo_left], self.right[x[undo_left]]
            at = open_[~undo_left]
            until_b[at], b[at] = rank_y[~undo_left], self.left[y[~undo_left]]
        return fits

    def _index_starts(self) -> None:
        """Number all starts of tokens; ``next_start`` leads from a start and one more byte to the longer start."""
        numbers, steps = {b"": 0}, {}
        for token in self.ids:
            for size in range(1, len(token) + 1):
                if (start := token[:size]) not in numbers:
                    numbers[start] = len(numbers)
                    steps[numbers[token[:size - 1]] << 8 | token[size - 1]] = numbers[start]
        self.steps = np.array(sorted(steps))
        self.next_start = np.array([steps[s] for s in self.steps.tolist()])
        self.token_of_start = np.array([self.ids.get(start, -1) for start in numbers])

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by greedy longest match, one word after the other, and how many each has.

        All words are read side by side, a byte at a time.
        """
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        found = np.full(len(data), -1)
        token_at = np.append(0, last[:-1])[last > np.append(0, last[:-1])]
        end = last[last > np.append(0, last[:-1])]
        at, start, best, best_end = token_at.copy(), np.zeros(len(end), np.int64), np.zeros(len(end), np.int64), token_at.copy()
        while len(end):
            step = start << 8 | data[at]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            longer = (self.steps[place] == step) & (at < end)
            start, at = np.where(longer, self.next_start[place], 0), at + 1
            token = np.where(longer, self.token_of_start[start], -1)
            best, best_end = np.where(token >= 0, token, best), np.where(token >= 0, at, best_end)
            over = np.flatnonzero(~longer)
            found[token_at[over]] = best[over]
            token_at[over] = at[over] = best_end[over]
            if (done := token_at == end).any():
                token_at, end, at, start, best, best_end = (x[~done] for x in (token_at, end, at, start, best, best_end))
        places = np.flatnonzero(found >= 0)
        return found[places], np.diff(np.searchsorted(places, np.append(0, last)))

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word of up to ``LONG_WORD`` bytes by merging, the lowest rank first and the leftmost of equals.

        Every step merges one pair in each word that has one left.
        """
        merged = [[] for _ in words]
        short = np.array([i for i, w in enumerate(words) if w], np.int64)
        if not len(short):
            return merged
        none = len(self.made)
        sizes = np.array([len(words[i]) for i in short], np.int64)
        tokens = self.byte_ids[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        ends = np.cumsum(sizes)
        ranks = np.append(self.merge_rank(tokens[:-1], tokens[1:]), none)[:len(tokens)]
        ranks[ends - 1] = none
        while len(short):
            starts = ends - sizes
            best = np.minimum.reduceat(ranks, starts)
            done = best == none
            if done.any():
                for i, start, end in zip(short[done].tolist(), starts[done].tolist(), ends[done].tolist()):
                    merged[i] = tokens[start:end].tolist()
                stays = np.repeat(~done, sizes)
                tokens, ranks, short, sizes, best = tokens[stays], ranks[stays], short[~done], sizes[~done], best[~done]
                ends = np.cumsum(sizes)
                if not len(short):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            word = np.searchsorted(ends, at, "right")
            at = at[np.append(True, word[1:] != word[:-1])]
            tokens[at] = self.made[best]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            last = at + 2 == ends  # the new token has no right neighbour
            tokens, ranks = tokens[stays], ranks[stays]
            at -= np.arange(len(at))
            sizes = sizes - 1
            ends = np.cumsum(sizes)
            ranks[at] = np.where(last, none, self.merge_rank(tokens[at], tokens[np.minimum(at + 1, len(tokens) - 1)]))
            inner = at[at > ends - sizes]
            ranks[inner - 1] = self.merge_rank(tokens[inner - 1], tokens[inner])
        return merged

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one word, with one pass for all places of a rank."""
        tokens, none, made = self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), len(self.made), self.made.tolist()
        while True:
            ranks = [self.ranks.get(pair, none) for pair in zip(tokens, tokens[1:])]
            best = min(ranks, default=none)
            if best == none:
                return tokens
            merged, i = [], 0
            while i < len(tokens):
                here = i < len(ranks) and ranks[i] == best
                merged.append(made[best] if here else tokens[i])
                i += 2 if here else 1
            tokens = merged

    def learn_words(self, words: Iterable[str]) -> None:
        """Put the tokens of all ``words`` into the cache."""
        new = {w: w.encode() for w in words if w not in self.cache}
        for word in [w for w, own in new.items() if len(own) > LONG_WORD]:
            self.cache[word] = tuple(self._merge_long(new.pop(word)))
        if not new:
            return
        tokens, sizes = self.longest_matches(list(new.values()))
        word_of = np.repeat(np.arange(len(new)), sizes)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, of_pair = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        fits = self.compatible(pairs // self.size, pairs % self.size)[of_pair]
        failed = np.unique(word_of[inner[~fits]]).tolist()
        tokens, ends, names = tokens.tolist(), np.cumsum(sizes).tolist(), list(new)
        self.cache.update((w, tuple(tokens[a:b])) for w, a, b in zip(names, [0, *ends], ends))
        for i, merged in zip(failed, self.merge([new[names[i]] for i in failed])):
            self.cache[names[i]] = tuple(merged)

    def split(self, text: str) -> list[str]:
        """The text's words and added tokens, in order."""
        if self.at_added is None or self.at_added.search(text) is None:
            return self.words.findall(text)
        found, start = [], 0
        for mark in self.at_added.finditer(text):
            found += [*self.words.findall(text[start:mark.start()]), mark[0]]
            start = mark.end()
        return found + self.words.findall(text[start:])

    def _split_and_learn(self, texts: Iterable[str | None]) -> tuple[list[list[str]], set[str]]:
        """The words of each text and the different ones among them, all of these in the cache."""
        if len(self.cache) > MAX_CACHED_WORDS:  # frequent words come early, so the later half goes
            self.cache = dict(islice(self.cache.items(), MAX_CACHED_WORDS // 2))
            self.id_texts, self.decoded = {}, {}
        self.cache |= {mark: (i,) for mark, i in self.added.items()}
        split = [self.split(t or "") for t in texts]
        different = set(chain.from_iterable(split))
        self.learn_words(different)
        return split, different

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """The token ids of each text."""
        for words in self._split_and_learn(texts)[0]:
            yield list(chain.from_iterable(map(self.cache.__getitem__, words)))

    def digests(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str, str]]:
        """The number of tokens of each text, and the SHA-256 of its ids and of the text decoded from them.

        Joins what each word contributes, so that ids are written and decoded once per word.
        """
        split, different = self._split_and_learn(texts)
        for word in [w for w in different if w not in self.decoded]:
            self.id_texts[word] = ",".join(map(str, self.cache[word]))
            self.decoded[word] = b"".join(map(self.bytes_of.__getitem__, self.cache[word]))
        for words in split:
            ids = ",".join(map(self.id_texts.__getitem__, words))
            text = b"".join(map(self.decoded.__getitem__, words)).decode("utf-8", "replace")
            yield (ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, added tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content; by default the file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> BytePairEncoder:
    """One encoder per Python worker, so that its cached words serve later tasks too."""
    return BytePairEncoder(vocabulary)


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, by a compiled encoder with the same vocabulary.

    That encoder gives up on very long runs of white space; such texts are
    encoded by :class:`BytePairEncoder`.
    """
    known = encoder_for(vocabulary)
    compiled = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=known.ids, special_tokens=known.added)

    def encode(text: str) -> np.ndarray:
        try:
            return compiled.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(next(known.encode_batch([text])), np.uint32)

    return encode


#: Texts encoded at a time, so that a batch of long ones needs little memory.
TEXTS_AT_ONCE = 256


def encode_and_decode(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      vocabulary_path: str | None = None) -> DataFrame:
    """``id_col``, the token ids ``ids`` and the text ``decoded`` from them."""
    return _with_codes(df, id_col, text_col, vocabulary_path, "ids array<int>, decoded string",
                       lambda coder, texts: [(ids, coder.decode(ids)) for ids in coder.encode_batch(texts)], [pa.list_(pa.int32()), pa.string()])


def code_digests(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary_path: str | None = None) -> DataFrame:
    """``id_col`` and, instead of ids and decoded text, ``n_tokens`` and the SHA-256 of both."""
    return _with_codes(df, id_col, text_col, vocabulary_path, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                       BytePairEncoder.digests, [pa.int64(), pa.string(), pa.string()])


def _with_codes(df: DataFrame, id_col: str, text_col: str, vocabulary_path: str | None, columns: str, code, kinds):
    vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                rows = code(encoder, batch[text_col].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch[id_col], *(pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))],
                    [id_col, *(c.split()[0] for c in columns.split(", "))])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {columns}")


def run_document_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every whole document; digests of the ids and of the decoded text."""
    return code_digests(read_table(spark, tables_dir, "documents"))
