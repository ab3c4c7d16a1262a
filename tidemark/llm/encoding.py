"""Token ids of whole texts, each distinct word encoded once per Python process."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.words import Texts, slices

IDS = np.dtype("<u4")
# Bytes of text whose words are looked up together.
ENCODED_AT_ONCE = 2 << 20
WORDS_AT_ONCE = 500

# Bytes that are surely no part of white space: at the end of a character, and at the beginning of one.
_ENDS_WORD = np.array([0x21 <= b <= 0x7E for b in range(256)])
_BEGINS_WORD = np.array([0x21 <= b <= 0x7E or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
_JOINS = re.compile(r"[ \n]\S+")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before spaces and line breaks that follow or precede a word; return the parts and where those of each text begin.

    Byte-level BPE never merges across these places: a word does not extend over white space,
    and of a run of white space only the last character can belong to the next word.
    """
    raw, starts = texts.raw, texts.starts
    if not len(raw):
        return pa.array([], pa.large_string()), np.zeros(len(starts), np.int64)
    space = (raw == ord(" ")) | (raw == ord("\n"))
    cut, before = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    cut[1:] = _ENDS_WORD[raw[:-1]]
    before[:-1] = _BEGINS_WORD[raw[1:]]
    before[starts[1:][starts[1:] > 0] - 1] = False
    cut = (cut | before) & space
    cut[starts[starts < len(raw)]] = True
    begin = np.flatnonzero(cut)
    offsets = np.append(begin, len(raw))
    return pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]), np.searchsorted(begin, starts)


class TextEncoder(dict):
    """Little-endian 32-bit ids of texts; the dictionary holds known words.

    ``encode_words`` gives the ids of a list of words, which the words that are new in some texts reach together.
    Beyond ``max_words`` (a million take some 230 MB), words that the texts at hand lack are forgotten.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], max_words: int = 1_000_000):
        super().__init__()
        self.encode_words = encode_words
        self.max_words = max_words

    def _learn(self, new: list[str], at_hand: list[str]) -> None:
        if len(self) > self.max_words:
            for word in self.keys() - set(at_hand):
                del self[word]
        # No merge crosses from a letter to a mark, and the bare word is often known.
        marked = [word for word in new if word[-1] in ",." and word[-2:-1].isalpha()]
        bare = {part for word in marked for part in (word[:-1], word[-1]) if part not in self}
        first = list(bare.union(new).difference(marked))
        self.update(zip(first, self.encode_words(first)))
        for word in marked:
            self[word] = self[word[:-1]] + self[word[-1]]

    def ids(self, column: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        words, begin = split_words(Texts(column))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.get, distinct))
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([distinct[i] for i in new], distinct)
        for i in new:
            known[i] = self[distinct[i]]
        found = pa.array(known, pa.large_binary()).take(words.indices)
        _, offsets, data = found.buffers()
        cuts = np.frombuffer(offsets, np.int64)[begin].tolist() if len(found) else [0] * len(begin)
        data = data.to_pybytes() if data is not None else b""
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes that each id stands for; byte-level vocabularies write a byte as one character."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


@cache
def library_encoder(path: str) -> TextEncoder:
    """Encoder of a byte-level BPE file of the tokenizers library; special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    lengths = _byte_lengths(tokenizer)

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, IDS)

    def encode_words(words: list[str]) -> list[bytes]:
        """Words that start with a single white space are encoded end to end, many at a time, and their ids parted by length."""
        out = {}
        joined = list(filter(_JOINS.fullmatch, words))
        for k in range(0, len(joined), WORDS_AT_ONCE):
            part = joined[k : k + WORDS_AT_ONCE]
            ids = encode("".join(part))
            ends = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum([len(word.encode()) for word in part])) + 1
            data, cuts = ids.tobytes(), [0, *(ends * IDS.itemsize).tolist()]
            out.update((word, data[a:b]) for word, a, b in zip(part, cuts, cuts[1:]))
        return [out[word] if word in out else encode(word).tobytes() for word in words]

    return TextEncoder(encode_words)


def encoded_slices(batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end: bytes = b"") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches, each with the ids of its column ``text``; ``end`` closes every text."""
    for part in chain.from_iterable(slices(batch, limit=ENCODED_AT_ONCE) for batch in batches):
        yield part, [ids + end for ids in encoder.ids(part.column("text"))]


def binary(values: list[bytes]) -> pa.Array:
    return pc.cast(pa.array(values, pa.large_binary()), pa.binary())


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()
