"""Token ids from a vocabulary file of the `tokenizers` library.

Most words of a corpus have been seen before. Where a tokenizer never merges across the ends of
words, texts are cut there, and the library encodes only the words that a worker has not met yet.
The ids are those that it gives for the whole text.
"""

import os
import string
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farelake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    text_bytes,
)

# How token ids are laid out in the binary columns of DataFrames.
TOKEN_DTYPE = np.dtype("<u4")

# Each chunk of text looks up the known words afresh, which pays off better for large chunks.
ENCODING_CHUNK_BYTES = 2**21

# A worker forgets the words it knows when they take more than this.
_KNOWN_WORD_BYTES = 2**25

# The library takes some hundred bytes for each token and each text that it returns.
_LIBRARY_BATCH_BYTES = 2**17

# A made-up text with every kind of cut. A tokenizer that reads it differently gets whole texts.
_PROBE_TEXT = "It's a test, isn't it?\nWe'll  see:\t(x.y) a-b \n c_d   e/f\n\n1 234 é ü. 東京 A! b@c.de "

# What a text ends in, as far as cutting after it is concerned.
_UNSURE, _VISIBLE, _LETTER, _LONE_LINE_BREAK = range(4)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in a folder; by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes whole texts without special tokens and appends `end_id` to each.

    The file is read where the application starts and travels to the executors with the tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets of each one's. Null counts as empty."""
        ids, offsets = _get_encoder(self._definition).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    """A tokenizer together with the ids of the words that it has encoded so far."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._forget()
        self._endings = _endings()
        self._cut_between = _build_word_boundary_table(
            keeping="".join(token.content for token in added)
        )
        whole = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        looks_around = any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        if looks_around or self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != whole:
            self._cut_between[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = text_bytes(texts)
        is_cut = np.zeros(len(content) + 1, bool)
        endings = self._endings.take(
            content[:-2].astype(np.uint16) << 8 | content[1:-1]
        )
        is_cut[2:-1] = self._cut_between.take(endings << 8 | content[2:])
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = binary_array(content, cuts).dictionary_encode()
        entries = self._entries(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[cuts.searchsorted(offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words stands among the known ones, which gain the new."""
        if self._words.nbytes > _KNOWN_WORD_BYTES:
            self._forget()
        asked = pc.index_in(self._words, words)
        entries = np.full(len(words), -1)
        entries[asked.drop_null().to_numpy()] = pc.indices_nonzero(
            asked.is_valid()
        ).to_numpy()
        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._words) + np.arange(len(unknown))
        self._learn(words.take(unknown))
        return entries

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for some in slice_by_size(
            pc.binary_length(words).to_numpy(), _LIBRARY_BATCH_BYTES
        ):
            texts = [word.decode(errors="replace") for word in words[some].to_pylist()]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids.append(
                np.array([token for word in encoded for token in word.ids], TOKEN_DTYPE)
            )
            lengths += map(len, encoded)
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.append(
            self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]
        )
        self._ids = np.concatenate(ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, TOKEN_DTYPE), lengths_to_offsets([])


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _WordEncoder:
    return _WordEncoder(definition)


def _endings() -> np.ndarray:
    """For each two bytes, what a text ends in if they are its last."""
    endings = np.full((256, 256), _UNSURE, np.uint16)
    endings[:, 0x21:0xC0] = _VISIBLE
    endings[0x21:0x7F, ord("\n")] = _LONE_LINE_BREAK
    for sign in map(chr, range(0x21, 0x3001)):
        *leading, last = sign.encode()
        last_two = (leading[-1] if leading else slice(None), last)
        if sign.isspace():
            endings[last_two] = _UNSURE
        elif (
            len(leading) < 2
            and (sign + unicodedata.normalize("NFC", sign).lower()).isalpha()
        ):
            endings[last_two] = _LETTER
    return endings.ravel()


def _build_word_boundary_table(keeping: str) -> np.ndarray:
    """For each ending and next byte, whether to cut between them; never before one of `keeping`."""
    cut = np.zeros((4, 256), bool)
    cut[_VISIBLE, ord(" ")] = True
    cut[_LETTER, list(f"{string.punctuation} \n".encode())] = True
    cut[_LONE_LINE_BREAK, list(string.ascii_letters.encode())] = True
    # No white space begins with one of these bytes.
    cut[_LONE_LINE_BREAK, 0xC3:0xE0] = True
    cut[:, list(keeping.encode())] = False
    return cut.ravel()
