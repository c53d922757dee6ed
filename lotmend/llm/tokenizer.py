"""Tokenizer files that travel to the executors, and encoding with them there."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib.metadata import version
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from lotmend.llm.words import dictionary_encode_parts, flatten_to_bytes

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file, read where the job is submitted, so executors need no copy of it.

    Texts are encoded whole and without added special tokens. The string of a special token
    inside a text is treated as the library does by default.
    """

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | os.PathLike) -> Tokenizer:
        """Read a ``.json`` file of tokenizers or a ``.model`` file of sentencepiece."""
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{path.name} does not end in {' or '.join(_LIBRARY_BY_EXTENSION)}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @classmethod
    def named(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Tokenizer:
        """Read a file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                "give the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        return cls.load(Path(folder, name))

    @property
    def digest(self) -> str:
        """Changes with the vocabulary and with the release of the library that applies it."""
        release = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(release + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds between the texts."""
        return _get_encoder(self)(texts)


Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_BatchEncodeFn = Callable[[list[str]], Sequence[list[int]]]


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: Tokenizer) -> Encoder:
    """Built once in each Python worker, and kept from task to task."""
    if tokenizer.library == "sentencepiece":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return partial(
            _encode_full_texts, lambda texts: pieces.encode(texts, num_threads=1)
        )
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode_each(texts: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    settings = json.loads(tokenizer.content)
    if _is_plain_byte_level(settings):
        return _WordLevelEncoder(encode_each, _token_byte_lengths(settings))
    return partial(_encode_full_texts, encode_each)


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether tokens spell out a text, and none spans the start of a stretch of white space."""
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        settings.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in settings.get("added_tokens", [])
        )
    )


def _token_byte_lengths(settings: dict) -> np.ndarray:
    """By id, the bytes of text that a token stands for."""
    sizes = {number: len(token) for token, number in settings["model"]["vocab"].items()}
    for token in settings.get("added_tokens", []):
        sizes[token["id"]] = len(token["content"].encode())
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _flatten_ids(encoded: Sequence[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(encoded), np.uint32)


def _encode_full_texts(
    encode_each: _BatchEncodeFn, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = encode_each(texts.to_pylist())
    return _flatten_ids(encoded), np.cumsum([0, *map(len, encoded)])


class _WordLevelEncoder:
    """Cuts texts where the tokenizer would, and encodes each distinct word once.

    Words repeat so often that this is several times as fast, and it gives the same ids.
    """

    _MAX_REMEMBERED_BYTES = 4 << 20
    _WORDS_PER_CALL = 128

    # The bytes in which the UTF-8 form of some white space ends.
    _SPACE_ENDS = {
        chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()
    }
    _ENDS_WORD = np.isin(np.arange(256), list(_SPACE_ENDS), invert=True).tobytes()

    def __init__(self, encode_each: _BatchEncodeFn, token_bytes: np.ndarray):
        self.encode_each = encode_each
        self.token_bytes = token_bytes
        # The first words that a worker meets include the frequent ones, so none is ever evicted.
        self.known: dict[bytes, int] = {}
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))
        self.known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_to_bytes(texts)
        cuts = self._safe_cuts(data)
        cuts[bounds] = True
        starts = np.flatnonzero(cuts[:-1])
        codes, words = dictionary_encode_parts(np.frombuffer(data, np.uint8), starts)
        spelt = words.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self.known.get, spelt, repeat(-1)), np.int64, len(spelt))
        is_new = rows < 0
        new_words = words.filter(is_new)
        rows[is_new] = len(self.known) + np.arange(len(new_words))
        table = pa.concat_arrays([self.known_ids, self._encode_words(new_words)])
        if self.known_bytes < self._MAX_REMEMBERED_BYTES:
            self.known.update(zip(spelt[is_new], rows[is_new].tolist()))
            self.known_ids = table
            self.known_bytes += new_words.total_values_length
        encoded = table.take(rows[codes])
        text_bounds = encoded.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        return encoded.flatten().to_numpy(), text_bounds

    def _safe_cuts(self, data: bytes) -> np.ndarray:
        """For each place, the end too, whether a space or line break follows a word there."""
        raw = np.frombuffer(data + b"\0", np.uint8)
        after_word = np.frombuffer(b"\0" + data.translate(self._ENDS_WORD), bool)
        return after_word & ((raw == ord(" ")) | (raw == ord("\n")))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word. A call costs more than a word, so words go in together."""
        data, bounds = flatten_to_bytes(words)
        apart = ~self._safe_cuts(data)[bounds]
        apart[:: self._WORDS_PER_CALL] = True
        calls = [
            data[start:end].decode() for start, end in pairwise(bounds[apart].tolist())
        ]
        ids = _flatten_ids(self.encode_each(calls))
        offsets = np.searchsorted(np.cumsum(self.token_bytes[ids]), bounds, "right")
        return pa.LargeListArray.from_arrays(offsets, ids)
