"""Encoding texts with a `tokenizers` vocabulary, piece by piece, so that a task encodes each distinct piece once.

A piece is a run of pre-tokens between two places where no token can cross: before ASCII white space that follows
something else, and between an ASCII letter and ASCII punctuation. Whether there is a cut depends on the two
characters beside it alone. The ids of a text are those of its pieces, one after another.
"""

import itertools
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mastline.llm.arrays import lengths_to_offsets, concat_ranges
from mastline.llm.texts import from_utf8, utf8_bytes

_REMEMBERED_PIECES = 1_000_000
_MAX_CACHE_BYTES = 2**25
_PIECES_PER_CALL = 64
_PROBE_TEXT = "It's one  test,\tisn't it?\n\nYes.\n 1234 été. "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to the `TOKENIZER_DIR` environment variable.

    Raises ValueError if encoding by piece changes the tokens, as with a tokenizer that adds a prefix space.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    encoder = PieceEncoder(definition)
    texts = [_PROBE_TEXT, *encoder.pieces(pa.array([_PROBE_TEXT]))[0].to_pylist()]
    text_token_ids, *piece_token_ids = (
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if text_token_ids != list(itertools.chain(*piece_token_ids)):
        raise ValueError(f"{name} cannot be applied to a text piece by piece.")
    return definition


class PieceEncoder:
    """A tokenizer with a bounded cache of encoded pieces. Null texts are treated as empty."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._is_cut = _build_split_table(
            [
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ]
        )
        self._forget()

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces and return the flattened pieces with per-text offsets."""
        content, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._is_cut[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8(content, boundaries), boundaries.searchsorted(offsets)

    def token_counts(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        cache_indices = self._places(pieces)
        return self._lengths[cache_indices]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        pieces, offsets = self.pieces(texts)
        cache_indices = self._places(pieces)
        lengths = self._lengths[cache_indices]
        return (
            self._ids[
                concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
            ],
            lengths_to_offsets(lengths)[offsets],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int32)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding any cache misses first."""
        if (
            len(self._known) > _REMEMBERED_PIECES
            or self._known.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget()
        encoded = pieces.dictionary_encode()
        # Build the hash table from the batch's pieces and probe it with the much larger cache.
        dictionary_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
            dictionary_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            cache_indices[is_cache_miss] = len(self._known) + np.arange(
                is_cache_miss.sum()
            )
            self._learn(encoded.dictionary.filter(is_cache_miss))
        return cache_indices[encoded.indices.to_numpy()]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode pieces in batches and add them to the cache.

        Adjacent pieces are concatenated only where they meet at a valid boundary. Tokens are then mapped back to their
        pieces by character offset.
        """
        content, byte_offsets = utf8_bytes(pieces)
        can_concat = np.zeros(len(byte_offsets), bool)
        can_concat[1:-1] = self._is_cut[
            content[byte_offsets[1:-1] - 1].astype(np.uint16) << 8
            | content[byte_offsets[1:-1]]
        ]
        can_concat[::_PIECES_PER_CALL] = False
        char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())

        ids, token_starts = [self._ids], []
        for text, start in zip(
            from_utf8(content, byte_offsets[~can_concat]).to_pylist(),
            char_offsets[~can_concat],
        ):
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            token_starts.append(
                start
                + np.array(
                    [token_start for token_start, _ in encoding.offsets], np.int64
                )
            )
        lengths = np.diff(np.concatenate(token_starts).searchsorted(char_offsets))
        self._known = pa.concat_arrays([self._known, pieces])
        self._ids = np.concatenate(ids)
        self._lengths = np.concatenate([self._lengths, lengths.astype(np.int32)])


def _build_split_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table marking which pairs of adjacent bytes form a piece boundary."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(string.whitespace.encode())] = True
    is_boundary[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in special_tokens:
        for pair in itertools.pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary.ravel()
