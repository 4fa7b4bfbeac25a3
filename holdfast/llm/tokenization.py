"""Encode text with a ``tokenizers`` file, caching token ids so each distinct word is encoded only once."""

import codecs
import json
import os
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.arrays import flat_bytes, list_array, lengths_to_offsets
from holdfast.llm.batches import PieceCache
from holdfast.llm.piece_splitter import PieceSplitter

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# This byte never occurs in valid UTF-8, so no BPE merge contains it and it can safely delimit pieces.
_SEPARATOR = b"\xff"
_PIECES_PER_CALL = 32


def read_tokenizer(path: str | None = None) -> str:
    """Read tokenizer JSON from the submitting machine, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


def is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only splits on special tokens and the standard byte-level regex, then runs BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and expected.items() <= pre_tokenizer.items()
        and model["type"] == "BPE"
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def special_ids(config: dict) -> dict[bytes, int]:
    return {token["content"].encode(): token["id"] for token in config["added_tokens"]}


def _byte_to_unicode_table() -> list[int]:
    """Map bytes to vocabulary code points: visible characters map to themselves, the rest count up from U+0100."""
    fallback_points = iter(range(0x100, 0x200))
    return [
        byte if byte != ord(" ") and chr(byte).isprintable() else next(fallback_points)
        for byte in range(256)
    ]


def byte_merges(config: dict) -> list[tuple[bytes, bytes]]:
    """Return a byte-level tokenizer's BPE merges as byte pairs, in rank order."""
    unicode_to_byte = {
        code_point: byte for byte, code_point in enumerate(_byte_to_unicode_table())
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return [
        tuple(part.translate(unicode_to_byte).encode("latin-1") for part in merge)
        for merge in merges
    ]


class Encoder:
    """Encode texts as ``tokenizers`` does without added special tokens, truncation or padding, and append ``end_id``.

    Byte-level tokenizers apply BPE to each pre-tokenized piece independently, so token ids are cached per piece.
    Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        config = json.loads(tokenizer_json)
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._end_id = end_id
        self._special_ids = special_ids(config)
        self._splitter = None
        if is_plain_byte_level(config):
            self._splitter, self._merger = PieceSplitter(self._special_ids), Tokenizer(
                self._library.model
            )
            self._ids_of_pieces = PieceCache(self._merged)

    def _merged(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(pieces)
        joined = np.insert(data, offsets[1:], ord(_SEPARATOR))
        starts = offsets[:-1] + np.arange(len(pieces))
        mapped_text, _ = codecs.charmap_decode(
            joined, "strict", "".join(map(chr, _byte_to_unicode_table()))
        )
        ids = array("I")
        for start, stop in pairwise(
            [*starts[::_PIECES_PER_CALL].tolist(), len(mapped_text)]
        ):
            ids.fromlist(
                self._merger.encode_batch_fast([mapped_text[start:stop]])[0].ids
            )
        ids = np.array(ids, np.int32)
        separators = np.flatnonzero(
            ids == self._merger.token_to_id(_SEPARATOR.decode("latin-1"))
        )
        return list_array(
            np.delete(ids, separators),
            lengths_to_offsets(np.diff(separators, prepend=-1) - 1),
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self._splitter is None:
            encodings = (
                self._library.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids_by_text = [
                np.array([*encoding.ids, self._end_id]) for encoding in encodings
            ]
            return np.concatenate(ids_by_text), np.array(
                [len(ids) for ids in ids_by_text]
            )
        split = self._splitter.split(texts)
        ids_by_piece = self._ids_of_pieces(split.pieces)
        ids = ids_by_piece.flatten().to_numpy().copy()
        offsets = ids_by_piece.offsets.to_numpy()
        ids[offsets[split.specials]] = [
            self._special_ids[token] for token in split.special_strings
        ]
        ids[offsets[split.ends]] = self._end_id
        return ids, np.diff(offsets[split.ends], prepend=-1)
