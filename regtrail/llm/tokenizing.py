"""Encode texts with the ``tokenizers`` library, caching token ids to avoid re-encoding words."""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Per-worker cache limits: the number of segments (about 150 bytes each) and the segment length.
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 64

_IS_ALNUM = np.array([bytes([byte]).isalnum() for byte in range(256)])
# A Latin, Greek or Cyrillic word, which the pre-tokenizer regex does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class TextEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    For a plain byte-level tokenizer, texts are split at boundaries that no token can span, and only
    segments missing from ``cache`` are encoded. This is much faster and produces identical ids.
    Other tokenizers encode whole texts.
    """

    def __init__(
        self, tokenizer_json: str, cache: dict[bytes, bytes] | None = None
    ) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.cuttable = _is_plain_byte_level(json.loads(tokenizer_json))
        self.cache = {} if cache is None else cache

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset in them."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_ends] = True
        if self.cuttable:
            is_boundary[_find_safe_split_points(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        segments = segments.dictionary_encode()

        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded_segments = pa.array(
            [self.cache.get(s) or self._packed_ids(s) for s in unique_segments],
            pa.large_binary(),
        )
        _, offsets, ids = encoded_segments.take(segments.indices).buffers()
        segment_ends = np.frombuffer(offsets, np.int64, len(boundaries)) // 4
        id_ends = segment_ends[np.searchsorted(boundaries, text_ends[1:])]
        return np.frombuffer(ids or b"", np.uint32, segment_ends[-1]), id_ends

    def _packed_ids(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if self.cuttable and _PLAIN_WORD.fullmatch(text):
            byte_level_text = segment.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            ids = [token.id for token in self.model.tokenize(byte_level_text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if (
            len(segment) <= MAX_CACHED_PIECE_BYTES
            and len(self.cache) < MAX_CACHED_PIECES
        ):
            self.cache[segment] = packed
        return packed


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are before a comma or full stop that follows an ASCII letter or digit, and before a space
    or line feed that follows a character known not to be whitespace (visible ASCII, or a two-byte
    character from U+00C0 upwards).
    """
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last, lead = data[spaces - 1], data[spaces - 2]
    visible = ((last > 0x20) & (last < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF) & (last >= 0x80)
    )
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    return np.concatenate(
        [spaces[visible], punctuation[_IS_ALNUM[data[punctuation - 1]]]]
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config["model"].get("dropout")
        and all(map(_is_split_safe_token, config.get("added_tokens", [])))
    )


def _is_split_safe_token(token: dict) -> bool:
    """Return whether an added token can neither span a split point nor occur in a plain word."""
    content = token["content"]
    return not (
        token["lstrip"]
        or token["rstrip"]
        or content.isalpha()
        or {*content} & {*" \n,."}
    )
