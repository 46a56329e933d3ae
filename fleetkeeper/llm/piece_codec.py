"""Cached SentencePiece encoding that runs once per distinct word instead of once per text."""

from __future__ import annotations

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fleetkeeper.llm.arrays import to_byte_buffer
from fleetkeeper.llm.pretokens import WordCache
from fleetkeeper.llm.word_trie import MAX_FILE_BYTES

SPACE_MARK = "▁"
# Detects models that collapse whitespace, normalize characters or don't add a leading space.
_PROBE_TEXT = " a  ﬁ\n"


def read_piece_model(path: str) -> bytes:
    """Read and validate a ``.model`` file. Only the calling process needs access to the file.

    The model must add a leading space, change nothing else, and have no piece that spans words.
    """
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    tokens = _token_bytes(processor)
    decoded = b"".join(tokens[token_id] for token_id in processor.encode(_PROBE_TEXT))
    if decoded != f" {_PROBE_TEXT}".encode() or any(
        b" " in token.lstrip(b" ") for token in tokens
    ):
        raise ValueError(f"{path} doesn't encode a text word by word and as it is")
    return model


class PieceCodec:
    """Encodes batches with a model from `read_piece_model`. ``tokens`` maps token ids to bytes."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self.tokens = pa.array(_token_bytes(self._processor), pa.binary())
        self._words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return packed token ids. Non-empty texts must already have the model's leading space."""
        data, offsets = to_byte_buffer(texts)
        may_end_space = (data == ord(" ")) | (data == SPACE_MARK.encode()[-1])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & ~may_end_space[:-1]
        is_word_start[offsets] = True
        return self._words.encode(data, offsets, np.flatnonzero(is_word_start[:-1]))

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        # The model adds the leading space itself, except for empty input.
        space_ids = [self._processor.piece_to_id(SPACE_MARK)]
        token_ids = (
            self._processor.encode([word[1:] for word in words], num_threads=1)
            if words
            else ()
        )
        encodings = (ids or space_ids for ids in token_ids)
        return {
            word: struct.pack(f"<{len(ids)}I", *ids)
            for word, ids in zip(words, encodings)
        }


def _token_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(SPACE_MARK, " ").encode()

    return [decode_token(token_id) for token_id in range(processor.vocab_size())]
