"""SentencePiece model wrapper exposing the vocabulary data needed for encoding and decoding."""

from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyrisk.llm.words import Words, from_bytes, lengths_to_offsets, to_bytes

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Appending this protobuf message to a serialized model overrides two `normalizer_spec` fields,
# disabling `add_dummy_prefix` and `remove_extra_whitespaces`.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


class PieceModel:
    """A unigram or BPE model without user-defined symbols. Create it with `load_piece_model`."""

    def __init__(self, definition: bytes) -> None:
        self.definition = definition
        self._library = processor = SentencePieceProcessor(model_proto=definition)
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i for i in all_ids if not any(check(i) for check in special_checks)
        ]
        self.ids = dict(zip(processor.id_to_piece(normal_ids), normal_ids, strict=True))
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.unknown_id = processor.unk_id()
        self.first_byte_id = next((i for i in all_ids if processor.is_byte(i)), None)
        self.adds_leading_space = processor.normalize("a").startswith(SPACE_MARK)

    def __reduce__(self) -> tuple:
        return load_piece_model, (self.definition,)

    @cached_property
    def is_unigram(self) -> bool:
        """Whether scores are unigram log-probabilities, which n-best encoding requires."""
        try:
            return bool(self._library.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False

    @cached_property
    def merges(self) -> dict[str, tuple[str, str]]:
        """Mapping from each piece BPE can produce to the pair of pieces in its final merge."""
        final_merges = {}
        for piece in self.ids:
            parts = list(piece)
            while len(parts) > 2:
                pair_scores = [
                    self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
                ]
                if max(pair_scores) == -np.inf:
                    break
                best = pair_scores.index(max(pair_scores))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 2 and all(part in self.ids for part in parts):
                final_merges[piece] = (parts[0], parts[1])
        return final_merges

    def words(self, texts: list[bytes]) -> Words:
        """Normalize UTF-8 texts and split them at boundaries that no piece can span.

        These boundaries occur before each word and around most digits and punctuation.
        """
        data, offsets = to_bytes(pa.array(map(self._normalise, texts), pa.binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[_byte_pairs(data)]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Words.of(
            from_bytes(data, bounds, pa.string()), np.searchsorted(bounds, offsets)
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode a single word produced by `words` using the SentencePiece library."""
        return self._verbatim.encode(word.replace(SPACE_MARK, " "))

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to its `words` form. Only exact for lists without unknown pieces."""
        data, piece_offsets = to_bytes(self.surfaces.take(ids.flatten()))
        word_offsets = piece_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        return pc.replace_substring(
            from_bytes(data, word_offsets, pa.string()), " ", SPACE_MARK
        )

    @cached_property
    def surfaces(self) -> pa.Array:
        """The decoded bytes of each piece, indexed by piece id."""
        surfaces = [b""] * self._library.get_piece_size()
        surfaces[self.unknown_id] = UNKNOWN_TEXT.encode()
        for piece, piece_id in self.ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        if (start := self.first_byte_id) is not None:
            surfaces[start : start + 256] = [bytes([byte]) for byte in range(256)]
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _normalise(self) -> Callable[[bytes], bytes]:
        """The normalizer. Bypasses the much slower library call if the model only marks spaces."""
        characters = (
            chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
        )
        probe = f"  e\u0301  {''.join(characters)}  ".encode()
        only_marks_spaces = self._library.normalize(probe) == _mark_spaces(probe)
        return _mark_spaces if only_marks_spaces else self._library.normalize

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece and whose second byte starts a character."""
        data, offsets = to_bytes(pa.array(list(self.ids)))
        separable = np.arange(2**16) & 0xC0 != 0x80
        separable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False
        return separable

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition + _KEEP_SPACES)


@lru_cache(maxsize=2)
def load_piece_model(definition: bytes) -> PieceModel:
    """Load a serialized model. Cached so each worker parses it once across tasks."""
    return PieceModel(definition)


def _mark_spaces(text: bytes) -> bytes:
    return text and (b" " + text).replace(b" ", SPACE_MARK.encode())


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
