"""Encode texts as token ids and sentence boundaries using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokewise.llm.batches import TokenizedTexts, get_utf8_buffer

_SENTENCE_END = "[.!?。！？][\"')»”]*"
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_PROBE_TEXT = (
    "It's  a\ttest, isn't it?\n\nNaïve ΟΔΟΣ 12 3.5 ( x ) of the 终 é ́a -- . ."
)

# A plain word: Latin-1 or Russian letters, which Unicode normalisation leaves unchanged, then trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿЁА-яё]+)([.,!?;:]*)")

# Code points that byte-level vocabularies use for bytes with no printable Latin-1 character.
_NON_PRINTABLE_BYTES = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. Each distinct word is
    then encoded once, with a bounded cache shared across batches. If preprocessing a plain word only
    lowercases it and splits off the punctuation, such words go directly to the subword model, which is
    four times as fast. Both properties are probed on construction; other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered = {"": b""}
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._subwords = self._tokenizer.model.tokenize
        can_encode_by_word = self._ids(_PROBE_TEXT) == b"".join(
            map(self._ids, _PROBE_TEXT.split())
        )
        self.encode = self._by_word if can_encode_by_word else self._by_text

        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(0x500)))
        samples = [
            (word, punct)
            for letter in letters
            for word, punct in [(letter, "."), (f"Th{letter}eRe", ",?!;:.")]
        ]
        self._takes_plain_words = all(
            self._ids(word + punct)
            == self._model_ids(word.lower()) + self._model_ids(punct)
            for word, punct in samples
        )

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _model_ids(self, part: str) -> bytes:
        byte_level_text = (
            part
            if part.isascii()
            else part.encode().decode("latin-1").translate(_NON_PRINTABLE_BYTES)
        )
        return array(
            "I", [token.id for token in self._subwords(byte_level_text)]
        ).tobytes()

    def _remember(self, word: str, ids: bytes) -> bytes:
        if (
            len(self._remembered) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = ids
        return ids

    def _new_word(self, word: str) -> bytes:
        if not (self._takes_plain_words and (match := _PLAIN_WORD.fullmatch(word))):
            return self._remember(word, self._ids(word))
        ids = b""
        for part in match[1].lower(), match[2]:
            cached_ids = self._remembered.get(part)
            ids += (
                self._remember(part, self._model_ids(part))
                if cached_ids is None
                else cached_ids
            )
        return self._remember(word, ids)

    def _by_word(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's token ids and a mask of the tokens that end a sentence."""
        words = TokenizedTexts(texts)
        get_cached = self._remembered.get
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded_vocab = pa.array(
            [get_cached(word) or self._new_word(word) for word in vocabulary],
            pa.large_binary(),
        )
        data, byte_bounds = get_utf8_buffer(encoded_vocab.take(words.ids))
        ids = data.view(np.uint32)
        word_bounds = byte_bounds // 4

        has_terminator = pc.match_substring_regex(words.vocabulary, f"{_SENTENCE_END}$")
        has_terminator = pc.and_(
            has_terminator, pc.not_equal(encoded_vocab, b"")
        ).to_numpy(zero_copy_only=False)
        ends_sentence = np.zeros(len(ids), bool)
        ends_sentence[word_bounds[1:][has_terminator[words.ids]] - 1] = True
        split_points = word_bounds[words.bounds[1:-1]]
        return list(
            zip(np.split(ids, split_points), np.split(ends_sentence, split_points))
        )

    def _by_text(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = [
                match.end() for match in re.finditer(rf"{_SENTENCE_END}(?!\S)", text)
            ]
            return np.array(encoding.ids, np.uint32), np.isin(
                [end for _, end in encoding.offsets], sentence_ends
            )

        return [encode(text or "") for text in texts.to_pylist()]
