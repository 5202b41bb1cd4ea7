"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Memory budget for each Python worker's cache of words and their token ids.
REMEMBERED_BYTES = 64 << 20

BYTES, TEXT = pa.large_binary(), pa.large_string()

# A word of Latin letters that each lowercase to a single letter, plus any trailing punctuation.
PLAIN_WORD_PATTERN = re.compile(
    r"(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſ]+)(?P<marks>[!#$%&*,.:;?]*)"
)

# Synthetic texts that detect whether a tokenizer is sensitive to whitespace, and whether it passes
# a plain word's letters to its model as one piece, separate from the punctuation.
WHITESPACE_PROBE = " One two,  three's\n\nfour.\t5 6\r\n( é \u0301 ) \x0b\x0cend "
PLAIN_WORD_PROBE = (
    "One two, camelCase. CAPITALS!! Éléphant: straße?; Łódź#$%&* quixotically..."
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_id_typecode(tokenizer: Tokenizer, eos_id: int) -> str:
    """Return the typecode of the narrowest unsigned integer type that fits every token id."""
    return "H" if max(*tokenizer.get_vocab().values(), eos_id) < 1 << 16 else "I"


class _CharTranslationTable(dict):
    """A ``str.translate`` table that maps each letter to its normalized, pre-tokenized form."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, point: int) -> str:
        text = (
            self._normalizer.normalize_str(chr(point))
            if self._normalizer
            else chr(point)
        )
        pieces = (
            self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
        )
        self[point] = "".join(piece for piece, _ in pieces)
        return self[point]


class TokenEncoder:
    """Encodes texts, storing each word's token ids in ``cache``.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Most
    words recur, so cache lookups are several times faster than encoding the text. An uncached word
    of plain letters is normalized and pre-tokenized per character, then passed directly to the
    tokenizer's model. Whitespace-sensitive tokenizers fall back to encoding whole texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, cache: dict[str, pa.Array], type_code: str
    ):
        self._tokenizer = tokenizer
        self._known = cache
        self._type_code = type_code
        self._model = tokenizer.model
        self._spellings = _CharTranslationTable(tokenizer)
        whitespace_probe = WHITESPACE_PROBE.encode()
        word_probe = PLAIN_WORD_PROBE.encode()
        self.by_word = self._packed(whitespace_probe) == b"".join(
            map(self._packed, whitespace_probe.split())
        )
        self.by_letters = self._packed(word_probe) == b"".join(
            self._from_model(letters.translate(self._spellings))
            + self._packed(punctuation.encode())
            for letters, punctuation in PLAIN_WORD_PATTERN.findall(PLAIN_WORD_PROBE)
        )

    def _from_model(self, normalized_word: str) -> bytes:
        tokens = self._model.tokenize(normalized_word)
        return array(self._type_code, [token.id for token in tokens]).tobytes()

    def _packed(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self._type_code, encoding.ids).tobytes()

    def _learn(self, word: bytes) -> bytes:
        plain_match = self.by_letters and PLAIN_WORD_PATTERN.fullmatch(
            word.decode(errors="replace")
        )
        if plain_match and not plain_match["marks"]:
            return self._from_model(plain_match["letters"].translate(self._spellings))
        return self._packed(word)

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, calling the tokenizer only on cache misses."""
        cache = self._known
        dict_encoded = words.dictionary_encode()
        if not cache or cache["words"].nbytes + cache["ids"].nbytes > REMEMBERED_BYTES:
            cache.update(words=pa.array([], BYTES), ids=pa.array([], BYTES))
        # Build the hash table on the requested words rather than the larger cache to keep it small.
        dict_indices = (
            pc.index_in(cache["words"], dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(
            len(new_words)
        )
        new_ids = pa.array(list(map(self._learn, new_words.to_pylist())), BYTES)
        cache.update(
            words=pa.concat_arrays([cache["words"], new_words]),
            ids=pa.concat_arrays([cache["ids"], new_ids]),
        )
        return cache["ids"].take(cache_indices).take(dict_encoded.indices)

    def _ids_by_word(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, looking up plain words and punctuation separately."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        if not self.by_letters:
            return self._recalled(distinct_words.view(BYTES)).take(dict_encoded.indices)
        letters, punctuation = pc.extract_regex(
            distinct_words, f"^{PLAIN_WORD_PATTERN.pattern}$"
        ).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(letters, distinct_words), punctuation.fill_null("")]
        )
        ids = self._recalled(parts.view(BYTES))
        part_ids = ids[: len(distinct_words)], ids[len(distinct_words) :]
        return pc.binary_join_element_wise(*part_ids, pa.scalar(b"", BYTES)).take(
            dict_encoded.indices
        )

    def encode_all(self, texts: Sequence[bytes], eos_id: int) -> list[np.ndarray]:
        """Encode each UTF-8 text and append ``eos_id``. Pass batches of a few megabytes."""
        if self.by_word:
            words = pc.ascii_split_whitespace(pa.array(texts, BYTES).view(TEXT))
            ids = pa.ListArray.from_arrays(
                words.offsets, self._ids_by_word(words.values)
            )
            encoded_texts = pc.binary_join(ids, pa.scalar(b"", BYTES)).to_pylist()
        else:
            encoded_texts = map(self._packed, texts)
        eos_bytes = array(self._type_code, [eos_id]).tobytes()
        return [
            np.frombuffer(encoded + eos_bytes, self._type_code)
            for encoded in encoded_texts
        ]

    def encode(self, text: bytes, eos_id: int) -> np.ndarray:
        """Encode a single UTF-8 text and append ``eos_id``."""
        return self.encode_all([text], eos_id)[0]
