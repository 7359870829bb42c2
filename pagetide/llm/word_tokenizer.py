"""Apply a ``tokenizers`` model to distinct words, which is far cheaper than encoding full texts."""

import os
from dataclasses import dataclass
from operator import methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pagetide.llm.batches import encode_by_word

WORDS_PER_CALL = 1000
# Maximum number of words whose token IDs are cached between batches of texts.
WORD_CACHE_SIZE = 1_000_000
PROBE_TEXT = " It's 42,  naïve  Ünïcode...\n\n\tYes, (really). 文字 x.y \r\n"

_ID_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class LazyTokenizer:
    """A tokenizer definition that unpickles as a ``Tokenizer``, so the driver need not load it.

    Broadcast it so that each worker loads it once for all tasks. A used tokenizer's memory is never
    fully released, so loading one per task would leak memory.
    """

    definition: str

    def __reduce__(self) -> tuple:
        return methodcaller("from_str", self.definition), (Tokenizer,)


class WordTokenizer:
    """Cached per-word encoder for tokenizers that never merge across whitespace or add a prefix."""

    def __init__(self, tokenizer: Tokenizer):
        # A task has one core, but by default the library starts a thread and a cache per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Detect tokenizers that pass alphabetic words to the model lowercased and without spaces.
        self._sees_bare_words = (
            bool(suffix)
            and not any(token.content.isalpha() for token in added_tokens)
            and self._encode_each(["\nTokenised"]).equals(
                self._encode_bare(["tokenised"])
            )
        )

    def works_by_word(self) -> bool:
        """Check that per-word and full-text encoding give the same token IDs for a probe text."""
        probe_batch = pa.record_batch({"doc_id": [0], "text": [PROBE_TEXT]})
        [(_, ids)] = encode_by_word([probe_batch], self.encode)
        return ids.equals(self._encode_each([PROBE_TEXT]))

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token IDs of each word."""
        if self._sees_bare_words:
            normalized = pc.ascii_lower(pc.ascii_ltrim_whitespace(words))
            words = pc.if_else(pc.utf8_is_alpha(normalized), normalized, words)
        # Put cached words first so that their dictionary indices stay the same.
        cached = self._known[:WORD_CACHE_SIZE]
        cached_ids = self._known_ids[:WORD_CACHE_SIZE]
        dict_encoded = pa.concat_arrays([cached, words]).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [cached_ids, self._encode_new(self._known[len(cached) :])]
        )
        return self._known_ids.take(dict_encoded.indices[len(cached) :])

    def _encode_new(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each uncached word with the cheapest method that is valid for it."""
        methods = np.zeros(len(words), np.int8)
        if self._sees_bare_words:
            methods += pc.utf8_is_alpha(words).to_numpy(False)
            methods += pc.ascii_is_alpha(words).to_numpy(False)
        chunks = []
        for method, encode in enumerate(
            [self._encode_each, self._encode_joined, self._encode_bare]
        ):
            group = words.filter(methods == method)
            for start in range(0, len(group), WORDS_PER_CALL):
                chunks.append(
                    encode(
                        group[start : start + WORDS_PER_CALL].to_numpy(False).tolist()
                    )
                )
        ids = pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()
        return ids.take(np.argsort(np.argsort(methods, kind="stable")))

    def _encode_each(self, words: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one string, then split the IDs at end-of-word tokens."""
        ids = self._encode_each([" ".join(words)]).values
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)

    def _encode_bare(self, words: list[str]) -> pa.ListArray:
        """Pass a-z words directly to the model; they need no normalization or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], _ID_LIST_TYPE
        )
