"""Dense features for toxicity scoring, computed independently from each document's full text."""

import math
import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormledger.llm.batches import decode_utf8
from stormledger.llm.deobfuscation import fold_homoglyphs
from stormledger.workspace import register_pickle_by_value

# Maps each term (a word, or a stem ending in "*") to a strength between 0 and 1.
Lexicon = Mapping[str, float]

_LEXICON_FEATURE_NAMES = (
    "top",
    "second",
    "strong_hits",
    "strong_density",
    "mild_density",
    "density",
)
FEATURES = (
    *(f"word_{name}" for name in _LEXICON_FEATURE_NAMES),
    *(f"stem_{name}" for name in _LEXICON_FEATURE_NAMES),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_top",
    "log_words",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself yourselves youre u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()
# Map leetspeak digits and symbols to the letters they stand for.
_LEET = str.maketrans(
    "013457@$!",
    "oieastasi",
)
_EDGE_PUNCTUATION = string.punctuation.replace("$", "") + "«»“”„‘’¡¿…"
_NOT_LETTER = re.compile(r"[\W\d_]")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
# A word can only be obfuscated if it has a character outside this set or a tripled letter.
_LATIN = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_NEEDS_NORMALISATION = "|".join([f"[^{_LATIN}]", *(3 * letter for letter in _LATIN)])
_STEM_LENGTHS = range(4, 8)
_STRONG, _MILD = 0.8, 0.5
_PUNCTUATION = string.punctuation.encode()

register_pickle_by_value(__name__)


def plain_word(token: str) -> tuple[str, bool]:
    """Lowercase a token and undo obfuscation such as ``1d!0t`` or ``baaad``.

    Return the normalised word and whether the token was obfuscated.
    """
    word = original = token.strip(_EDGE_PUNCTUATION).lower()
    if not word.isascii():
        word = fold_homoglyphs(word)
    if not word.isalpha():
        if not word.islower():
            return original, False
        original = original.replace("'", "").replace("’", "")
        word = _NOT_LETTER.sub("", word.translate(_LEET))
    if _REPEATED_CHARS.search(word):
        word = _REPEATED_CHARS.sub(r"\1", word)
    return word, word != original


class TokenizedTexts:
    """A batch of tokenized UTF-8 texts. Each distinct token is normalised once, mostly in Arrow."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.utf8_trim_whitespace(pa.array(decode_utf8(texts), pa.string()))
        token_lists = pc.utf8_split_whitespace(self.texts)
        tokens = token_lists.flatten().dictionary_encode()
        self.tokens = tokens.dictionary
        self.of_each_text = np.split(
            tokens.indices.to_numpy(), token_lists.offsets.to_numpy()[1:-1]
        )

        lowercased = pc.utf8_lower(pc.utf8_trim(self.tokens, _EDGE_PUNCTUATION))
        needs_normalisation = pc.match_substring_regex(lowercased, _NEEDS_NORMALISATION)
        normalised = list(
            map(plain_word, self.tokens.filter(needs_normalisation).to_pylist())
        )
        words = pa.array([word for word, _ in normalised], pa.string())
        self.plain = pc.replace_with_mask(lowercased, needs_normalisation, words)
        self.disguised = np.array(needs_normalisation)
        self.disguised[np.array(needs_normalisation)] = [
            is_obfuscated for _, is_obfuscated in normalised
        ]
        self.stems = list(map(self._stems, _STEM_LENGTHS))

    def _stems(self, length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.plain, 0, length), "*", ""
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(self.plain), length), stems, ""
        )

    def terms(self) -> pa.ListArray:
        """Return the distinct words and stems of each text."""
        terms = pa.concat_arrays(
            [pa.array([""]), self.plain, *self.stems]
        ).dictionary_encode()
        term_ids = terms.indices.to_numpy()[1:].reshape(-1, len(self.tokens))
        ids_per_text = [
            np.sort(term_ids[:, token_ids], axis=None)
            for token_ids in self.of_each_text
        ]
        # The empty term has id 0, so it is dropped along with the duplicates.
        distinct_ids = [ids[np.diff(ids, prepend=0) > 0] for ids in ids_per_text]
        offsets = np.cumsum([0, *map(len, distinct_ids)])
        return pa.ListArray.from_arrays(
            offsets, terms.dictionary.take(np.concatenate(distinct_ids))
        )


def _token_features(tokenized: TokenizedTexts, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per distinct token.

    The columns are word strength, stem strength, second-person flag, uppercase letter count,
    all-caps flag and obfuscation flag.
    """
    terms = pa.array(lexicon.keys(), pa.string())
    strengths = pa.array(lexicon.values(), pa.float32())
    term_indices = (
        pc.index_in(forms, terms) for forms in [tokenized.plain, *tokenized.stems]
    )
    word_strengths, *stem_strengths = (
        strengths.take(indices).fill_null(0) for indices in term_indices
    )
    is_second_person = pc.is_in(tokenized.plain, pa.array(_SECOND_PERSON))
    n_uppercase = np.array(pc.count_substring_regex(tokenized.tokens, r"\p{Lu}"))
    is_all_caps = (n_uppercase > 1) & np.array(pc.utf8_is_upper(tokenized.tokens))
    features = [
        word_strengths,
        np.max(stem_strengths, axis=0),
        is_second_person,
        n_uppercase,
        is_all_caps,
        tokenized.disguised,
    ]
    return np.stack(features, axis=1, dtype=np.float32)


def _lexicon_features(strengths: np.ndarray) -> list[float]:
    hits = sorted(strengths[strengths > 0].tolist(), reverse=True)
    top, second = [*hits, 0, 0][:2]
    n_strong, n_mild = (
        sum(hit >= threshold for hit in hits) for threshold in (_STRONG, _MILD)
    )
    return [
        top,
        second,
        n_strong,
        *(count / len(strengths) for count in (n_strong, n_mild, sum(hits))),
    ]


def _second_person_proximity(
    strengths: np.ndarray, is_second_person: np.ndarray
) -> float:
    """Return the maximum ratio of word strength to distance from the nearest form of "you"."""
    hits = np.flatnonzero(strengths)
    pronouns = np.flatnonzero(is_second_person)
    if not len(hits) or not len(pronouns):
        return 0.0
    next_idx = pronouns.searchsorted(hits)
    distances = np.abs(pronouns.take([next_idx - 1, next_idx], mode="clip") - hits).min(
        axis=0
    )
    return float((strengths[hits] / np.maximum(distances, 1)).max())


def _document_features(text: bytes, token_features: np.ndarray) -> list[float]:
    if not text:
        return [0.0] * len(FEATURES)
    word_strengths, stem_strengths, is_second_person, _, _, is_obfuscated = (
        token_features
    )
    n_pronouns, n_uppercase, n_all_caps, n_obfuscated = (
        token_features[2:].sum(axis=1).tolist()
    )
    return [
        *_lexicon_features(word_strengths),
        *_lexicon_features(stem_strengths),
        n_pronouns / len(word_strengths),
        _second_person_proximity(word_strengths, is_second_person),
        n_uppercase / len(text),
        n_all_caps / len(word_strengths),
        1 - len(text.translate(None, _PUNCTUATION)) / len(text),
        text.count(b"!") / len(word_strengths),
        n_obfuscated / len(word_strengths),
        float((word_strengths * is_obfuscated).max()),
        math.log1p(len(word_strengths)),
    ]


def text_features(texts: pa.Array, lexicon: Lexicon) -> list[list[float]]:
    """Compute ``FEATURES`` for one or more UTF-8 texts. A text with no words gets all zeros."""
    tokenized = TokenizedTexts(texts)
    token_features = _token_features(tokenized, lexicon)
    docs = zip(tokenized.texts.cast(pa.binary()).to_pylist(), tokenized.of_each_text)
    return [
        _document_features(text, token_features.take(token_ids, axis=0).T.copy())
        for text, token_ids in docs
    ]
