"""Dense text features for the toxicity model. Each distinct spelling in a batch is processed only once."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.batches import as_strings, flatten_bytes, sizes_to_offsets

# Seed list of common English insults, which gives the model a baseline signal when labels are scarce.
INSULTS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak fuck fucking garbage
    idiot idiotic ignorant imbecile jerk liar loser moron pathetic prick scum scumbag shit stupid trash ugly
    useless vermin worthless
""".split()
# Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    tu toi ton ta tes vous votre
    du dich dir dein deine euch
    tú te ti usted ustedes vosotros
""".split()
# A lexicon term is either a whole word followed by a space or a word prefix of one of these lengths.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum lexicon weight for a word to count towards each tier's density.
TIERS = (0.4, 0.55, 0.7, 0.85)

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”„‘’…"
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATED_PATTERN = rf"{_ELONGATED_PATTERN}|\pL[013457@$!*#]+\pL|^[013457@$]\pL\pL|^\pL([._*-]\pL){{2,}}$"
_PROXIMITY_WINDOW = 5


class Tokens:
    """Whitespace-delimited tokens of a batch. Token n belongs to text `rows[n]` and is spelled `spellings[kinds[n]]`.

    `words` holds each spelling lowercased, stripped of surrounding punctuation and deobfuscated.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(as_strings(texts))
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.texts = len(texts)
        self.rows = token_lists.value_parent_indices().to_numpy()[is_nonempty]
        self.spellings = encoded.dictionary
        self.kinds = encoded.indices.to_numpy().astype(np.int64)
        words = pc.utf8_trim(pc.utf8_lower(self.spellings), _STRIP_CHARS)
        self.disguised = pc.match_substring_regex(words, _OBFUSCATED_PATTERN)
        deobfuscated = pa.array(
            [_deobfuscate(word) for word in words.filter(self.disguised).to_pylist()],
            words.type,
        )
        self.words = pc.replace_with_mask(words, self.disguised, deobfuscated)

    def where(self, spelling_values: pa.Array | np.ndarray) -> np.ndarray:
        """Return the indices of the tokens whose spelling has a true or nonzero value."""
        return np.flatnonzero(np.asarray(spelling_values).astype(bool)[self.kinds])

    def total(self, spelling_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the per-spelling values over the tokens of each text."""
        values = np.asarray(spelling_values)
        token_indices = self.where(spelling_values)
        return np.bincount(
            self.rows[token_indices], values[self.kinds[token_indices]], self.texts
        )


def extract_features(
    texts: pa.Array, terms: pa.Array, term_weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute every feature for each text using the given lexicon. All features are zero for a text without words."""
    tokens = Tokens(texts)
    token_counts = np.bincount(tokens.rows, minlength=len(texts))
    num_words = np.maximum(token_counts, 1)
    num_chars = np.maximum(tokens.total(pc.utf8_length(tokens.spellings)), 1)
    weights = _weights(tokens.words, terms, term_weights)
    is_insult, is_second_person = (
        np.asarray(pc.is_in(tokens.words, pa.array(word_list)))
        for word_list in (INSULTS, SECOND_PERSON)
    )
    is_offensive = is_insult | (weights >= TIERS[1])
    masks = {"insult": is_insult, "offensive": is_offensive} | {
        f"tier_{tier}": weights >= tier for tier in TIERS
    }
    counts = {name: tokens.total(mask) for name, mask in masks.items()}
    weighted_indices = tokens.where(weights)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.spellings), pc.greater(pc.utf8_length(tokens.words), 2)
    )
    return {
        **{f"{name}_count": count for name, count in counts.items()},
        **{f"{name}_density": count / num_words for name, count in counts.items()},
        "strongest_term": _max_per_text(
            tokens, weighted_indices, weights[tokens.kinds[weighted_indices]]
        ),
        "second_person_density": tokens.total(is_second_person) / num_words,
        **_proximity_features(
            tokens, tokens.where(is_offensive), tokens.where(is_second_person)
        ),
        "capital_rate": tokens.total(
            _count_characters(string.ascii_uppercase, tokens.spellings)
        )
        / num_chars,
        "shouted_word_rate": tokens.total(is_all_caps) / num_words,
        "punctuation_rate": tokens.total(
            _count_characters(string.punctuation, tokens.spellings)
        )
        / num_chars,
        "exclamation_rate": tokens.total(_count_characters("!?", tokens.spellings))
        / num_words,
        "obfuscation_rate": tokens.total(tokens.disguised) / num_words,
        "obfuscated_offensive_count": tokens.total(
            np.asarray(tokens.disguised) & is_offensive
        ),
        "log_words": np.log1p(token_counts),
    }


def _deobfuscate(word: str) -> str:
    """Normalise an obfuscated spelling, e.g. `1d10t`, `i.d.i.o.t` or `idiooot` to `idiot`."""
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub(r"[._*#-]", "", word.translate(_LEETSPEAK_TABLE))
    )


def _weights(words: pa.Array, terms: pa.Array, term_weights: np.ndarray) -> np.ndarray:
    """Return the maximum lexicon weight across each word and its stems."""
    forms = [
        pc.binary_join_element_wise(words, "", " "),
        *(pc.utf8_slice_codeunits(words, 0, n) for n in STEM_LENGTHS),
    ]
    padded_weights = np.append(term_weights, 0.0)
    return np.max(
        [
            padded_weights[pc.index_in(form, terms).fill_null(-1).to_numpy()]
            for form in forms
        ],
        axis=0,
        initial=0,
    )


def _proximity_features(
    tokens: Tokens, offensive_indices: np.ndarray, pronoun_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute per-text features from the distances between offensive tokens and second-person pronouns."""
    distance = np.full(len(offensive_indices), np.inf)
    if len(pronoun_indices):
        next_pos = np.searchsorted(pronoun_indices, offensive_indices)
        for neighbour in (
            pronoun_indices.take(next_pos - 1, mode="clip"),
            pronoun_indices.take(next_pos, mode="clip"),
        ):
            same_text = (tokens.rows[neighbour] == tokens.rows[offensive_indices]) & (
                neighbour != offensive_indices
            )
            distance = np.minimum(
                distance,
                np.where(same_text, np.abs(neighbour - offensive_indices), np.inf),
            )
    return {
        "aimed_count": np.bincount(
            tokens.rows[offensive_indices[distance <= _PROXIMITY_WINDOW]],
            minlength=tokens.texts,
        ),
        "second_person_closeness": _max_per_text(
            tokens, offensive_indices, 1 / distance
        ),
    }


def _max_per_text(
    tokens: Tokens, token_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    max_values = np.zeros(tokens.texts)
    np.maximum.at(max_values, tokens.rows[token_indices], values)
    return max_values


def _count_characters(ascii_characters: str, spellings: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(spellings)
    byte_mask = np.isin(np.arange(256), list(ascii_characters.encode()))
    return np.diff(sizes_to_offsets(byte_mask[data])[offsets])
