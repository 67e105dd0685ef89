"""Lexicon and regex labelling functions that vote toxic or non-toxic, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipmood.llm.arrays import HashIndex, hash_ranges, to_padded_bytes
from clipmood.llm.words import WordSpans

STEM_WILDCARD = b"*"

# Counts of all vote combinations are collected to the driver, so their number must stay small.
MAX_VOTERS = 18


@dataclass(frozen=True)
class LexiconVoter:
    """Votes if at least ``min_hits`` words and a fraction ``min_share`` of a text match its terms.

    Terms are lowercase. A term ending in ``*`` is a stem: it matches longer words with that prefix.
    """

    name: str
    terms: tuple[bytes, ...]
    says_toxic: bool = True
    min_hits: int = 1
    min_share: float = 0.0


@dataclass(frozen=True)
class RegexVoter:
    """Votes if a text matches the RE2 expression."""

    name: str
    expression: str
    says_toxic: bool = True


Voter = LexiconVoter | RegexVoter


def make_lexicon_voter(name: str, terms: str, says_toxic: bool = True) -> LexiconVoter:
    """Build a lexicon voter from space-separated terms. Each stem also matches as a whole word."""
    parsed_terms = terms.encode().split()
    words = [term.removesuffix(STEM_WILDCARD) for term in parsed_terms]
    return LexiconVoter(name, tuple(dict.fromkeys(words + parsed_terms)), says_toxic)


# Common abusive and polite English terms. Terms in other languages are learnt from labelled texts.
ENGLISH_VOTERS = (
    make_lexicon_voter(
        "name calling",
        "bastard* cretin* idiot* imbecile* jerk jerks loser* moron* scum*",
    ),
    make_lexicon_voter(
        "contempt",
        "brainless despicable disgusting dumb pathetic stupid* vile worthless",
    ),
    make_lexicon_voter(
        "profanity", "arsehole* asshole* bitch* bullshit* fuck* shit* wanker*"
    ),
    make_lexicon_voter("degradation", "filth garbage parasites subhuman* trash vermin"),
    make_lexicon_voter(
        "courtesy",
        "appreciate* grateful kindly sincerely thank thanks",
        says_toxic=False,
    ),
    RegexVoter(
        "personal attack", r"(?i)you(?:'re| are) (?:such an?|nothing but|a piece of) "
    ),
    RegexVoter("dismissal", r"(?i)shut up|get lost|go to hell|nobody likes you"),
    RegexVoter(
        "threat", r"(?i)(?:will|'ll|going to) (?:beat|hurt|kill) you|kill yourself"
    ),
    RegexVoter(
        "masked swearing", r"(?i)f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+tch|a[*$]{2}hole"
    ),
    RegexVoter("shouting", r"[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!"),
)


class TermMatcher:
    """Matches words and stems in texts, in time independent of the number of terms."""

    def __init__(self, terms: Sequence[bytes]):
        is_stem = np.array([term.endswith(STEM_WILDCARD) for term in terms], bool)
        stripped_terms = pa.array(
            [term.removesuffix(STEM_WILDCARD) for term in terms], pa.binary()
        )
        data, offsets = to_padded_bytes(stripped_terms)
        hashes = hash_ranges(data, offsets[:-1], np.diff(offsets))
        hashes[is_stem] = ~hashes[is_stem]
        self.size = len(terms)
        self._order = np.argsort(hashes)
        self._index = HashIndex(hashes[self._order])
        self._stem_sizes = np.unique(np.diff(offsets)[is_stem])

    def matches(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and term id of every match as parallel arrays."""
        hash_groups = words.with_stems(self._stem_sizes)
        lookups = [
            (word_indices, *self._index.find(hashes))
            for word_indices, hashes in hash_groups
        ]
        positions = np.concatenate(
            [word_indices[hits] for word_indices, hits, _ in lookups]
        )
        return (
            positions,
            self._order[np.concatenate([hash_indices for *_, hash_indices in lookups])],
        )

    def count(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, term ids and match counts, sorted by text and term."""
        positions, term_ids = self.matches(words)
        pair_keys, counts = np.unique(
            words.owners()[positions] * self.size + term_ids, return_counts=True
        )
        return *np.divmod(pair_keys, max(self.size, 1)), counts


class VoterEnsemble:
    """Applies multiple voters to texts, sharing one term lookup across all lexicons."""

    def __init__(self, voters: Sequence[Voter]):
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"there may be {MAX_VOTERS} voters; merge lexicons or patterns"
            )
        self.voters = tuple(voters)
        voter_mask_by_term: dict[bytes, int] = {}
        for voter_index, voter in enumerate(voters):
            for term in voter.terms if isinstance(voter, LexiconVoter) else ():
                voter_mask_by_term[term] = (
                    voter_mask_by_term.get(term, 0) | 1 << voter_index
                )
        self._terms = TermMatcher(list(voter_mask_by_term))
        self._seats = np.array(list(voter_mask_by_term.values()), np.int64)

    def ballots(self, texts: pa.Array, words: WordSpans) -> np.ndarray:
        """Return one bitmask per text, with bit ``i`` set if voter ``i`` votes."""
        vote_masks = np.zeros(len(texts), np.int64)
        positions, term_ids = self._terms.matches(words)
        for voter_index, voter in enumerate(self.voters):
            if isinstance(voter, RegexVoter):
                matches = pc.match_substring_regex(texts, voter.expression).fill_null(
                    False
                )
                votes = matches.to_numpy(zero_copy_only=False)
            else:
                hits = np.unique(
                    positions[self._seats[term_ids] >> voter_index & 1 == 1]
                )
                n_hits = np.diff(np.searchsorted(hits, words.offsets))
                votes = n_hits >= np.maximum(
                    voter.min_hits, voter.min_share * words.counts()
                )
            vote_masks[votes] |= 1 << voter_index
        return vote_masks

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack bitmasks into a binary matrix with one row per mask and one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.voters)) & 1
