"""Identity terms and counterfactual sentence generation by term substitution."""

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("he", "she"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class TermSwapper:
    """Generate counterfactual sentences by rotating each identity term through the other terms in its group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS):
        groups = [
            [term.lower() for term in group] for group in groups if len(group) > 1
        ]
        self._others = {
            term: group[i + 1 :] + group[:i]
            for group in groups
            for i, term in enumerate(group)
        }

    @property
    def terms(self) -> list[str]:
        return list(self._others)

    def _swapped(self, words: list[str], rotation: int) -> str:
        substitutes_by_word = (self._others.get(word, [word]) for word in words)
        return " ".join(
            substitutes[rotation % len(substitutes)]
            for substitutes in substitutes_by_word
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield normalised (original, counterfactual) pairs for each rotation of each sentence's identity terms."""
        for sentence in _SENTENCE.findall(text.lower()):
            words = _WORD.findall(sentence)
            n_rotations = max(
                (len(self._others[term]) for term in self._others.keys() & words),
                default=0,
            )
            for rotation in range(n_rotations):
                yield " ".join(words), self._swapped(words, rotation)
