"""Byte-pair encodings as a path problem: one valid last token for every prefix."""

from __future__ import annotations

from collections.abc import Mapping

# Most new strings begin like earlier ones, so the paths of so many first characters are remembered.
HEAD = 6


class TokenPaths:
    """Encodes short strings (``str`` or ``bytes``) with a byte-pair vocabulary by dynamic programming.

    ``ranks`` gives every token's merge priority, the smallest first. A row of
    tokens is the encoding of its string exactly if each two neighbours are the
    encoding of theirs, and every prefix has one last token that fits. So the
    encodings of all prefixes form one tree, built from left to right.

    As in every trained vocabulary, the parts of a token come before the token.
    """

    def __init__(self, ranks: Mapping, cache_size: int = 200_000):
        self.ranks = ranks
        self.cache_size = cache_size
        self._pairs: dict = {}
        self._last_merges: dict = {}
        self._heads: dict = {}

    def merged(self, whole) -> list:
        """The encoding by its definition: merge the pair of best rank until none is left."""
        parts = [whole[i : i + 1] for i in range(len(whole))]
        while len(parts) > 1:
            best, at = min((self.ranks.get(parts[i] + parts[i + 1], float("inf")), i) for i in range(len(parts) - 1))
            if best == float("inf"):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token):
        """The two parts that a token's last merge joined; None for a string that is not encoded as one token."""
        known = self._last_merges.get(token)
        if known is None:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                best, at = min((self.ranks.get(parts[i] + parts[i + 1], float("inf")), i) for i in range(len(parts) - 1))
                if best == float("inf"):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self._last_merges[token] = tuple(parts) if len(parts) == 2 and token in self.ranks else ()
        return known or None

    def _fit(self, left, right) -> bool:
        """Whether the two tokens are the encoding of their string; remembered.

        The merges are undone, the latest first. Nothing may have joined the parts
        that met at the border while both were there. Of equal merges, the one
        further left comes first.
        """
        if len(self._pairs) >= self.cache_size:
            self._pairs.clear()
        rank, never = self.ranks.get, float("inf")
        one, two, one_ends, two_ends = left, right, never, never
        fits = True
        while fits:
            joined = rank(one + two, never)
            one_began = rank(one, never) if len(one) > 1 else -1
            two_began = rank(two, never) if len(two) > 1 else -1
            if joined < one_ends and joined <= two_ends and joined != never:
                fits = False
            elif one_began == two_began == -1:
                break
            elif one_began > two_began:
                halves, one_ends = self._halves(one), one_began
                one, fits = halves and halves[1], halves is not None
            else:
                halves, two_ends = self._halves(two), two_began
                two, fits = halves and halves[0], halves is not None
        self._pairs[left, right] = fits
        return fits

    def last_tokens(self, whole) -> list:
        """For each prefix but the empty one, its last token.

        A single character is always a token, whether or not the vocabulary has it.
        """
        if len(whole) <= HEAD:
            return self._grown([whole[:0]], whole)[1:]
        head = whole[:HEAD]
        lasts = self._heads.get(head)
        if lasts is None:
            if len(self._heads) >= self.cache_size:
                self._heads.clear()
            lasts = self._heads[head] = self._grown([whole[:0]], head)
        return self._grown(lasts.copy(), whole)[1:]

    def _grown(self, lasts: list, whole) -> list:
        """Continue ``lasts``, the last tokens of the first prefixes from the empty one on, to the end of ``whole``."""
        ranks, known = self.ranks, self._pairs
        for end in range(len(lasts), len(whole) + 1):
            # Only one token fits, so the likely ones come first: the last one grown by a character, then short ones.
            size = len(lasts[-1]) + 1
            tried = 0
            while True:
                start = end - size
                token = whole[start:end]
                if size == 1 or token in ranks:
                    if start:
                        left = lasts[start]
                        fits = known.get((left, token))
                        if self._fit(left, token) if fits is None else fits:
                            break
                    elif size == 1 or self.merged(token) == [token]:
                        break
                tried = size = tried + 1
            lasts.append(token)
        return lasts
