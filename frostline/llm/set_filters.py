"""Filters for an exact Jaccard join, using integer arithmetic so that ties at the threshold are handled correctly.

See Xiao, Wang, Lin and Yu (2008), "Efficient Similarity Joins for Near Duplicate Detection". The
tokens of every set are sorted in one global order, by ascending frequency. The high bits of a token are its
*frequency level*, a logarithm of its count in the corpus, and the low bits come from its hash.
"""

from fractions import Fraction

LEVELS_PER_DOUBLING = 3


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as the fraction ``above / below``. The methods return SQL expressions."""

    def __init__(self, similarity: float):
        self.above, self.below = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )
        if not 0 < self.above <= self.below:
            raise ValueError("A similarity threshold lies above 0 and at most at 1")

    def prefix_length(self, size: str) -> str:
        """Return the prefix filter length: similar sets must share a token within their prefixes."""
        return f"int({size} * {self.below - self.above}L div {self.below} + 1)"

    def reached(self, overlap: str, size_a: str, size_b: str) -> str:
        """Check whether sets of these sizes with ``overlap`` shared tokens meet the threshold."""
        return f"{overlap} * {self.above + self.below}L >= ({size_a} + {size_b}) * {self.above}L"

    def allows_differing(self, n_differing: str, size_a: str, size_b: str) -> str:
        """Check whether sets of these sizes can meet the threshold with a symmetric difference of ``n_differing`` tokens."""
        return f"{n_differing} * {self.above + self.below}L <= ({size_a} + {size_b}) * {self.below - self.above}L"

    def may_match(self, a: str, b: str) -> str:
        """Apply the length and positional filters, given each set's ``size`` and the ``position`` of the first shared token."""
        length_filter = f"least({a}.size, {b}.size) * {self.below}L >= greatest({a}.size, {b}.size) * {self.above}L"
        max_overlap = f"least({a}.size - {a}.position, {b}.size - {b}.position)"
        return (
            f"{length_filter} AND {self.reached(max_overlap, f'{a}.size', f'{b}.size')}"
        )
