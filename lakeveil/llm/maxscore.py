"""Top-k retrieval within an index segment, using MaxScore with upper bounds for term pairs.

MaxScore (Turtle and Flood, 1995) scans the posting lists of the highest-weighted terms until the
upper bounds of the remaining terms sum to less than the k-th best score, then only probes the
remaining lists for candidates. Two terms rarely have their maximum impact in the same document, so
a pair's bound is tighter than the sum of the individual bounds: a document outside the pair's
intersection contains at most one of the terms, and one inside it scores at most the joint maximum.
"""

from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np

# Intersections covering more than this fraction of a segment save no work and aren't materialized.
_MAX_INTERSECTION_RATIO = 0.25


class Postings(NamedTuple):
    """A term's posting list: ascending document numbers, their impacts and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    peak: int


class Intersection(NamedTuple):
    """The documents that contain both terms of a pair; ``docs`` is None if there are too many.

    ``peaks`` holds their maximum impacts for the first term, the second term and the sum of both.
    """

    docs: np.ndarray | None
    peaks: tuple[int, int, int]

    @classmethod
    def of(cls, first: Postings, second: Postings, segment_size: int) -> "Intersection":
        """Intersect two posting lists from a segment of ``segment_size`` documents."""
        second_impacts = lookup_impacts(second, first.docs)
        matches = np.flatnonzero(second_impacts)
        first_impacts, second_impacts = first.impacts[matches], second_impacts[matches]
        peaks = tuple(
            int(impacts.max(initial=0))
            for impacts in (
                first_impacts,
                second_impacts,
                first_impacts + second_impacts,
            )
        )
        return cls(
            (
                first.docs[matches]
                if len(matches) <= _MAX_INTERSECTION_RATIO * segment_size
                else None
            ),
            peaks,
        )

    def bound(self, first_weight: int, second_weight: int) -> int:
        """Return an upper bound on the pair's weighted score in a document with both terms."""
        min_weight = min(first_weight, second_weight)
        first_max, second_max, joint_max = self.peaks
        return (
            min_weight * joint_max
            + (first_weight - min_weight) * first_max
            + (second_weight - min_weight) * second_max
        )


class Segment(NamedTuple):
    """The data needed to search a segment: document ids, posting lists and pair intersections."""

    doc_ids: np.ndarray
    postings: dict[str, Postings]
    pairs: dict[tuple[str, str], Intersection]

    def pair(self, first: str, second: str) -> Intersection | None:
        """Return the intersection of two terms, or None if it isn't stored in either order."""
        if (reversed_pair := self.pairs.get((second, first))) is None:
            return self.pairs.get((first, second))
        return Intersection(
            reversed_pair.docs,
            (reversed_pair.peaks[1], reversed_pair.peaks[0], reversed_pair.peaks[2]),
        )


class Hits(NamedTuple):
    """Document numbers with their full scores, and how many postings were read to find them."""

    docs: np.ndarray
    scores: np.ndarray
    postings_read: int


class _ScoringStep(NamedTuple):
    """A term to score, and how much scoring it lowers the upper bound on the remaining score.

    The bound drops by ``bound`` for every document, and further for those listed in ``extras``.
    """

    term: str
    bound: int
    extras: list[tuple[np.ndarray, int]]


def lookup_impacts(postings: Postings, docs: np.ndarray) -> np.ndarray:
    """Return a term's impact in each of the given documents, or 0 where it is absent."""
    indices = np.minimum(postings.docs.searchsorted(docs), len(postings.docs) - 1)
    return (postings.docs[indices] == docs) * postings.impacts[indices].astype(np.int64)


def find_top_k_documents(
    segment: Segment, weights: Mapping[str, int], k: int, threshold: int = 1
) -> Hits:
    """Return the top ``k`` documents scoring at least ``threshold``, plus ties with the k-th."""
    steps = _plan_scoring_steps(segment, weights)
    scores, extra_bounds = np.zeros((2, len(segment.doc_ids)), np.int64)
    for pair_docs, extra_bound in chain.from_iterable(step.extras for step in steps):
        extra_bounds[pair_docs] += extra_bound
    remaining_bound = sum(step.bound for step in steps)
    postings_read = 0
    candidates = None

    for step in steps:
        postings = segment.postings[step.term]
        if candidates is not None:
            candidates = candidates[
                scores[candidates] + extra_bounds[candidates]
                >= threshold - remaining_bound
            ]
        elif remaining_bound < threshold:
            candidates = np.flatnonzero(
                scores + extra_bounds >= threshold - remaining_bound
            ).astype(np.uint16)
        if candidates is None or len(candidates) > len(postings.docs):
            docs, impacts = postings.docs, postings.impacts
        elif len(candidates):
            docs = candidates
            impacts = lookup_impacts(postings, candidates)
        else:
            break
        scores[docs] += impacts * np.int64(weights[step.term])
        for pair_docs, extra_bound in step.extras:
            extra_bounds[pair_docs] -= extra_bound
        remaining_bound = remaining_bound - step.bound
        postings_read = postings_read + len(docs)
        threshold = max(
            threshold,
            _kth_largest(scores if candidates is None else scores[candidates], k),
        )

    scored_docs = np.arange(len(scores)) if candidates is None else candidates
    top_docs = scored_docs[scores[scored_docs] >= threshold]
    return Hits(top_docs, scores[top_docs], postings_read)


def _plan_scoring_steps(
    segment: Segment, weights: Mapping[str, int]
) -> list[_ScoringStep]:
    """Order the query terms by descending weight, tightening their bounds with stored pairs.

    Adjacent terms form a group if every pair of them has a materialized intersection. A document
    outside those intersections contains at most one term of the group, so the group contributes no
    more than its largest term bound. Two adjacent terms whose intersection isn't materialized are
    bounded using its joint maximum for all documents.
    """
    term_bounds = {
        term: weight * segment.postings[term].peak
        for term, weight in weights.items()
        if term in segment.postings
    }
    steps, group_start = [], 0
    for term in sorted(term_bounds, key=lambda term: (-weights[term], term)):
        group_steps = steps[group_start:]
        pairs = [segment.pair(step.term, term) for step in group_steps]
        all_materialized = all(
            pair is not None and pair.docs is not None for pair in pairs
        )
        if group_steps and (
            all_materialized or len(group_steps) == 1 and pairs[0] is not None
        ):
            prev_step = group_steps[-1]
            reduction = min(group_steps[-1].bound, term_bounds[term])
            pair_bound = pairs[-1].bound(weights[prev_step.term], weights[term])
            extra_bound = max(
                pair_bound - (prev_step.bound + term_bounds[term] - reduction), 0
            )
            if all_materialized:
                prev_step.extras.append((pairs[-1].docs, extra_bound))
                for step, pair in zip(group_steps, pairs[:-1]):
                    step.extras.append((pair.docs, pair.bound(0, weights[term])))
            else:
                reduction = reduction - extra_bound
                group_start = len(steps) + 1
            steps[-1] = prev_step._replace(bound=prev_step.bound - reduction)
        else:
            group_start = len(steps)
        steps.append(_ScoringStep(term, term_bounds[term], []))
    return steps


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
