"""Bin packing by bin completion (Korf, AAAI 2002), intended for the few thousand lengths in a single task.

The branch-and-bound search fills one bin at a time, starting from the largest remaining item. It tries only
undominated completions, fullest first, and prunes branches that waste too much space to improve on the incumbent.
Best-fit decreasing provides the initial incumbent and is rerun whenever the search backtracks from a new maximum depth.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    free_spaces: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(free_spaces, (size, 0))
        free_space, bin_idx = (
            free_spaces.pop(best_fit)
            if best_fit < len(free_spaces)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        insort(free_spaces, (free_space - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste next to large items."""
    sorted_sizes = sorted(sizes)
    waste = carry = small_idx = 0
    for size in reversed(sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]):
        free_space = capacity - size
        while sorted_sizes[small_idx] <= free_space:
            carry = carry + sorted_sizes[small_idx]
            small_idx = small_idx + 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def _is_dominated(completion: Bin, waste: int, remaining: list[int]) -> bool:
    """Return whether the completion is dominated.

    It is dominated if an excluded item can be added, replace a smaller item, or replace several whose sum is no larger.
    """
    single_sums, multi_sums = set(), set()
    for size in completion:
        multi_sums |= {total + size for total in single_sums | multi_sums}
        single_sums.add(size)
    swaps = [(size + 1, size + waste) for size in (0, *single_sums)] + [
        (total, total + waste) for total in multi_sums
    ]
    return any(
        bisect_right(remaining, high) - bisect_left(remaining, low)
        > sum(low <= size <= high for size in completion)
        for low, high in swaps
    )


def _iter_subsets_with_sum(
    target: int, remaining: list[int], subset_sum_masks: list[int]
) -> Iterator[Bin]:
    """Yield each subset of the remaining sizes that sums to `target`, largest items first."""
    selected: list[int] = []
    limit = len(subset_sum_masks) - 1
    while True:
        if target == 0:
            yield [remaining[idx] for idx in selected]
        idx = min(limit, bisect_right(remaining, target)) - 1
        while idx >= 0 and not subset_sum_masks[idx] >> (target - remaining[idx]) & 1:
            idx -= 1
        if idx >= 0:
            selected.append(idx)
            target, limit = target - remaining[idx], idx
        elif selected:
            size = remaining[selected.pop()]
            target = target + size
            limit = bisect_left(remaining, size)
        else:
            return


def _iter_completions(
    free_space: int, remaining: list[int]
) -> Iterator[tuple[Bin, int]]:
    """Yield each completion that fits in `free_space` with its waste, fullest first.

    `remaining` must be sorted ascending. It may be mutated between yields if it is restored before iteration resumes.
    """
    n_fitting = bisect_right(remaining, free_space)
    if n_fitting and remaining[n_fitting - 1] == free_space:
        # An exact fit dominates all other completions.
        yield [free_space], 0
        return
    # Bit s of mask i is set if a subset of the i smallest items sums to s.
    mask, capacity_mask = 1, (2 << free_space) - 1
    subset_sum_masks = [mask]
    for size in remaining[:n_fitting]:
        if (new_mask := (mask | mask << size) & capacity_mask) != mask:
            mask = new_mask
        subset_sum_masks.append(mask)
    while mask:
        total = mask.bit_length() - 1
        mask ^= 1 << total
        for completion in _iter_subsets_with_sum(total, remaining, subset_sum_masks):
            yield completion, free_space - total


def pack_bins(sizes: Sequence[int], capacity: int, max_fillings: int) -> list[Bin]:
    """Pack sizes between 1 and `capacity` into as few bins as possible.

    The result is optimal unless the search reaches `max_fillings` attempts, in which case it is the best found so far.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    remaining, total_size = sorted(sizes), sum(sizes)
    closed_bins: list[Bin] = []
    # One entry per closed bin plus the open bin: (largest item, untried completions, waste of the preceding bins).
    stack: list[tuple[int, Iterator[tuple[Bin, int]], int]] = []
    total_waste = max_depth = 0

    for _ in range(max_fillings):
        if len(best) == lower_bound:
            break
        if len(stack) == len(closed_bins):
            largest = remaining.pop()
            stack.append(
                (largest, _iter_completions(capacity - largest, remaining), total_waste)
            )
        largest, completions, total_waste = stack[-1]
        completion, waste = next(completions, (None, 0))

        if (
            completion is None
            or total_size + total_waste + waste > (len(best) - 1) * capacity
        ):
            stack.pop()
            remaining.append(largest)
            if len(closed_bins) > max_depth:
                max_depth = len(closed_bins)
                best = min(
                    best,
                    closed_bins + best_fit_decreasing(remaining, capacity),
                    key=len,
                )
            if not closed_bins:
                break
            for size in closed_bins.pop()[1:]:
                insort(remaining, size)
        elif len(completion) == len(remaining):
            best = [*closed_bins, [largest, *completion]]
        elif not _is_dominated(completion, waste, remaining):
            closed_bins.append([largest, *completion])
            total_waste += waste
            for size in completion:
                del remaining[bisect_left(remaining, size)]
    return best
