"""Weighted MinHash signatures of multisets (BagMinHash)."""

from __future__ import annotations

import numpy as np

from tripstar.llm.common import mix, windows

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_bag(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles and how often each occurs.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    found = windows(words, min(size, len(words))) if len(words) else words
    return np.unique(found, return_counts=True)


def signature(values: np.ndarray, counts: np.ndarray, slots: int) -> np.ndarray:
    """``slots`` numbers; two bags agree in a slot with probability equal to their weighted Jaccard similarity.

    Every element owns Poisson processes over time, one for each weight strip
    (0,1], (1,2], (2,4], (4,8]..., whose rate is the strip's width. A point falls
    into a random slot and carries a random weight inside the strip; it counts
    only if the element's count reaches that weight. The earliest point of each
    slot names it. Strips double in width, so an element that occurs c times
    needs log2(c) processes, not c. Points are drawn in the order of time and a
    process ends once it is later than the latest slot.
    """
    names = np.zeros(slots, np.uint32)
    if not len(values):
        return names
    first = np.full(slots, np.inf)
    keys, low, width, reach = [values], [np.zeros(len(values))], [np.ones(len(values))], [counts]
    strip = 1
    while (more := counts > (edge := 2 ** (strip - 1))).any():
        n = int(more.sum())
        keys.append(mix(values[more] + np.uint64(strip)))
        low.append(np.full(n, float(edge)))
        width.append(np.full(n, float(edge)))
        reach.append(counts[more])
        strip += 1
    keys, low, width, reach = map(np.concatenate, (keys, low, width, reach))
    now, drawn = np.zeros(len(keys)), 0
    while len(keys):
        block = 1 + 6 * slots // len(keys)
        steps = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _GOLDEN
        point = mix(keys[:, None] + steps)
        wait = -np.log(((point >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52)
        at = now[:, None] + np.cumsum(wait / (slots * width[:, None]), axis=1)
        other = mix(point + np.uint64(1))
        slot = (other % np.uint64(slots)).astype(np.int64)
        weight = low[:, None] + width[:, None] * ((other >> np.uint64(32)).astype(np.float64) * 2.0**-32)
        counted = weight < reach[:, None]
        slot, time, name = slot[counted], at[counted], point[counted]
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        names[slot[won]] = (name[won] >> np.uint64(32)).astype(np.uint32)
        now, drawn = at[:, -1], drawn + block
        going = now <= first.max()
        keys, low, width, reach, now = keys[going], low[going], width[going], reach[going], now[going]
    return names
