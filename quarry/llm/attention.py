"""A small causal self-attention model of subword ids, in NumPy.

Ids that are frequent in training have symbols of their own; all others share one, and
corpus counts tell them apart. Symbols are predicted in two steps, first their group and
then their place in it, which takes 64 exponentials and not 1,024. A sequence is cut into blocks. Each block sees itself up
to the current id and the whole block before it, so the context windows overlap by half
and every id is predicted exactly once. All blocks of a batch are computed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BLOCK = 16
WIDTH = 16
GROUP = 32
SYMBOLS = GROUP**2
# Columns of a symbol's sides.
EMBEDDING, QUERY, KEY, VALUE = slice(0, WIDTH + 1), slice(WIDTH + 1, 2 * WIDTH + 1), slice(2 * WIDTH + 1, 3 * WIDTH + 1), slice(3 * WIDTH + 1, 4 * WIDTH + 2)
# Scores are held below this, so that exponentials stay finite without a search for the largest of each row.
HIGHEST = np.float32(40)
# Low enough that the exponential is exactly zero: numbers just above zero are very slow to compute with.
HIDE = np.float32(-1000)
# Blocks that are scored at once, small enough for the processor cache.
SCORED_BLOCKS = 256

Parameters = dict[str, np.ndarray]


@dataclass
class Symbols:
    """Symbol of each id, and the share in log10 that the id has in its symbol."""

    of: np.ndarray
    share: np.ndarray


def choose_symbols(counts: np.ndarray) -> Symbols:
    """The most frequent ids get symbols of their own, the last symbol stands for all others."""
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    shared = rank >= SYMBOLS - 1
    smoothed = np.where(shared, counts + 0.5, 1.0)
    share = np.where(shared, np.log10(smoothed / max(smoothed[shared].sum(), 0.5)), 0.0)
    return Symbols(np.minimum(rank, SYMBOLS - 1).astype(np.int32), share)


def first_parameters(symbols: Symbols, counts: np.ndarray) -> Parameters:
    """Small random weights; outputs begin at their frequency."""
    rng = np.random.default_rng(11)
    frequency = np.maximum(np.bincount(symbols.of, counts + 0.5, SYMBOLS), 0.5)
    sizes = {
        "embed": (SYMBOLS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
        "out": (GROUP, WIDTH, GROUP), "group": (WIDTH, GROUP),
    }
    made = {name: rng.normal(scale=0.5 / np.sqrt(size[1] if name == "embed" else size[-2]), size=size) for name, size in sizes.items()}
    made |= {
        "place": np.zeros((BLOCK, 2 * BLOCK)), "level": np.log(frequency).reshape(GROUP, GROUP), "group_level": np.log(frequency.reshape(GROUP, GROUP).sum(1)),
    }
    return {name: values.astype(np.float32) for name, values in made.items()}


def blocks(inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequences cut into rows of ``BLOCK``: inputs, targets, whether a row begins a sequence, and where each element went."""
    size = np.diff(bounds)
    rows = -(-size // BLOCK)
    first = np.cumsum(rows) - rows
    at = np.arange(bounds[-1]) + np.repeat(first * BLOCK - bounds[:-1], size)
    shape = (int(rows.sum()), BLOCK)
    x, y, begins = np.zeros(shape, np.int32), np.full(shape, -1, np.int32), np.zeros(shape[0], dtype=bool)
    x.ravel()[at], y.ravel()[at] = inputs, targets
    begins[first[size > 0]] = True
    return x, y, begins, at


def _to_powers(scores: np.ndarray) -> None:
    """Turn scores into their exponentials, in place."""
    if scores.size and scores.max() > HIGHEST:
        np.minimum(scores, HIGHEST, out=scores)
    np.exp(scores, out=scores)


def _sums(powers: np.ndarray) -> np.ndarray:
    return powers @ np.ones(powers.shape[-1], powers.dtype)


def _sides(w: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """Embedding, query, key and value of every symbol side by side, and the matrix that makes them from the embedding.

    They are computed once and not at every place where a symbol stands. The embedding is followed by
    a zero and the value by a one, so outputs end in a one, which their levels are multiplied by.
    """
    none = np.zeros((WIDTH, 1), w["query"].dtype)
    mixing = np.concatenate([np.eye(WIDTH, dtype=none.dtype), none, w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"], none], axis=1)
    sides = w["embed"] @ mixing
    sides[:, -1] = 1
    return sides, mixing


def _forward(w: Parameters, sides: np.ndarray, x: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """What attention adds to the embeddings, its weights and their sums, and the sides of each block and of it with the block before (turned)."""
    found = np.empty((len(x) + 1, BLOCK, sides.shape[1]), sides.dtype)
    found[0] = 0
    np.take(sides, x, axis=0, out=found[1:], mode="clip")
    own, both = found[1:], sliding_window_view(found.reshape(-1, sides.shape[1]), 2 * BLOCK, axis=0)[::BLOCK]
    weights = own[..., QUERY] @ both[:, KEY]
    weights += np.where(np.arange(2 * BLOCK) <= np.arange(BLOCK)[:, None] + BLOCK, w["place"], HIDE)
    weights[begins, :, :BLOCK] = HIDE
    _to_powers(weights)
    context = weights @ both[:, VALUE].transpose(0, 2, 1)
    total = context[..., -1:].copy()
    context /= total
    return context, weights, total, own, both


def _with_levels(w: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the places in each group and of the groups, with their levels as the last row."""
    return np.concatenate([w["out"], w["level"][:, None]], axis=1), np.concatenate([w["group"], w["group_level"][None]])


def _by_group(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the targets by group, and each group's part of it."""
    group = (target // GROUP).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    edges = [0, *np.cumsum(np.bincount(group, minlength=GROUP)).tolist()]
    return order, [(g, slice(edges[g], edges[g + 1])) for g in range(GROUP) if edges[g] < edges[g + 1]]


def _place_scores(out: np.ndarray, last: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """Scores of all places in each target's group; rows are ordered by group."""
    scores = np.empty((len(last), GROUP), last.dtype)
    for g, part in parts:
        np.dot(last[part], out[g], out=scores[part])
    return scores


def log_chances(w: Parameters, x: np.ndarray, y: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target's probability; ``x`` starts with the first row of a sequence."""
    found, sides, (out, group) = np.empty(x.size, dtype=np.float64), _sides(w)[0], _with_levels(w)
    for start in range(0, len(x), SCORED_BLOCKS):
        stop = start + SCORED_BLOCKS
        lead = int(start > 0)  # the row before is needed as context only
        begin = begins[start - lead:stop].copy()
        begin[0] = True if not lead else begin[0]
        context, _, _, own, _ = _forward(w, sides, x[start - lead:stop], begin)
        last = (context[lead:] + own[lead:, :, EMBEDDING]).reshape(-1, WIDTH + 1)
        target = np.maximum(y[start:stop].ravel(), 0)
        order, parts = _by_group(target)
        last, target = last.take(order, axis=0), target[order]
        groups, places = last @ group, _place_scores(out, last, parts)
        _to_powers(groups)
        _to_powers(places)
        first, total = np.arange(0, groups.size, GROUP), _sums(groups).astype(np.float64) * _sums(places)
        chance = groups.take(first + target // GROUP).astype(np.float64) * places.take(first + target % GROUP) / total
        found[start * BLOCK + order] = np.log(np.maximum(chance, 1e-300))
    return found


def gradients(w: Parameters, x: np.ndarray, y: np.ndarray, begins: np.ndarray) -> Parameters:
    """Slopes of the mean loss over the targets that are not -1."""
    (sides, mixing), (out, group) = _sides(w), _with_levels(w)
    context, weights, total, own, both = _forward(w, sides, x, begins)
    weights /= total
    target = y.ravel()
    rows = np.flatnonzero(target >= 0)
    order, parts = _by_group(target[rows])
    rows = rows[order]
    target, seen = target[rows], (context + own[..., EMBEDDING]).reshape(-1, WIDTH + 1).take(rows, axis=0)
    groups, places = _excess(seen @ group, target // GROUP), _excess(_place_scores(out, seen, parts), target % GROUP)
    d_out, d_seen = np.zeros_like(out), np.empty_like(seen)
    for g, part in parts:
        np.dot(seen[part].T, places[part], out=d_out[g])
        np.dot(places[part], out[g].T, out=d_seen[part])
    d_seen += groups @ group.T
    d_group = seen.T @ groups
    slope = {"out": d_out[:, :-1], "level": d_out[:, -1], "group": d_group[:-1], "group_level": d_group[-1]}
    d_seen[:, -1] = 0
    d_context = np.zeros_like(context)
    d_context.reshape(-1, WIDTH + 1)[rows] = d_seen
    d_weights = d_context @ both[:, VALUE]
    d_weights -= np.einsum("bij,bij->bi", d_context, context)[..., None]
    d_weights *= weights
    slope["place"] = d_weights.sum(0)
    d_sides = np.empty_like(own)
    d_sides[..., EMBEDDING] = d_context
    d_sides[..., QUERY] = d_weights @ both[:, KEY].transpose(0, 2, 1)
    d_sides[..., KEY] = _own_part(d_weights.transpose(0, 2, 1) @ own[..., QUERY])
    d_sides[..., VALUE] = _own_part(weights.transpose(0, 2, 1) @ d_context)
    d_sides = d_sides.reshape(-1, sides.shape[1])
    d_mixing = own[..., :WIDTH].reshape(-1, WIDTH).T @ d_sides
    slope |= {"query": d_mixing[:, QUERY] * np.float32(WIDTH**-0.5), "key": d_mixing[:, KEY], "value": d_mixing[:, VALUE][:, :-1]}
    symbols = x.ravel().astype(np.uint16)
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    slope["embed"] = np.zeros_like(w["embed"])
    slope["embed"][symbols[starts]] = np.add.reduceat((d_sides @ mixing.T)[order], starts)
    return slope


def _excess(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Slope of the mean loss by the scores, in place."""
    _to_powers(scores)
    share = scores.dtype.type(1 / max(len(scores), 1))
    scores *= (share / _sums(scores))[:, None]
    scores.reshape(-1)[np.arange(0, scores.size, GROUP) + chosen] -= share
    return scores


def _own_part(slope: np.ndarray) -> np.ndarray:
    """What blocks get as themselves and as the block before the next one; a block that begins a sequence gives none back."""
    own = slope[:, BLOCK:]
    own[:-1] += slope[1:, :BLOCK]
    return own


def train(w: Parameters, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float) -> Parameters:
    """Parameters after one Adam step per batch of ``(inputs, targets, begins)``."""
    values = np.concatenate([part.ravel() for part in w.values()])
    edges = np.cumsum([part.size for part in w.values()])[:-1]
    w = {name: part.reshape(w[name].shape) for name, part in zip(w, np.split(values, edges), strict=True)}  # views, which follow the steps
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step, batch in enumerate(batches, 1):
        slopes = gradients(w, *batch)
        slope = np.concatenate([slopes[name].ravel() for name in w])
        mean += 0.1 * (slope - mean)
        slope *= slope
        square += 0.01 * (slope - square)
        size = np.sqrt(square / (1 - 0.99**step))
        size += 1e-8
        values -= rate / (1 - 0.9**step) * mean / size
    return w
