"""Work on single images as arrays of height, width and channels."""

from __future__ import annotations

import numpy as np

SMOOTH = np.array([1, 4, 6, 4, 1], np.float32) / 16


def _resize_axis(image: np.ndarray, size: int) -> np.ndarray:
    """Bilinear values along the first axis at ``size`` evenly spaced pixel centres."""
    old = len(image)
    at = np.clip((np.arange(size) + 0.5) * old / size - 0.5, 0, old - 1)
    low = at.astype(np.int64)
    part = (at - low).astype(np.float32).reshape(-1, *[1] * (image.ndim - 1))
    return image[low] * (1 - part) + image[np.minimum(low + 1, old - 1)] * part


def _smooth_axis(image: np.ndarray) -> np.ndarray:
    """Binomial smoothing along the first axis, mirrored at the borders without the edge pixel."""
    # an axis shorter than the mirrored border is mirrored again and again
    held = np.pad(image, [(2, 2), *[(0, 0)] * (image.ndim - 1)], mode="reflect" if len(image) > 1 else "edge")
    return sum(w * held[i:i + len(image)] for i, w in enumerate(SMOOTH))


def on_both_axes(image: np.ndarray, step, *args) -> np.ndarray:
    """Apply a step for the first axis to rows, then to columns."""
    return step(step(image, *args).swapaxes(0, 1), *args).swapaxes(0, 1)


def resized(image: np.ndarray, size: int) -> np.ndarray:
    return on_both_axes(image.astype(np.float32), _resize_axis, size)


def smoothed(image: np.ndarray) -> np.ndarray:
    return on_both_axes(image.astype(np.float32), _smooth_axis)


def keypoints(grey: np.ndarray, most: int = 200, patch: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Corners of a grey image, strongest first, and a descriptor of what surrounds each.

    A corner is where brightness changes in two directions (Harris response) more
    than at any pixel within two.  Its descriptor is the smoothed square of
    ``2 * patch + 1`` pixels a side around it, less its mean, scaled to length one,
    so brightness and contrast do not matter.  Corners nearer to the border than
    ``patch`` are left out.  Returns places (row, column) and descriptors.
    """
    grey = smoothed(grey)
    side = 2 * patch + 1
    none = np.zeros((0, 2), np.int32), np.zeros((0, side * side), np.float32)
    if min(grey.shape) < side:
        return none
    down, right = np.gradient(grey)
    a, b, c = (smoothed(x) for x in (down * down, right * right, down * right))
    strength = a * b - c * c - 0.05 * (a + b) ** 2
    around = np.lib.stride_tricks.sliding_window_view(np.pad(strength, 2, constant_values=-np.inf), (5, 5))
    peak = (strength >= around.max((2, 3))) & (strength > 0.01 * max(strength.max(), 0)) & (strength > 0)
    peak[:patch] = peak[-patch:] = False
    peak[:, :patch] = peak[:, -patch:] = False
    at = np.argwhere(peak)
    at = at[np.argsort(-strength[peak], kind="stable")[:most]].astype(np.int32)
    if not len(at):
        return none
    squares = np.lib.stride_tricks.sliding_window_view(grey, (side, side))
    found = squares[at[:, 0] - patch, at[:, 1] - patch].reshape(len(at), -1)
    found = found - found.mean(1, keepdims=True)
    return at, found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def mutual_matches(one: np.ndarray, other: np.ndarray, least: float = 0.9, clear: float = 0.8
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Descriptors (i, j) that are each other's nearest, with their likeness of ``least`` or more.

    The nearest must also lie within ``clear`` times the distance of the second
    nearest, or a pattern that an image repeats would match at the wrong place.
    """
    if not len(one) or not len(other):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    like = one @ other.T
    i = np.arange(len(one))
    j = like.argmax(1)
    best = like[i, j]
    keep = (like.argmax(0)[j] == i) & (best >= least)
    if len(other) > 1:
        second = np.partition(like, -2, axis=1)[:, -2]
        # squared distances of unit vectors
        keep &= np.maximum(1 - best, 0) <= clear ** 2 * np.maximum(1 - second, 0)
    return i[keep], j[keep], best[keep].astype(float)
