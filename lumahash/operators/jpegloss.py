"""What saving a picture as JPEG does to its pixels.

Only the lossy steps are done: conversion to luminance and colour differences,
halving of the latter, and rounding of the 8 x 8 DCT coefficients.  The entropy
coding that follows in a file loses nothing, so no encoder is needed.
"""

from __future__ import annotations

import numpy as np

# Quantisation steps of the JPEG standard (ITU-T T.81, Annex K) at quality 50: luminance, then colour differences.
LUMINANCE_STEPS = np.array([
    [16, 11, 10, 16, 24, 40, 51, 61],
    [12, 12, 14, 19, 26, 58, 60, 55],
    [14, 13, 16, 24, 40, 57, 69, 56],
    [14, 17, 22, 29, 51, 87, 80, 62],
    [18, 22, 37, 56, 68, 109, 103, 77],
    [24, 35, 55, 64, 81, 104, 113, 92],
    [49, 64, 78, 87, 103, 121, 120, 101],
    [72, 92, 95, 98, 112, 100, 103, 99]])
COLOUR_STEPS = np.array([
    [17, 18, 24, 47, 99, 99, 99, 99],
    [18, 21, 26, 66, 99, 99, 99, 99],
    [24, 26, 56, 99, 99, 99, 99, 99],
    [47, 66, 99, 99, 99, 99, 99, 99],
    [99, 99, 99, 99, 99, 99, 99, 99],
    [99, 99, 99, 99, 99, 99, 99, 99],
    [99, 99, 99, 99, 99, 99, 99, 99],
    [99, 99, 99, 99, 99, 99, 99, 99]])

# Y, Cb and Cr from R, G and B, as JFIF files have them.
TO_YCC = np.array([[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]])
TO_RGB = np.linalg.inv(TO_YCC)

_n = np.arange(8)
_DCT = np.sqrt(np.where(_n == 0, 1, 2) / 8)[:, None] * np.cos(np.pi * _n[:, None] * (2 * _n + 1) / 16)


def steps_at(quality: int, steps: np.ndarray) -> np.ndarray:
    """The steps of a quality from 1 to 100, by the usual scaling of encoders."""
    scale = 5000 // quality if quality < 50 else 200 - 2 * quality
    return np.clip((steps * scale + 50) // 100, 1, 255)


def _coefficients(plane: np.ndarray) -> np.ndarray:
    """DCT of every 8 x 8 block; the last row and column are repeated up to whole blocks."""
    h, w = plane.shape
    whole = np.pad(plane, ((0, -h % 8), (0, -w % 8)), mode="edge")
    blocks = whole.reshape(whole.shape[0] // 8, 8, -1, 8).swapaxes(1, 2)
    return _DCT @ blocks @ _DCT.T


def _rounded(coefficients: np.ndarray, steps: np.ndarray) -> np.ndarray:
    blocks = _DCT.T @ (np.rint(coefficients / steps) * steps) @ _DCT
    rows, columns = blocks.shape[:2]
    return blocks.swapaxes(1, 2).reshape(rows * 8, columns * 8)


class Blocks:
    """The DCT blocks of an RGB picture, from which each quality's pixels follow."""

    def __init__(self, rgb: np.ndarray):
        self.shape = rgb.shape[:2]
        ycc = rgb.astype(np.float64) @ TO_YCC.T
        self.luminance = _coefficients(ycc[:, :, 0] - 128)
        even = np.pad(ycc[:, :, 1:], ((0, self.shape[0] % 2), (0, self.shape[1] % 2), (0, 0)), mode="edge")
        half = (even[::2, ::2] + even[1::2, ::2] + even[::2, 1::2] + even[1::2, 1::2]) / 4
        self.colours = [_coefficients(half[:, :, i]) for i in range(2)]

    def decoded(self, quality: int) -> np.ndarray:
        """The picture as it is read back from a JPEG file of this quality."""
        h, w = self.shape
        planes = [_rounded(self.luminance, steps_at(quality, LUMINANCE_STEPS))[:h, :w] + 128]
        for colour in self.colours:
            plane = _rounded(colour, steps_at(quality, COLOUR_STEPS))
            planes.append(plane.repeat(2, 0).repeat(2, 1)[:h, :w])
        return np.clip(np.rint(np.stack(planes, axis=2) @ TO_RGB.T), 0, 255).astype(np.uint8)
