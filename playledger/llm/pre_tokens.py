"""Pre-tokenization that matches tiktoken regardless of the Unicode version."""

from __future__ import annotations

from functools import cache

import numpy as np
import regex
import tiktoken

# Not a letter, digit or whitespace in any Unicode version.
_REPLACEMENT_CODE_POINT = 0xFFFD
_NUM_CODE_POINTS = 0x110000


class PreTokenizer:
    """Splits text into the matches of a regex pattern.

    The `regex` package may have newer Unicode tables than tiktoken. Letters and digits unknown to
    tiktoken are matched as symbols, so upgrading `regex` does not change token ids.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._too_new = _unsupported_code_point_mask()

    def split(self, text: str) -> list[str]:
        """Split `text` into pre-tokens. It must not contain lone surrogates."""
        if not text.isascii():
            code_points = _to_code_points(text)
            is_unsupported = self._too_new.take(code_points, mode="clip")
            if is_unsupported.any():
                masked = _from_code_points(
                    np.where(is_unsupported, _REPLACEMENT_CODE_POINT, code_points)
                )
                return [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
        return self._pattern.findall(text, concurrent=False)


@cache
def _unsupported_code_point_mask() -> np.ndarray:
    """Return a mask of code points only `regex` treats as letters or digits. The last entry is false."""
    pattern = r"[\p{L}\p{N}]"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    all_chars = _from_code_points(np.r_[:0xD800, 0xE000:_NUM_CODE_POINTS])
    regex_chars = "".join(regex.findall(pattern, all_chars))
    # A tiktoken encoding drops any characters that its pattern does not match.
    tiktoken_chars = probe.decode(probe.encode_ordinary(regex_chars))
    unsupported = np.setdiff1d(
        _to_code_points(regex_chars),
        _to_code_points(tiktoken_chars),
        assume_unique=True,
    )
    return np.append(np.bincount(unsupported) > 0, False)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le")
