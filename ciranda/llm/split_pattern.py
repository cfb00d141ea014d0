"""Make a split pattern match in the ``regex`` package exactly as in tiktoken, which rank files are built for.

The two libraries use different Unicode versions, so a recently added character can be a letter in one and a symbol
in the other. Token ids would then depend on the installed versions and differ from those used at serving time.
"""

import sys
from functools import cache
from itertools import chain, groupby

import regex
import tiktoken


@cache
def as_tiktoken_reads(pattern: str) -> str:
    """Rewrite ``pattern`` for the ``regex`` package so that each Unicode property matches tiktoken's definition."""
    return "(?V1)" + regex.sub(
        r"\\p\{\w+\}", lambda match: _corrected_char_class(match[0]), pattern
    )


@cache
def _corrected_char_class(unicode_property: str) -> str:
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    # An encoding drops text its pattern does not match, so a round trip keeps only characters with the property.
    probe = tiktoken.Encoding(
        "probe", pat_str=unicode_property, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
    mismatches = sorted(
        map(
            ord,
            tiktoken_chars.symmetric_difference(
                regex.findall(unicode_property, all_chars)
            ),
        )
    )
    if not mismatches:
        return unicode_property
    runs = (
        [point for _, point in run]
        for _, run in groupby(enumerate(mismatches), lambda pair: pair[1] - pair[0])
    )
    # Check the enclosing range first so that common characters skip the full list of ranges.
    return f"[{unicode_property}~~[[{_format_code_point_range(mismatches)}]&&[{''.join(map(_format_code_point_range, runs))}]]]"


def _format_code_point_range(points: list[int]) -> str:
    return rf"\U{points[0]:08X}-\U{points[-1]:08X}"
