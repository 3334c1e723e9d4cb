"""Sorted runs of byte strings: front coding for the shuffle, and a longest common prefix (LCP) aware k-way merge.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (string, length of its LCP with the previous string, payload)
Entry = tuple[bytes, int, bytes]

_EXHAUSTED = (b"", -1, b"")
_COMPARE_CHUNK_SIZE = 32


def common_prefix(first: bytes, second: bytes, offset: int = 0) -> int:
    """Return the LCP length of two strings. The first ``offset`` bytes are assumed equal and skipped."""
    limit = min(len(first), len(second))
    while offset < limit and first[offset] == second[offset]:
        end = min(offset + _COMPARE_CHUNK_SIZE, limit)
        difference = int.from_bytes(first[offset:end]) ^ int.from_bytes(
            second[offset:end]
        )
        offset = end - (difference.bit_length() + 7) // 8
    return offset


def encode_run(items: Sequence[tuple[bytes, bytes]]) -> bytes:
    """Front-code and compress sorted ``(string, payload)`` pairs, omitting each string's LCP with the previous one."""
    sizes, chunks, previous = [len(items)], [], b""
    for string, payload in items:
        lcp = common_prefix(previous, string)
        sizes += lcp, len(string) - lcp, len(payload)
        chunks += string[lcp:], payload
        previous = string
    return zstandard.compress(np.array(sizes, "<u4").tobytes() + b"".join(chunks))


def decode_run(run: bytes) -> Iterator[Entry]:
    """Yield the entries of an encoded run in order."""
    data = zstandard.decompress(run)
    count = int.from_bytes(data[:4], "little")
    sizes = iter(np.frombuffer(data, "<u4", 3 * count, offset=4).tolist())
    string, end = b"", 4 + 12 * count
    for lcp, suffix_size, payload_size in zip(sizes, sizes, sizes):
        payload_start = end + suffix_size
        string = string[:lcp] + data[end:payload_start]
        end = payload_start + payload_size
        yield string, lcp, data[payload_start:end]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge one or more runs with an LCP-aware loser tree, skipping known common prefixes in comparisons.

    Each node stores the loser of its last comparison and its LCP with the winner. Along the path of the last output,
    these LCPs are all relative to that output, as is the LCP of the next string in its run. The longer LCP therefore
    wins without a string comparison. Strings are only compared on a tie, starting from the end of the common prefix.
    """
    num_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers: list[int | None] = [None] * num_runs
    lcps = [0] * num_runs

    def sift_up(winner: int) -> tuple[int, int]:
        lcp = heads[winner][1]
        node = (winner + num_runs) >> 1
        while node:
            opponent, opponent_lcp = losers[node], lcps[node]
            if opponent is None:
                losers[node], lcps[node] = winner, lcp
                break
            if opponent_lcp > lcp:
                losers[node], lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == lcp >= 0:
                winner_key = heads[winner][0]
                opponent_key = heads[opponent][0]
                lcps[node] = end = common_prefix(winner_key, opponent_key, lcp)
                if opponent_key[end : end + 1] < winner_key[end : end + 1]:
                    losers[node], winner = winner, opponent
            node >>= 1
        return winner, lcp

    for leaf in range(num_runs):
        winner, lcp = sift_up(leaf)
    while lcp >= 0:
        string, _, payload = heads[winner]
        yield string, lcp, payload
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
