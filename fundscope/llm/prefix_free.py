"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A rolling hash selects some fixed-length strings as triggers. A phrase spans from one trigger to
the end of the next. A phrase suffix containing only the closing trigger is never a prefix of
another, so text suffixes can be sorted by their phrase suffixes, with ties broken by the parse
suffixes that follow. Suffixes are only compared up to the target repeat length.

Triggers are closed syncmers (Edgar, 2021): strings whose minimum rolling hash is their first or
last. This depends only on the string itself, as the parsing requires, and bounds the phrase length.

A phrase is identified by `at`, the start offset of its closing trigger. It covers the text suffix
starting at `at - lead` for each `lead` from `shortest` to `longest`, inclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fundscope.llm.batches import GOLDEN_GAMMA, eight_byte_windows, run_starts

PHRASE_DTYPE = np.dtype([("at", "<u4"), ("shortest", "<u2"), ("longest", "<u2")])

_HASHED_BYTES = 8
_STRIDE = 1 << 15


@dataclass(frozen=True)
class ParseConfig:
    """Target repeat length, with derived sizes that ensure every repeat contains a full trigger."""

    length: int

    def __post_init__(self) -> None:
        if not 12 <= self.length <= 10_000:
            raise ValueError("the length of a repeat must be from 12 to 10,000 bytes")

    @property
    def trigger(self) -> int:
        """Trigger length in bytes."""
        return (self.length + _HASHED_BYTES + 1) // 2

    @property
    def max_lead(self) -> int:
        """Maximum distance in bytes from any position to the next trigger."""
        return self.trigger - _HASHED_BYTES - 1


def _find_triggers(data: np.ndarray, config: ParseConfig) -> np.ndarray:
    """Return the start offsets of the triggers fully contained in `data`."""
    windows = eight_byte_windows(data)[: len(data) - _HASHED_BYTES + 1]
    hashes = ((windows * GOLDEN_GAMMA) >> 32).astype(np.uint32)
    minima = hashes
    width = 1
    target_width = config.trigger - _HASHED_BYTES + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return np.flatnonzero(
        (hashes[: len(minima)] == minima) | (hashes[target_width - 1 :] == minima)
    )


def parse_phrases(
    data: np.ndarray, bounds: np.ndarray, config: ParseConfig
) -> Iterator[np.ndarray]:
    """Yield the phrases of the concatenated texts in `data`, in order, a few thousand per batch.

    Each position with at least `config.length` bytes left in its text belongs to exactly one phrase.
    """
    prev_position = -1
    for offset in range(0, len(data) - config.trigger + 1, _STRIDE):
        positions = (
            _find_triggers(data[offset : offset + _STRIDE + config.trigger - 1], config)
            + offset
        )
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        longest = np.minimum(
            np.diff(positions, prepend=prev_position) - 1, positions - bounds[text_idx]
        )
        shortest = np.maximum(positions + config.length - bounds[text_idx + 1], 0)
        valid = shortest <= longest
        prev_position = positions.max(initial=prev_position)
        yield np.asarray(
            np.rec.fromarrays(
                [positions[valid], shortest[valid], longest[valid]], PHRASE_DTYPE
            )
        )


def context_windows(data: np.ndarray, config: ParseConfig) -> np.ndarray:
    """Return a zero-padded sliding window view whose row i spans [i - max_lead, i + length)."""
    padded = np.pad(data, (config.max_lead, config.length))
    return sliding_window_view(padded, config.max_lead + config.length)


def extract_phrase_contexts(
    windows: np.ndarray, phrases: np.ndarray, config: ParseConfig
) -> np.ndarray:
    """Return each phrase's row of `context_windows`, zeroing bytes not covered by its suffixes."""
    offsets = np.arange(-config.max_lead, config.length, dtype=np.int16)
    start = -phrases["longest"].astype(np.int16)
    end = config.length - phrases["shortest"].astype(np.int16)
    return windows[phrases["at"]] * (
        (offsets >= start[:, None]) & (offsets < end[:, None])
    )


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _build_parse_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array and its longest common prefix (LCP) array, in bytes."""
    suffix_array = np.argsort(_to_byte_strings(suffixes), kind="stable")
    mismatches = suffixes[suffix_array[1:]] != suffixes[suffix_array[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1])
    return suffix_array, np.concatenate([[0], lcp])


def _dictionary_suffix_ranks(
    dictionary: np.ndarray, max_leads: np.ndarray, config: ParseConfig
) -> Iterator[np.ndarray]:
    """Yield the dictionary's suffix ranks for each suffix length, starting at the trigger length.

    Ranks are induced from the previous length: a suffix sorts by its first byte, then by the rank
    of its remainder.
    """
    ranks = np.unique(
        _to_byte_strings(dictionary[:, config.max_lead :]), return_inverse=True
    )[1]
    yield ranks
    for lead in range(1, config.max_lead + 1):
        active_idx = np.flatnonzero(max_leads >= lead)
        first_byte = dictionary[active_idx, config.max_lead - lead].astype(np.int64)
        ranks[active_idx] = np.unique(
            first_byte << 32 | ranks[active_idx], return_inverse=True
        )[1]
        yield ranks


def iter_sorted_suffixes(
    phrases: np.ndarray, contexts: np.ndarray, config: ParseConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the sorted text suffixes of `phrases`, grouped by lead; equal suffixes share a lead.

    Each item holds the lead, the phrase indices sorted by their suffix at that lead, and a flag per
    suffix indicating whether its first `config.length` bytes differ from the previous suffix.
    """
    phrase_bytes = contexts[:, : config.max_lead + config.trigger]
    _, unique_idx, entry_ids = np.unique(
        _to_byte_strings(phrase_bytes), return_index=True, return_inverse=True
    )
    entry_max_leads = np.zeros(len(unique_idx), np.uint16)
    np.maximum.at(entry_max_leads, entry_ids, phrases["longest"])
    suffix_array, lcp = _build_parse_suffix_array(contexts[:, config.max_lead :])
    entry_ids = entry_ids[suffix_array]
    shortest = phrases["shortest"][suffix_array]
    longest = phrases["longest"][suffix_array]

    for lead, ranks in enumerate(
        _dictionary_suffix_ranks(phrase_bytes[unique_idx], entry_max_leads, config)
    ):
        active_idx = np.flatnonzero((shortest <= lead) & (lead <= longest))
        sort_keys = np.sort(ranks[entry_ids[active_idx]] << 32 | active_idx)
        parse_rank = sort_keys & 0xFFFFFFFF
        lcp_group_ids = np.cumsum(lcp < config.length - lead)[parse_rank]
        yield lead, suffix_array[parse_rank], run_starts(sort_keys >> 32, lcp_group_ids)
