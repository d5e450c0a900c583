"""Reference implementation of source mixing: exact targets and sequential pivotal sampling with the library's random draws."""

import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import ceil, floor
from typing import NamedTuple

import xxhash

from tests.llm.corpus import WORD_PATTERN

SEED = struct.pack("<i", 42)


class SamplingCandidate(NamedTuple):
    size: int
    lot: int
    key: tuple[int, int]
    mass: float


def compute_mixture(rows, fan_in=128):
    """Yield (ID, word count, source size, source target, sampled words) for each (ID, text, source) row."""
    docs_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        key = (2**63 - 1 if doc_id is None else doc_id, spark_xxhash64(source, text))
        docs_by_source[source].append(
            (doc_id, key, len(WORD_PATTERN.findall(text or "")))
        )
    sizes = {
        source: sum(size for *_, size in docs)
        for source, docs in docs_by_source.items()
    }
    for source, target in compute_source_targets(sizes).items():
        rate = target / max(1, sizes[source])
        size_by_key = Counter()
        for _, key, size in docs_by_source[source]:
            size_by_key[key] += size
        extra_keys = (
            select_extra_copies(
                +size_by_key,
                float(rate % 1),
                ceil(len(docs_by_source[source]) / fan_in),
                fan_in,
            )
            if rate % 1
            else ()
        )
        for doc_id, key, size in docs_by_source[source]:
            yield doc_id, size, sizes[source], float(target), size * (
                floor(rate) + (key in extra_keys)
            )


def compute_source_targets(sizes):
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(uncapped_weights.values()),
        )
        targets = {
            source: weight * words_per_weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: Fraction(3 * sizes[source])
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def select_extra_copies(sizes, probability, leaves, fan_in):
    """Return the keys in one source that are sampled for an extra copy."""
    selected_keys, nodes = set(), defaultdict(list)
    for key, mass in compute_pooled_masses(sizes, probability).items():
        nodes[spark_xxhash64(SEED, *key) % leaves].append(
            SamplingCandidate(sizes[key], spark_xxhash64(*key, SEED), key, mass)
        )
    while sum(map(len, nodes.values())) > 1:
        parents = defaultdict(list)
        for node, candidates in nodes.items():
            pivot, *remaining = sorted(candidates, reverse=True)
            for candidate in remaining:
                pivot = run_pivotal_step(pivot, candidate, selected_keys)
            parents[node // fan_in].append(pivot)
        nodes = parents
    ((last,),) = nodes.values()
    return selected_keys | (
        {last.key}
        if hash_to_uniform("last", *last.key) < last.mass / last.size
        else set()
    )


def compute_pooled_masses(sizes, probability):
    """Return each key's expected extra words after pivoting keys with over 1% of all words against the shorter ones."""
    total_words = pool_size = sum(sizes.values())
    mass, masses = pool_size * probability, {}
    for size, key in sorted(
        ((size, key) for key, size in sizes.items() if 100 * size > total_words),
        reverse=True,
    ):
        lower = max(0, mass - (pool_size - size))
        upper = min(mass, size)
        masses[key] = (
            upper
            if hash_to_uniform(*key, bytes(4)) * (upper - lower)
            < mass * size / pool_size - lower
            else lower
        )
        pool_size, mass = pool_size - size, mass - masses[key]
    return masses | {
        key: size * (mass / pool_size)
        for key, size in sizes.items()
        if key not in masses
    }


def run_pivotal_step(pivot, candidate, selected_keys):
    """Transfer mass until one candidate is rejected or added to ``selected_keys``, and return the undecided one."""
    to_pivot = min(pivot.size - pivot.mass, candidate.mass)
    to_candidate = min(candidate.size - candidate.mass, pivot.mass)
    pivot_receives = (
        hash_to_uniform(*pivot.key, *candidate.key) * (to_pivot + to_candidate)
        < to_candidate
    )
    (receiver, donor), mass = (
        (pivot, candidate) if pivot_receives else (candidate, pivot)
    ), pivot.mass + candidate.mass
    if mass < receiver.size:
        return receiver._replace(mass=mass)
    selected_keys.add(receiver.key)
    return donor._replace(mass=mass - receiver.size)


def hash_to_uniform(*values):
    return ((spark_xxhash64(SEED, *values) % 2**64 >> 12) + 0.5) / 2**52


def spark_xxhash64(*values):
    """Replicate Spark's ``xxhash64``: hash each non-null value using the previous hash as the seed."""
    state = 42
    for value in values:
        if value is not None:
            state = xxhash.xxh64_intdigest(as_bytes(value), state)
    return state - 2**64 * (state >= 2**63)


def as_bytes(value):
    if isinstance(value, int):
        return struct.pack("<q", value)
    return value.encode() if isinstance(value, str) else value
