import random
import re

import pytest
import xxhash

from tallymill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows
from tests.llm.conftest import EDGE_CASE_ROWS, brute_force_components, generate_text


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    majority_bits = ["01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)]
    return int("0" + "".join(majority_bits), 2)


def test_fingerprints_and_groups_match_brute_force(documents):
    original = generate_text(1, 900)
    near_duplicates = [(20, original + "one more"), (21, original.upper())]
    rows = [*EDGE_CASE_ROWS, *near_duplicates, (22, "a b c d e"), (23, "a b " * 9)]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = brute_force_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = []
    for row, fingerprint, group in zip(rows, fingerprints, groups):
        ids = [
            other[0]
            for other, other_group in zip(rows, groups)
            if other_group == group and other[0] is not None
        ]
        expected.append((row[0], signed(fingerprint), min(ids, default=None)))
    assert (21, signed(fingerprints[-3]), 20) in expected
    actual = find_near_duplicate_groups(documents(rows))
    assert_rows(actual.select("doc_id", "fingerprint", "component_id"), expected)


@pytest.mark.parametrize("radius, tile_rows", [(4, 9), (4, 1000), (7, 50)])
def test_tile_pruning_preserves_connected_components(table, radius, tile_rows):
    rng = random.Random(radius)
    fingerprints = [0, 15, 31, 2**64 - 1, 2**60 - 1]
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(64), 32)) for _ in range(600)
    ]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, radius, radius, radius + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints), key=signed)
    groups = brute_force_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    df = table(
        "fingerprint bigint",
        [(signed(fingerprint),) for fingerprint in fingerprints * 2],
    )
    expected = [
        (signed(fingerprints[i]), signed(fingerprints[root]))
        for i, root in enumerate(groups)
        if root != i
    ]
    assert_rows(group_fingerprints(df, radius, tile_rows), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(documents):
    text = generate_text(1, 900)
    expected = [
        (1, text),
        (2, generate_text(2, 50)),
        (3, None),
        (None, generate_text(3, 50)),
    ]
    docs = documents(
        [*expected, (1, text), (2, text + " more"), (4, " "), (None, text)]
    )
    assert_rows(drop_near_duplicates(docs), documents(expected))
