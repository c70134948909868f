import random

import pytest

from tallymill.llm.line_dedup import remove_repeated_runs
from tests.compare import assert_rows
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_words: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_threshold and run in seen:
                    removed.update(range(start, end))
                seen.add(run)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed)))
    return results


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 1000), (6, 70), (1, 50)])
def test_winnowing_matches_brute_force(documents, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        " ".join([f"line{n}"] * num_words)
        for n, num_words in enumerate([1, 2, 9, 24, 25, 49, 50])
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 30))) for _ in range(120)]
    cleaned = remove_repeated_runs(
        documents(list(enumerate(texts))), min_lines, min_words
    )
    assert_rows(
        cleaned.drop("removed_runs"),
        brute_force_line_dedup(texts, min_lines, min_words),
    )


def test_matching_ignores_surrounding_whitespace_and_blank_lines(documents):
    rows = [
        (1, "a\nb\nc"),
        (2, "x\n\n a\r\n\nb\t\nc\n\ny\na\nb\nc"),
        (3, "a\nb\n\n\n\n"),
    ]
    assert_rows(
        remove_repeated_runs(documents(rows)),
        [(*rows[0], 0, 0), (2, "x\n\n\ny", 6, 2), (*rows[2], 0, 0)],
    )


def test_removes_only_previously_seen_runs_from_edge_case_rows(documents):
    duplicate_suffix = "\n".join(generate_text(7, 70_000).split("\n")[-9:])
    rows = [*EDGE_CASE_ROWS, (8, f"own\n{duplicate_suffix}")]
    expected = [(row[0], {5: "", 8: "own"}.get(row[0], row[1] or "")) for row in rows]
    assert_rows(
        remove_repeated_runs(documents(rows)).select("doc_id", "text"), expected
    )
