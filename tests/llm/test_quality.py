"""Quality model tests. Low-quality examples are deliberately corrupted synthetic text."""

import pytest

from tallymill.llm.quality import train_quality_model
from tests.compare import assert_rows
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


def test_scoring_uses_full_text_and_training_is_deterministic(documents, table):
    rows = [
        (n, generate_low_quality_text(n, 200) if n % 3 == 0 else generate_text(n, 200))
        for n in range(100, 220)
    ]
    labels = table(LABEL_SCHEMA, [(n, int(n % 3 > 0)) for n in range(100, 220)])
    model = train_quality_model(documents(rows), labels, sample_rows=60)
    assert model == train_quality_model(documents(rows[::-1]), labels, sample_rows=60)

    good_rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (2, generate_low_quality_text(2, 100) + generate_text(2, 20_000)),
    ]
    bad_rows = [
        (3, generate_low_quality_text(3, 80)),
        (4, generate_text(4, 1000) + generate_low_quality_text(4, 20_000)),
    ]
    assert_rows(
        model.keep_good(documents(good_rows + bad_rows), 0.3), documents(good_rows)
    )
    scores = documents(EDGE_CASE_ROWS).select("text", model.score()).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for text, score in scores if not text}) == 1


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        (
            [
                (4, 1),
                (5, 1),
                (5, 1),
                (6, 0),
                (6, 1),
                (7, None),
                (3, 9),
                (None, 0),
                (99, 0),
            ],
            0.75,
        ),
    ],
)
def test_score_is_constant_when_a_class_is_missing(documents, table, labels, score):
    docs = documents(EDGE_CASE_ROWS)
    model = train_quality_model(docs, table(LABEL_SCHEMA, labels))
    assert_rows(docs.select(model.score()).distinct(), [(score,)])


@pytest.mark.parametrize("labels", [[(1, 0), (2, 1)], [(6, 1), (7, 0)]])
def test_trains_on_one_empty_or_large_document_per_class(documents, table, labels):
    docs = documents(EDGE_CASE_ROWS)
    model = train_quality_model(docs, table(LABEL_SCHEMA, labels))
    assert all(0 <= score <= 1 for (score,) in docs.select(model.score()).collect())


def test_training_sample_respects_byte_limit(documents, table):
    docs = documents([(n, f"{n:<100}") for n in range(40)])
    labels = table(LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    dictionaries = train_quality_model(docs, labels, sample_bytes=550).dictionaries
    assert (len(dictionaries.bad), len(dictionaries.good)) == (500, 500)
