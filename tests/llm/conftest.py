"""Small synthetic corpora for testing the training-data operators."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key document row size digest position epoch before total fingerprint group score matches "
    "ids length offset sequence_id kept _slice _group _all with.dot"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, with a line break about every ten words."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(3000):x}" + rng.choice(" " * 9 + "\n")
        for _ in range(num_words)
    )


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    """Encode each text directly with the tokenizers library and append token ID 0."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def brute_force_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest node in its connected component by checking all pairs."""
    labels = [None] * num_nodes
    for root in range(num_nodes):
        stack = [root] if labels[root] is None else []
        while stack:
            node = stack.pop()
            if labels[node] is None:
                labels[node] = root
                stack += [
                    n
                    for n in range(num_nodes)
                    if labels[n] is None and has_edge(node, n)
                ]
    return labels


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, generate_text(4, 120), "books"),
    (4, generate_text(4, 120), "books"),
    (4, generate_text(5, 70), "web"),
    (5, generate_text(4, 120), ""),
    (None, generate_text(6, 90), "web"),
    (None, None, None),
    (-(2**63), "One", "Web"),
    (2**63 - 1, "ÉTÉ 😀 é x 　 \x00 <|endoftext|>", "été"),
    (6, generate_text(7, 70_000), "books"),
    (7, "x" * 30_000, "web"),
]


@pytest.fixture(scope="session")
def documents(table):
    """Factory for multi-partition document DataFrames with extra, conflicting column names."""

    def make_documents(rows=()):
        conflicting_columns = {
            name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES
        }
        return (
            table(DOCUMENT_SCHEMA, rows).repartition(3).withColumns(conflicting_columns)
        )

    return make_documents
