"""Small test corpora. All words and texts are synthetic."""

import itertools
import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "digest",
    "Digest_",
    "kept",
    "n_rows",
    "node",
    "key",
    "draw",
    "copies",
    "size",
    "score",
    "spans",
    "text_hash",
    "bucket",
    "content",
    "payload",
    "vector",
    "_salt",
    "_lookup_key_0",
    "a.b",
)


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate sentences of random words, some of which occur frequently."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        length = rng.choice([1, 2, 3, 3, 4, 5, 6, 7, 9])
        return "".join(rng.choices(alphabet, k=length)) + rng.choice(
            ["", ""] * 6 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def build_edge_case_documents() -> list[tuple]:
    """Build null, empty, blank, very long and non-ASCII documents, with null IDs and duplicate IDs and rows."""
    duplicate_text = generate_text("twice", 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text("long", 60_000)),
        (9005, "Ünï cödé 漢字 \U0001f600 \x00 é"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, generate_text("one id", 30)),
        (9007, generate_text("two texts", 30)),
        (None, duplicate_text),
        (None, generate_text("no id", 30)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def index_pairs(n: int) -> Iterable[tuple[int, int]]:
    return itertools.combinations(range(n), 2)
