"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = (
    "key _spare0 _hidden0 site line node body place ids a.b Positions chars".split()
)

Document = tuple[int | None, str | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no long substring in common."""
    choices = random.Random(seed).choices
    words = [
        "".join(
            choices(["ka", "lo", "mi", "ten", "ur", "sé", "bo", "ra", "vin", "ße"], k=3)
        )
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\r\n", "a"),
        (903, "One", "b"),
        (904, "ÉCOLE 中文 😀\x00 a\xa0b\x1cc d", "b"),
        (905, "\n".join(generate_text(9000 + line, 400) for line in range(60)), "c"),
        (906, generate_text(906, 90), "c"),
        (906, generate_text(906, 90), "c"),
        (907, generate_text(907, 90), None),
        (907, generate_text(908, 90), "a"),
        (None, generate_text(909, 90), "a"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in `COLLIDING_COLUMNS`."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS}
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, computed by comparing all pairs."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    labelled_ids = [
        (label, row_id) for label, row_id in zip(labels, ids) if row_id is not None
    ]
    return [
        min(
            (row_id for label, row_id in labelled_ids if label == component),
            default=None,
        )
        for component in labels
    ]
