"""Helpers for building small test corpora. All words, languages and texts are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka ti mo ra ne su ko ya mi to".split(),
    "bb": "brü sch ung ach ter wei ß pf heit ö".split(),
    "cc": "ción ll ado que ez ñ ja os ga bo".split(),
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"row id key rank position bucket block cell low high doc words start end offset draw content".split(),
    *"root version line_no result found label count canonical possible first copy".split(),
    "a.b",
    "with space",
)


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions or insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [words(rng, 1), [], [tokens[index], *words(rng, 1)]]
        )
    return " ".join(tokens)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def frame(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return (
        spark.createDataFrame(list(rows), schema).repartition(partitions).checkpoint()
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS a_map",
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == name and row.a_map == {"k": 1}
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def groups_of(
    items: Iterable[Hashable], is_linked: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for a, b in combinations(components, 2):
        if b not in components[a] and is_linked(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_classes(
    docs: Sequence[tuple], is_linked: Callable[[str, str], bool]
) -> list[tuple]:
    """Return (doc_id, class_id, class_size) for each row, clustering distinct texts with `is_linked`."""
    components = groups_of({text or "" for _, text in docs}, is_linked)
    classes = []
    for doc_id, text in docs:
        members = [
            other_id
            for other_id, other_text in docs
            if (other_text or "") in components[text or ""]
        ]
        classes.append(
            (
                doc_id,
                min((member for member in members if member is not None), default=None),
                len(members),
            )
        )
    return classes


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
