"""Small test corpora. All text, ids and pages are synthetic."""

from collections import defaultdict
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Names that the operators and their helpers use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row doc place first spans found cut leaf ticket tokens turn touched digest hash label whole"
    " _salt _key_0 results".split()
)


def random_text(rng: Random, num_words: int, alphabet: str = "aeioulmnrstk") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int = 1) -> str:
    """Return the text with `num_replacements` of its words replaced by random ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate id."""
    rng = Random(99)
    duplicate_text = random_text(rng, 70)
    null_id_text = random_text(rng, 70)
    long_text = "\n".join(random_text(rng, 40) for _ in range(1_500))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "写し \U0001f3ae café"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(rng, 60)),
        (9006, random_text(rng, 60)),
        (None, null_id_text),
        (9007, null_id_text),
        (None, None),
        (-9008, long_text),
        (9009, f"{random_text(rng, 30)}\n{long_text[-1_500:]}"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows and add `CONFLICTING_COLUMNS`."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return make_df(spark, rows, schema).repartition(3).withColumns(extra_columns)


def collect_and_check_passthrough(result_df: DataFrame) -> list:
    """Collect the rows, asserting that extra columns are unchanged and column names are unique."""
    rows = result_df.collect()
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    return rows


def distinct_documents_in_order(rows: list[tuple]) -> list[tuple]:
    """Return the distinct rows with non-null text, sorted by id with nulls first.

    Distinct documents that share an id must have no content in common.
    """
    distinct_rows = dict.fromkeys(row for row in rows if row[1] is not None)
    return sorted(distinct_rows, key=lambda row: (row[0] is not None, row[0] or 0))


def shingles(text: str, width: int = 5) -> frozenset:
    words = text.lower().encode().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return all index pairs with Jaccard similarity of at least `threshold`, by brute force."""
    shingle_sets = [shingles(text or "") for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= threshold
    ]


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return, for each node, the smallest node index in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = [None] * num_nodes
    for start in range(num_nodes):
        frontier = [start]
        while frontier:
            if component_ids[node := frontier.pop()] is None:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids
