"""Detect misspelled titles, which split one game across several rows of the title dimension.

Two titles are linked if their edit distance is one (a single insertion, deletion or
substitution), both are long enough to rule out a chance match, and the edited character is not a
digit, which would indicate a sequel.

Candidates are found without an all-pairs comparison. Each title is hashed once per character
with that character deleted, and the hashes are used as equi-join keys. Barring hash collisions,
every match is a link, so the cost grows only with the size of the text and of the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.storage.scratch import materialize

MIN_TITLE_LENGTH = 8
# The text surrounding a chunk of this many characters is hashed once for all edits in the chunk.
_CHUNK_LENGTH = 64


def find_variant_pairs(
    silver_df: DataFrame, min_length: int = MIN_TITLE_LENGTH
) -> DataFrame:
    """Return each linked pair of titles, with ``title_a < title_b``, and their row counts."""
    return _find_linked_pairs(_get_distinct_titles(silver_df), min_length).selectExpr(
        "least(one, other).game_title AS title_a",
        "greatest(one, other).game_title AS title_b",
        "least(one, other).row_count AS rows_a",
        "greatest(one, other).row_count AS rows_b",
    )


def find_variant_groups(
    silver_df: DataFrame, min_length: int = MIN_TITLE_LENGTH
) -> DataFrame:
    """Map each title to the most frequent title in its connected component of linked titles."""
    titles_df = _get_distinct_titles(silver_df)
    components_df = connected_components(
        _find_linked_pairs(titles_df, min_length).select("a", "b")
    )
    members_df = materialize(
        lookup(titles_df, components_df.toDF("id", "component"), ["id"]).selectExpr(
            "game_title", "row_count", "coalesce(component, id) AS game"
        )
    )
    groups_df = members_df.groupBy("game").agg(
        F.expr("min(struct(-row_count, game_title)).game_title AS canonical_title"),
        F.expr("count(*) AS group_titles"),
        F.expr("sum(row_count) AS group_rows"),
    )
    return lookup(members_df, groups_df, ["game"], hot_in=members_df).drop(
        "row_count", "game"
    )


def _get_distinct_titles(silver_df: DataFrame) -> DataFrame:
    """Return distinct titles with a compact surrogate ``id``, materialized to keep it stable."""
    counts_df = silver_df.groupBy("game_title").agg(F.expr("count(*) AS row_count"))
    return materialize(counts_df.withColumn("id", F.monotonically_increasing_id()))


def _find_linked_pairs(df: DataFrame, min_length: int) -> DataFrame:
    """Return each linked pair once, with ids ``a`` and ``b`` and titles ``one`` and ``other``."""

    def alias_titles(key: str, struct_name: str) -> DataFrame:
        return df.selectExpr(
            f"id AS {key}", f"struct(game_title, row_count) AS {struct_name}"
        )

    # Hash collisions are rare but possible, so verify each match against the actual titles.
    is_one_edit = """
        exists(places, place -> overlay(one.game_title, '', place, 1) = if(
            is_replacement, overlay(other.game_title, '', place, 1), other.game_title))
    """
    return (
        _find_hash_matches(
            repartition_if_small(df).filter(F.length("game_title") >= min_length)
        )
        .groupBy("a", "b", "is_replacement")
        .agg(F.expr("collect_set(place) AS places"))
        .transform(lookup, alias_titles("a", "one"), ["a"])
        .transform(lookup, alias_titles("b", "other"), ["b"])
        .filter(is_one_edit)
    )


def _find_hash_matches(titles_df: DataFrame) -> DataFrame:
    """Find titles ``a`` whose hash matches ``b`` after a substitution or deletion at ``place``."""
    offsets_df = titles_df.selectExpr(
        "id",
        "game_title",
        f"explode(sequence(0, length(game_title), {_CHUNK_LENGTH})) AS start",
    )

    def extract_chunks(width: int) -> DataFrame:
        prefix = "left(game_title, start)"
        suffix = f"substr(game_title, start + {width} + 1)"
        chunk = f"substr(game_title, start + 1, {width}) AS stretch"
        return offsets_df.selectExpr(
            "id", "start", chunk, f"xxhash64({prefix}, {suffix}) AS frame"
        )

    deletion_hashes_df = (
        extract_chunks(_CHUNK_LENGTH)
        .filter("stretch != ''")
        .selectExpr("*", "explode(sequence(1, length(stretch))) AS at")
        .filter("substr(stretch, at, 1) NOT BETWEEN '0' AND '9'")
        .selectExpr("id", "start + at", "xxhash64(frame, overlay(stretch, '', at, 1))")
    )
    left_df, right_df = (
        deletion_hashes_df.toDF(id_col, "place", "rest") for id_col in "ab"
    )
    unedited_df = extract_chunks(_CHUNK_LENGTH - 1).selectExpr(
        "id AS b", "xxhash64(frame, stretch) AS rest"
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it would otherwise
    # broadcast one row per character.
    substitutions_df = left_df.join(right_df.hint("merge"), ["rest", "place"]).filter(
        "a < b"
    )
    deletions_df = left_df.join(unedited_df, "rest")
    return substitutions_df.selectExpr(
        "a", "b", "place", "true AS is_replacement"
    ).union(deletions_df.selectExpr("a", "b", "place", "false"))
