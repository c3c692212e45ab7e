"""Mix sources to target weights, with exact word budgets.

Documents get a hash-based random key and are range-sorted by source and key. Prefix sums of their sizes give each
document's offset within its source, so a source's budget is met with full epochs plus a single cutoff. A large source
spans many range partitions, and the list of sources is never collected, so there may be millions of them.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from graftline.llm.sums import with_prefix_sums
from graftline.llm.words import WORD_PATTERN, split_keeping_whitespace, word_count
from graftline.operators.frames import column
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class MixRecipe:
    """Settings for a mix of ``share`` times the corpus word count, using each source at most ``max_epochs`` times.

    ``weights`` maps sources to weights, and unlisted sources get 0. A sequence is instead assigned round-robin to the
    sources in code point order, nulls last. Any shortfall in one source is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute how many words the mix takes from each row of ``doc_id``, ``source`` and ``text``, including repeats.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``, ``source`` and a random ``key``.
    ``taken`` sums to the rounded target for each source. Null is treated as a regular source, null and blank texts have
    size 0, and every row is counted, even with a null or duplicate id. Other columns are ignored.
    """
    taken = (col("epochs") * col("size") + _words_in_last_epoch()).alias("taken")
    return _assign_epoch_budgets(documents, recipe).select(
        "doc_id", "size", "source_size", "target", taken, "source", "key"
    )


def mix_documents(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Build the mix from :func:`plan_mix` with all columns: each row once per epoch, truncated where the budget ends.

    The plan reduces to one cutoff key per source, which each row compares with its own key. The texts are therefore
    shuffled only if Spark finds the per-source table too large to broadcast. Rows without words are always dropped.
    """
    cutoffs = _find_source_cutoffs(_assign_epoch_budgets(documents, recipe))
    key = col("key")
    row_struct = struct(*map(column, documents.columns)).alias("row")
    rows = documents.filter(col("text").rlike(WORD_PATTERN)).select(
        _source_sort_key(), _key(recipe.seed), row_struct
    )
    rows = lookup_join(rows, cutoffs, "name")
    is_tied = (key == col("cut")) & (col("n_tied") > 1)
    mixed = _replicate_rows(
        rows.filter(~is_tied),
        key < col("cut"),
        when(key == col("cut"), col("left")).otherwise(0),
    )
    if cutoffs.filter("n_tied > 1").isEmpty():
        return mixed
    n_words = _words_in_last_epoch()
    return mixed.union(
        _replicate_rows(
            _allocate_tied_rows(rows.filter(is_tied)),
            n_words == col("size"),
            n_words % col("size"),
        )
    )


def _assign_epoch_budgets(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Give each row its source's full ``epochs`` and ``left``, the word budget remaining at it in the partial epoch."""
    doc_sizes = documents.select(
        "doc_id",
        "source",
        _source_sort_key(),
        _key(recipe.seed),
        word_count().alias("size"),
    )
    with Workspace(documents.sparkSession) as workspace:
        doc_sizes = workspace.materialize(doc_sizes)
        sources = materialize(_compute_source_targets(doc_sizes, recipe, workspace))
        with_offsets = with_prefix_sums(
            doc_sizes, ["name", "key", "doc_id", "size"], words_before="size"
        )
    budget = F.round("target").cast("long")
    source_offset = col("words_before") - col("source_start")
    epochs = call_function("div", budget, greatest("source_size", lit(1)))
    remaining = budget - epochs * col("source_size") - source_offset
    return lookup_join(with_offsets, sources, "name").withColumns(
        {"epochs": epochs, "left": remaining}
    )


def _find_source_cutoffs(budgets: DataFrame) -> DataFrame:
    """Return each non-empty source's cutoff key ``cut``, the number of rows tied at it, and their budget ``left``."""
    with Workspace(budgets.sparkSession) as workspace:
        cutoff_keys = workspace.materialize(
            budgets.filter("left >= 0 AND left < size").select("name", "key")
        )
        tied_groups = lookup_join(
            budgets, cutoff_keys, ["name", "key"], "left_semi"
        ).groupBy("name", "epochs", col("key").alias("cut"))
        return materialize(
            tied_groups.agg(count("*").alias("n_tied"), F.max("left").alias("left"))
        )


def _allocate_tied_rows(tied_rows: DataFrame) -> DataFrame:
    """Allocate the budget ``left`` sequentially to the duplicate rows tied at a cutoff, across range partitions."""
    with Workspace(tied_rows.sparkSession) as workspace:
        with_tiebreaker = tied_rows.withColumns(
            {"size": word_count("row.text"), "draw": monotonically_increasing_id()}
        )
        with_offsets = with_prefix_sums(
            workspace.materialize(with_tiebreaker),
            ["name", "row.doc_id", "size", "draw"],
            before="size",
        )
    source_starts = with_offsets.groupBy("name").agg(F.min("before").alias("start"))
    return lookup_join(with_offsets, source_starts, "name").withColumn(
        "left", col("left") - col("before") + col("start")
    )


def _replicate_rows(
    rows: DataFrame, has_extra_copy: Column, n_prefix_words: Column
) -> DataFrame:
    """Repeat each ``row`` ``epochs`` times, plus an optional full copy and, if non-empty, a truncated copy."""
    n_full_copies = col("epochs") + has_extra_copy.cast("int")
    n_copies = n_full_copies + (n_prefix_words > 0).cast("int")
    copies = rows.filter(n_copies > 0).withColumn(
        "copy", explode(sequence(lit(1), n_copies))
    )
    truncated_text = array_join(
        F.slice(split_keeping_whitespace("row.text"), 1, n_prefix_words.cast("int")), ""
    )
    text = when(col("copy") > n_full_copies, truncated_text).otherwise(col("row.text"))
    return copies.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _source_sort_key() -> Column:
    """Return a non-null string key that sorts in source order, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "name"
    )


def _key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("key")


def _words_in_last_epoch() -> Column:
    return least(greatest("left", lit(0)), "size")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("A recipe needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weights_by_name = {
            "1" if source is None else f"0{source}": weight
            for source, weight in weights.items()
        }
        return coalesce(
            from_json(lit(json.dumps(weights_by_name)), "MAP<STRING, DOUBLE>")[
                col("name")
            ],
            lit(0.0),
        )
    return lit([float(weight) for weight in weights])[col("number") % len(weights)]


def _compute_source_targets(
    doc_sizes: DataFrame, recipe: MixRecipe, workspace: Workspace
) -> DataFrame:
    """Compute each source's ``source_size``, ``source_start`` and ``target`` by water-filling.

    Targets are ``min(cap, level * weight)``. Assuming that only the first k sources to saturate are capped gives a
    lower bound on the level. The bound is exact for the correct k, so the level is the maximum over all k.
    """
    sources = (
        doc_sizes.groupBy("name")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("one", lit(1))
    )
    sources = with_prefix_sums(
        sources, ["name"], number="one", source_start="source_size"
    )
    cap = col("source_size") * recipe.max_epochs
    sources = workspace.materialize(
        sources.withColumns({"weight": _source_weight(recipe.weights), "cap": cap})
    )
    total_budget = recipe.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.filter("weight > 0")
    total_cap = weighted_sources.agg(F.sum("cap")).first()[0] or 0
    cap_ratio_desc = [-col("cap") / col("weight"), "name"]
    running_totals = with_prefix_sums(
        weighted_sources, cap_ratio_desc, open_caps="cap", open_weights="weight"
    )
    uncapped_budget = total_budget - (total_cap - col("open_caps") - col("cap"))
    level = (
        running_totals.agg(
            F.max(uncapped_budget / (col("open_weights") + col("weight")))
        ).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), level * col("weight"))
    return sources.select("name", "source_size", "source_start", target.alias("target"))
