"""Mixing the sources of a corpus to target weights.

Documents fall into cells by source, language and topic. Iterative proportional fitting (raking)
gives each cell a weight such that the tokens of the weighted corpus meet the target share of
every source, every language and every topic at once. Documents are then drawn in proportion to
these weights, scaled so that the sample has the token budget that was asked for. Documents of
scarce cells are drawn more than once where the targets ask for more tokens than there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardledger.llm.working import stored

#: The share of each value is its own share in the corpus to this power, then scaled to 1. Below 1, large values shrink.
TARGETS: Mapping[str, float | Mapping[str, float]] = {"source": 0.5, "lang": 0.7, "topic": 0.9}
#: Share of the corpus's tokens that the sample is to hold.
BUDGET = 0.75
#: Rounds of fitting between two looks at the remaining error, and how often to look.
ROUNDS, LOOKS = 8, 6
TOLERANCE = 1e-3
#: Cells are broadcast to the documents up to this number, and joined by shuffling beyond it.
MAX_BROADCAST_CELLS = 50_000


def _occurrences(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def text_kind(text: Column) -> Column:
    """A coarse topic for corpora without one: what kind of text it is, by the signs that it uses."""
    n = F.length(text)
    return (F.when(_occurrences(text, "|") * 50 > n, "table").when(_occurrences(text, "!") * 50 > n, "exclamation")
            .when(_occurrences(text, "#") * 100 > n, "markup").when(n < 500, "note").otherwise("prose"))


def token_count(text: Column) -> Column:
    """Words, as told by the white space between them; empty texts have none."""
    return F.when(F.length(F.trim(text)) == 0, 0).otherwise(1 + _occurrences(text, " ") + _occurrences(text, "\n")).cast("long")


def _target(dimension: str, target: float | Mapping[str, float]) -> Column:
    """The share that a cell's value of `dimension` is to have. Values that a mapping leaves out get nothing."""
    total, own = F.sum("tokens").over(Window.partitionBy()), F.sum("tokens").over(Window.partitionBy(dimension))
    if isinstance(target, Mapping):
        return F.coalesce(*(F.when(F.col(dimension) == k, F.lit(float(v))) for k, v in target.items()), F.lit(0.0))
    return F.pow(own / total, F.lit(float(target)))


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]]) -> DataFrame:
    """Add `weight` to `cells`, which have `tokens` and the dimensions named by `targets`.

    The mean weight per token is 1. Cells are few, so all steps run in one partition. If the targets
    contradict each other, the last dimension is met exactly and the others as nearly as fitting gets.
    """
    cells = cells.where("tokens > 0").coalesce(1)
    everything = Window.partitionBy()
    for dimension, target in targets.items():
        cells = cells.withColumn(f"_{dimension}", _target(dimension, target))
        first = F.row_number().over(Window.partitionBy(dimension).orderBy("tokens")) == 1
        cells = (cells.withColumn("_first", F.when(first, F.col(f"_{dimension}")).otherwise(0.0))
                 .withColumn(f"_{dimension}", F.col(f"_{dimension}") / F.sum("_first").over(everything)).drop("_first"))
    cells = stored(cells.withColumn("weight", F.lit(1.0)), "cells")
    for _ in range(LOOKS):
        cells = cells.coalesce(1)
        for _ in range(ROUNDS):
            for dimension in targets:
                now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(dimension))
                cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"_{dimension}") / now).otherwise(0.0))
        cells = stored(cells, "cells")
        errors = [F.max(F.abs(F.col(f"_now_{d}") - F.col(f"_{d}"))) for d in targets]
        shares = cells.coalesce(1).select("*", *(F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(d)).alias(f"_now_{d}") for d in targets))
        if max(e or 0.0 for e in shares.agg(*errors).first()) < TOLERANCE:
            break
    total = F.sum("tokens").over(everything)
    return cells.coalesce(1).withColumn("weight", F.col("weight") * total).drop(*(f"_{d}" for d in targets))


def mix_sources(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, budget: float = BUDGET,
                seed: int = 0) -> DataFrame:
    """Weight and sampling decision of every row of `docs`.

    `docs` needs doc_id, text, and the columns that `targets` names; a missing `topic` is the kind of
    text. A target is either a mapping from values to shares or a power of the corpus's own shares. Returns
    doc_id, the dimensions, tokens, weight, expected_copies (`budget` times weight), probability (of being in the
    sample at all), copies (how often the document is in it) and sampled. The decision depends on the doc_id
    and `seed` alone, so a rerun draws the same sample. NULL is a value like others in a dimension. Documents without
    words weigh nothing in the mix and are always sampled once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = [F.coalesce(F.col(d).cast("string"), F.lit("")).alias(d) if d in docs.columns else text_kind(text).alias(d)
                  for d in targets]
    rows = stored(docs.select("doc_id", *dimensions, token_count(text).alias("tokens")), "document-cells")
    cells = rows.groupBy(*targets).agg(F.sum("tokens").alias("tokens"))
    cells = stored(rake(cells, targets).drop("tokens"), "cell-weights")
    if cells.count() <= MAX_BROADCAST_CELLS:
        cells = F.broadcast(cells)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    expected = F.col("expected_copies")
    return (rows.join(cells, list(targets), "left")
            .select("doc_id", *targets, "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"))
            .withColumn("expected_copies", F.when(F.col("tokens") == 0, 1.0).otherwise(F.col("weight") * budget))
            .withColumn("probability", F.least(F.lit(1.0), expected))
            .withColumn("copies", F.floor(expected) + (draw < expected - F.floor(expected)).cast("long"))
            .withColumn("sampled", F.col("copies") > 0))
