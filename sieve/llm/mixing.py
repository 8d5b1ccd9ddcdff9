"""Sampling documents so that their tokens meet target shares.

Iterative proportional fitting: documents are summed up into cells of source,
language and topic, and the cells' sampling probabilities are scaled to one
margin after the other until the expected tokens of every source, language
and topic agree with their targets. Each document is then drawn with its
cell's probability.

Everything is partial aggregates and joins over the cell table, which has one
row per combination that occurs. No row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.staging import materialize

MARGINS = ("source", "lang", "topic")

# What a text is about, by the first pattern found in it.
TOPICS = {
    "licences": r"(?i)\blicen[sc]ed? |\bcopyright\b",
    "contacts": r"[\w.]+@[\w-]+\.[a-z]{2,}",
    "figures": r"\d{6,}",
}

# Without given targets, shares are the present ones to this power, scaled to
# sum to one: below 1 small sources, languages and topics gain weight.
EVENNESS = 0.9
# The sample is as large as it can be with at most this part of the wanted
# tokens missing, so that one tiny source cannot shrink it.
MISSING = 0.01
# Fitting stops when no margin is off by more than this share of its target,
# or when a sweep no longer brings the margins closer by a tenth of it (where
# targets contradict each other).
TOLERANCE = 0.005
MOST_SWEEPS = 20


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """Name of the first topic whose pattern occurs in the text."""
    tests = [F.when(text.rlike(pattern), name) for name, pattern in topics.items()]
    return F.coalesce(*tests, F.lit("general"))


def even_shares(cells: DataFrame, margin: str, evenness: float = EVENNESS) -> DataFrame:
    """``<margin>, share``: the present shares of tokens, evened out."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("power"))
    return sums.join(sums.agg(F.sum("power").alias("powers"))).select(margin, (F.col("power") / F.col("powers")).alias("share"))


def largest_sample(cells: DataFrame, shares: Mapping[str, DataFrame]) -> float:
    """The largest part of all tokens, within 2%, that can be kept with these
    shares of every margin."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    sizes = F.transform(F.sequence(F.lit(0), F.lit(600)), lambda i: F.pow(F.lit(0.98), i))
    found = []
    for margin, share in shares.items():
        has = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
        wanted = share.join(has, margin, "left").select(
            F.explode(sizes).alias("size"), "share", F.coalesce("tokens", F.lit(0)).alias("tokens"))
        lacking = wanted.groupBy("size").agg(
            F.sum(F.greatest(F.col("size") * total * F.col("share") - F.col("tokens"), F.lit(0.0))).alias("lacking"))
        found.append(lacking.where(F.col("lacking") <= MISSING * total * F.col("size")).agg(F.max("size")).first()[0])
    # Where a wanted name is missing altogether no size will do: the rest is sampled all the same.
    return min([size for size in found if size is not None], default=1.0)


def token_targets(cells: DataFrame, margin: str, shares: DataFrame, size: float) -> DataFrame:
    """``<margin>, target``: tokens wanted of each source, language or topic,
    no more than it has. What has no share isn't wanted."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = cells.agg(F.sum("tokens").alias("total"))
    wanted = size * F.col("total") * F.coalesce("share", F.lit(0.0))
    return sums.join(shares, margin, "left").join(total).select(
        margin, F.least(wanted, F.col("tokens").cast("double")).alias("target"))


def fit_probabilities(cells: DataFrame, targets: Mapping[str, DataFrame], start: float = 0.5) -> DataFrame:
    """Add ``probability`` to cells (one column per margin, and ``tokens``).

    ``targets`` has a table ``<margin>, target`` per margin. Probabilities
    are held at 1, so where a target asks for more than a margin's cells can
    give, its shortfall stays and the other margins are still fitted;
    ``shares_reached`` tells which were missed.
    """
    for margin, target in targets.items():
        cells = cells.join(target.select(margin, F.col("target").alias(f"_{margin}")), margin)
    cells = materialize(cells.withColumns({"probability": F.lit(start), "_off": F.lit(0.0)}), "cells")
    before = float("inf")
    for _ in range(MOST_SWEEPS):
        steps, scaled = [], cells.withColumn("_off", F.lit(0.0))
        for margin in targets:
            # Kept, since each step uses the last one's cells twice: plans would double with every step.
            scaled = _scaled_to(scaled, margin).persist()
            steps.append(scaled)
        cells = materialize(scaled, "cells")
        for step in steps:
            step.unpersist()
        worst = cells.agg(F.max("_off")).first()[0] or 0.0
        if worst <= TOLERANCE or before - worst < TOLERANCE / 10:
            break
        before = worst
    return cells.drop("_off", *[f"_{margin}" for margin in targets])


def _scaled_to(cells: DataFrame, margin: str) -> DataFrame:
    """Cells scaled to the targets of one margin (column ``_<margin>``). ``_off``
    grows to the largest part that a cell's probability was off by."""
    expected = cells.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("probability")).alias("_expected"))
    # Nothing is expected where another margin doesn't want any of it.
    factor = F.coalesce(F.try_divide(f"_{margin}", "_expected"), F.lit(1.0))
    probability = F.least(F.col("probability") * factor, F.lit(1.0))
    # A margin already at its target has a factor of one.
    off = F.greatest("_off", F.when(probability < 1, F.abs(factor - 1)).otherwise(0.0))
    return cells.join(expected, margin).withColumns({"probability": probability, "_off": off}).drop("_expected")


def shares_reached(mixed: DataFrame, shares: Mapping[str, DataFrame]) -> DataFrame:
    """``margin, name, share, reached, met`` for the output of ``mix``: the
    wanted share of each name, the share of tokens that the probabilities give
    it, and whether these agree to a hundredth of all tokens."""
    reports = []
    for margin, share in shares.items():
        sums = mixed.groupBy(F.col(margin).cast("string").alias("name")).agg(
            F.sum(F.col("tokens") * F.col("probability")).alias("expected"))
        sums = sums.join(sums.agg(F.sum("expected").alias("total")))
        wanted = share.select(F.col(margin).cast("string").alias("wanted"), "share")
        both = sums.join(wanted, F.col("name").eqNullSafe(F.col("wanted")), "full")
        reached = F.coalesce(F.try_divide("expected", "total"), F.lit(0.0))
        reports.append(both.select(F.lit(margin).alias("margin"), F.coalesce("name", "wanted").alias("name"),
                                   F.coalesce("share", F.lit(0.0)).alias("share"), reached.alias("reached"))
                       .withColumn("met", F.abs(F.col("share") - F.col("reached")) <= MISSING))
    return reduce(DataFrame.unionByName, reports)


def _name(margin: str) -> Column:
    """A source's or language's name in the cells, where null is one too."""
    return F.coalesce(F.concat(F.lit("="), F.col(margin).cast("string")), F.lit(""))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
        shares: Mapping[str, DataFrame] | None = None, size: float | None = None,
        evenness: float = EVENNESS) -> DataFrame:
    """Add ``topic, tokens, probability`` and ``sampled`` to every row.

    ``shares`` may hold a table ``<margin>, share`` for ``source``, ``lang`` and
    ``topic``, with shares that sum to one; names that it leaves out aren't
    sampled. Margins without a table get their present shares, evened out.
    ``size`` is the part of all tokens to keep, by default the largest that the
    shares allow.

    Tokens are words between ASCII white space. The draw depends on the seed,
    id and text alone, so copies of a row share their fate and a rerun gives
    the same sample. Null sources and languages count as categories of their
    own; a null or blank text has no tokens and is never sampled. Columns of
    the added names are replaced; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(1 << 30)) / (1 << 30)
    rows = materialize(docs.select(
        F.struct("*").alias("row"), topic_of(text).alias("topic"), draw.alias("draw"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("tokens"),
        *[_name(m).alias(m) for m in ("source", "lang")]), "mixing")
    cells = materialize(rows.where("tokens > 0").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    given = {m: t.select((F.col(m) if m == "topic" else _name(m)).alias(m), F.col("share").cast("double"))
             for m, t in (shares or {}).items()}
    wanted = {m: materialize(given[m] if m in given else even_shares(cells, m, evenness), "shares") for m in MARGINS}
    size = size or largest_sample(cells, wanted)
    fitted = fit_probabilities(cells, {m: token_targets(cells, m, wanted[m], size) for m in MARGINS}, size)
    # Rounded, so that the order in which sums were added up cannot tip a draw.
    rounded = fitted.select(*MARGINS, F.round("probability", 6).alias("probability"))
    found = rows.join(rounded, list(MARGINS), "left")
    chance = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0)
    added = {"topic": F.col("topic"), "tokens": F.col("tokens"), "probability": chance,
             "sampled": F.col("draw") < chance}
    return found.select(F.struct(*[c.alias(n) for n, c in added.items()]).alias("_added"), "row.*") \
        .withColumns({n: F.col("_added")[n] for n in added}).drop("_added")
