"""Rule-based quality filter: fixed limits, then robust outliers.

Per text, words and their repetition are counted with built-in expressions.
Texts that are too short or repeat themselves fail at once. For the others a
vector of transformed statistics is compared with its language and source:
the minimum-covariance-determinant estimate gives each group's centre and
covariance from its most concentrated rows, so junk in a group does not
shape what counts as ordinary, and rows at a large Mahalanobis distance are
rejected.

Everything is DataFrame expressions, partial aggregates and joins with one
row per group. No row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.staging import materialize

WINDOW_WORDS = 8
FEATURES = ("word_length", "symbols", "repeats", "line_repeats")

# Share of a group's rows that the estimate rests on. Half withstands the most
# junk: a larger core takes junk in once the ordinary rows no longer fill it.
CORE_SHARE = 0.5
# Concentration steps from each start; each lowers the determinant, and more
# than a few change it little.
STEPS = 3
# Groups with fewer rows are judged with their language, then with all rows.
LEAST_GROUP = 200
# Parts that a group's rows are dealt over where they meet its estimate.
SALTS = 64
# Share of ordinary (normally distributed) rows that may be rejected.
REJECTED_SHARE = 1e-9
# Standard deviations no smaller than this, per feature: a group whose core is
# constant in a statistic does not reject the first row that differs a little.
LEAST_SPREAD = (0.04, 0.05, 0.1, 0.05)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def window_hashes(words: Column) -> Column:
    """A hash of every run of ``WINDOW_WORDS`` words, in order: word hashes
    combined over 2, then 4, then 8 neighbours."""
    def with_neighbour(hashes: Column, reach: int) -> Column:
        return let(hashes, lambda h: F.zip_with(
            h, F.slice(h, reach + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = reduce(with_neighbour, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word)))
    return let(hashes, lambda h: F.slice(h, 1, F.size(h) - (WINDOW_WORDS - 1)))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur at least twice."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        equal = let(ordered, lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))))
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
        steps = let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(
            F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(let(window_hashes(words), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts the rules use (columns of these names are replaced):
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    ``base_failed``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = (docs.withColumn("_words", words_of(F.col(text_column)))
               .withColumns({
                   "n_words": F.size("_words").cast("long"),
                   "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                   "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                   "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                   "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
               }).drop("_words"))
    return counted.withColumn("base_failed", (F.col("n_words") < 20)
                              | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def features() -> dict[str, Column]:
    """Transformed statistics: logarithm of the mean word length, and square
    roots of the shares of symbols, repeated words and repeated lines."""
    words = F.greatest("n_words", F.lit(1))
    values = (F.log(F.greatest("word_chars", F.lit(1)) / words),
              F.sqrt(F.least(F.col("n_symbols") / words, F.lit(4.0))),
              F.sqrt(F.col("n_repeat_words") / words),
              F.sqrt(F.col("n_dup_lines") / words))
    return dict(zip(FEATURES, values, strict=True))


def chi_square_quantile(share: float, degrees: int) -> float:
    """Wilson-Hilferty approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(share) * part ** 0.5) ** 3


def _salt() -> Column:
    """Deals rows of a stored table over ``SALTS`` parts of their group. It is
    kept with the row, so recomputed tasks deal alike."""
    return (F.monotonically_increasing_id() % SALTS).cast("int").alias("_salt")


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows with a small table of one row per group, copied for every part
    of the group, so that a large group is no single task's work."""
    return rows.join(groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), [*keys, "_salt"], how)


def _with_distance(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """Squared Mahalanobis distance ``distance`` from each row's estimate, by
    forward substitution through the Cholesky factor."""
    out = _join_groups(rows, estimates, keys, "left")
    solved: list[str] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * F.col(solved[j]), range(i), F.col(name) - F.col(f"m{i}"))
        out = out.withColumn(f"_y{i}", rest / F.col(f"l{i}{i}"))
        solved.append(f"_y{i}")
    total = reduce(lambda a, b: a + b, [F.col(y) * F.col(y) for y in solved])
    return out.withColumn("distance", total).drop(*solved)


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre ``m*`` and Cholesky factor ``l**`` of the covariance by group."""
    size = range(len(FEATURES))
    sums = [F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)]
    sums += [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
    out = rows.groupBy(*keys).agg(*sums)
    for i in size:
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            if i == j:
                factor = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2)))
            else:
                factor = rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", factor)
    return out.drop(*[f"c{i}{j}" for i in size for j in range(i + 1)])


def covariance_estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of every group.

    Two starts (rows near the median by the sum and by the maximum of the
    scaled deviations) are improved side by side: keep the ``CORE_SHARE`` of
    rows nearest to the estimate, estimate anew from them. The start with the
    smaller determinant wins. ``scale`` brings the group's median distance to
    that of a normal sample.
    """
    by = [*keys, "start"]
    rows = rows if "_salt" in rows.columns else rows.select("*", _salt())
    medians = rows.groupBy(*keys).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"q{i}") for i, f in enumerate(FEATURES)])
    deviations = _join_groups(rows, medians, keys).select("*", *[
        F.abs(F.col(f) - F.col(f"q{i}")).alias(f"d{i}") for i, f in enumerate(FEATURES)])
    scales = deviations.groupBy(*keys).agg(*[
        F.greatest(F.percentile_approx(f"d{i}", 0.5, 1000), F.lit(s)).alias(f"s{i}") for i, s in enumerate(LEAST_SPREAD)])
    scaled = [F.col(f"d{i}") / F.col(f"s{i}") for i in range(len(FEATURES))]
    ranked = _join_groups(deviations, scales, keys).select(*keys, "_salt", *FEATURES, F.posexplode(F.array(
        reduce(lambda a, b: a + b, [x * x for x in scaled]), F.greatest(*scaled))).alias("start", "distance"))
    starts = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))

    for step in range(STEPS + 1):
        limits = ranked.groupBy(*by).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = _join_groups(ranked, limits, by).where(F.col("distance") <= F.col("limit"))
        estimates = materialize(_moments(core, by), "estimates")
        ranked = _with_distance(starts, estimates, by)

    determinant = reduce(lambda a, b: a * b, [F.col(f"l{i}{i}") for i in range(len(FEATURES))])
    columns = [c for c in estimates.columns if c not in by]
    best = estimates.groupBy(*keys).agg(F.min_by(F.struct("start", *columns), determinant).alias("best"))
    best = best.select(*keys, "best.*")
    middle = _join_groups(ranked, best.select(*by), by).groupBy(*keys).agg(
        (F.percentile_approx("distance", 0.5, 1000) / chi_square_quantile(0.5, len(FEATURES))).alias("scale"))
    return materialize(best.drop("start").join(middle, keys)
                       .withColumn("scale", F.greatest("scale", F.lit(1.0))), "estimates")


def judge(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
          source_column: str = "source") -> DataFrame:
    """Add statistics, ``distance`` and ``kept`` to every row.

    ``kept`` is false if the fixed limits fail or the scaled squared distance
    from the row's language and source is beyond the limit. Null languages
    and sources are groups of their own; groups under ``LEAST_GROUP`` rows
    are compared with all rows of their language, or of the table if the
    language has too few as well. In a table with hardly any rows the fixed
    limits alone decide. Columns of the added names are replaced;
    an empty table gives no rows.
    """
    return judge_counted(materialize(with_text_statistics(docs, text_column), "counted"), lang_column, source_column)


def judge_counted(counted: DataFrame, lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``judge`` for rows that carry their statistics already."""
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in
                    (lang_column, source_column))
    rows = counted.select(F.struct("*").alias("row"), lang.alias("_lang"), source.alias("_source"),
                          _salt(), F.col("base_failed").alias("_failed"), *[c.alias(f) for f, c in features().items()])
    passed = rows.where(~F.col("_failed")).select("_lang", "_source", "_salt", *FEATURES)
    sizes = passed.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_rows"))
    by_lang = sizes.groupBy("_lang").agg(F.sum("_rows").alias("_lang_rows"))
    own, of_lang, of_all = F.concat_ws("\n", "_lang", "_source"), F.concat_ws("\n", "_lang", F.lit("*")), F.lit("*")
    group = (F.when(F.col("_rows") >= LEAST_GROUP, own)
             .when(F.col("_lang_rows") >= LEAST_GROUP, of_lang).otherwise(of_all))
    groups = materialize(sizes.join(by_lang, "_lang").select("_lang", "_source", group.alias("_group")), "groups")
    # A row counts in every estimate that its source, language or table needs.
    members = groups.select("_lang", "_source", F.explode(F.array(own, of_lang, of_all)).alias("_group")) \
        .join(groups.select("_group").distinct(), "_group", "left_semi")
    vectors = materialize(_join_groups(passed, members, ["_lang", "_source"]).select("_group", "_salt", *FEATURES), "vectors")
    enough = vectors.groupBy("_group").count().where(F.col("count") >= LEAST_GROUP // 4).select("_group")
    estimates = covariance_estimates(_join_groups(vectors, enough, ["_group"]), ["_group"])

    limit = chi_square_quantile(1 - REJECTED_SHARE, len(FEATURES))
    named = groups.join(estimates, "_group", "left")
    judged = _with_distance(rows, named, ["_lang", "_source"])
    distance = F.when(~F.col("_failed"), F.col("distance") / F.col("scale"))
    return (judged.select("row.*", distance.alias("_distance"))
            .withColumn("distance", F.col("_distance"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("_distance") <= limit, F.lit(True)))
            .drop("_distance"))
