"""Quality rules: fixed limits, and robust outlier tests per language and source.

Each text gives a short vector of transformed statistics. Documents of one language and
source are alike in these, so their typical vector and spread are estimated by the minimum
covariance determinant: the estimate is repeated on the part of the rows nearest to it, so
that the outliers have no say in what is normal, and at last on all rows that are not far
from it, so that rare but ordinary values count too. Texts too far from it are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.small_tables import join_small
from salesmart.session import state_root

SPACE = r"[\x20\x09-\x0D]"
FEATURES = ("length", "word_size", "symbols", "repeats")
CORE = 0.75  # part of the rows that the estimates rest on
STEPS = 3
LEAST_ROWS = 200  # smaller groups are judged by the estimate for their language or for all
# Median, 97.5 % and 99.9 % points of the chi-squared distribution with four degrees. Rows up to
# the second make the last estimate, rows beyond the third are rejected.
MEDIAN_SQUARE, WITHIN, LIMIT = 3.357, 11.143, 18.467
# Least spread of a feature, so that a constant one can't reject all else. Ordinary texts spread by
# about 0.02 in symbols and 0.07 in repeats, but in one of 50 words a single symbol weighs 0.14 and
# a phrase said twice 0.35: three times the floors, so that both together still pass.
FLOOR = (0.1, 0.02, 0.05, 0.12)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    Words end at ASCII white space. A line counts as repeated if it has a word and equals an
    earlier one. Repeated words are those inside any three-word window that the text holds
    twice or more; windows are compared by their 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select("doc_id", "lang", "source", text.alias("t")).select(
        "doc_id", "lang", "source",
        F.filter(F.split("t", SPACE + "+"), lambda w: w != "").alias("words"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.when(F.instr("t", "\n") > 0, F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0).cast("long").alias("n_dup_lines"))
    hashed = read.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.slice("words", 1, F.size("words") - 2),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"))
    return hashed.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_covered("windows")).cast("long")).drop("windows")


def _covered(windows: str) -> Column:
    """How many words stand in windows that occur more than once: such windows are found side
    by side once sorted, and each adds the words up to the next one, three at most."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda all_, k: F.coalesce(F.get(all_, k)["h"] == F.get(all_, k + 1)["h"], F.lit(False))
    repeated = lambda all_: F.filter(all_, lambda x, k: same(all_, k) | (F.when(k > 0, same(all_, k - 1)).otherwise(False)))
    places = lambda all_: F.array_sort(F.transform(repeated(all_), lambda x: x["i"]))
    steps = lambda at: F.aggregate(at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda so_far, i: F.struct(
        i.alias("last"), (so_far["n"] + F.least(F.lit(3), i - so_far["last"])).alias("n")), lambda end: end["n"])
    # A one-element array names a value, so that it is worked out once.
    return F.transform(F.array(placed), lambda all_: F.transform(F.array(places(all_)), steps)[0])[0]


def _vectors(statistics: DataFrame) -> DataFrame:
    """Adds the features: logarithms and square roots that make ordinary texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return statistics.withColumns({
        "length": F.log1p("n_words"),
        "word_size": F.log1p(F.col("word_chars") / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "repeats": F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words),
    })


def _spread(rows: DataFrame, where: Column) -> DataFrame:
    """Mean and Cholesky factor of the features' covariance per group, over some of its rows."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    kept = lambda i: F.when(where, F.col(FEATURES[i]))
    sums = rows.groupBy("group").agg(
        *(F.avg(kept(i)).alias(f"m{i}") for i in range(len(FEATURES))),
        *(F.covar_pop(kept(i), kept(j)).alias(f"c{i}{j}") for i, j in pairs))
    for i, j in pairs:  # one column after the other; the table has a row per group
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        sums = sums.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOOR[i] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    return sums.select(F.col("group").alias("g"), *(f"m{i}" for i in range(len(FEATURES))), *(f"l{i}{j}" for i, j in pairs))


def _with_distance(rows: DataFrame, estimate: DataFrame, into: str = "square") -> DataFrame:
    """Adds the squared Mahalanobis distance from the group's estimate."""
    joined = join_small(rows, estimate, F.col("group") == F.col("g"))
    parts: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * parts[k] for k in range(i)), F.lit(0.0))
        parts.append(rest / F.col(f"l{i}{i}"))
    return joined.withColumn(into, sum((p * p for p in parts), F.lit(0.0))).select(*rows.columns, into)


def with_verdicts(statistics: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``.

    The estimates come from rows that pass the fixed limits. A group is a language and
    source; groups under LEAST_ROWS rows join the others of their language, and small
    languages form one group. Null languages and sources count as values of their own.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = _vectors(statistics).withColumn("base_failed", failed)
    name = lambda *parts: F.to_json(F.array(*parts))
    sizes = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = sizes.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("all_n"))
    groups = sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("n") >= LEAST_ROWS, name("lang", "source")).when(F.col("all_n") >= LEAST_ROWS, name("lang")).otherwise("").alias("group")).checkpoint()
    passed = join_small(rows.where("not base_failed"), groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))).drop("_lang", "_source")
    middle = passed.groupBy("group").agg(*(F.percentile_approx(f, 0.5, 1000).alias(f"m{i}") for i, f in enumerate(FEATURES)))
    width = join_small(passed, middle.withColumnRenamed("group", "g").checkpoint(), F.col("group") == F.col("g")).groupBy("g").agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(len(FEATURES))),
        *(F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(f) - F.col(f"m{i}")), 0.5, 1000), F.lit(FLOOR[i])).alias(f"l{i}{i}") for i, f in enumerate(FEATURES)))
    estimate = width.withColumns({f"l{i}{j}": F.lit(0.0) for i in range(len(FEATURES)) for j in range(i)}).checkpoint()
    scale = F.greatest(F.percentile_approx("square", 0.5, 1000) / MEDIAN_SQUARE, F.lit(1.0))
    for reach in [F.percentile_approx("square", CORE, 1000)] * STEPS + [WITHIN * scale]:
        far = _with_distance(passed, estimate)
        edge = far.groupBy("group").agg(reach.alias("edge")).withColumnRenamed("group", "h").checkpoint()
        estimate = _spread(join_small(far, edge, F.col("group") == F.col("h")), F.col("square") <= F.col("edge")).checkpoint()
    far = _with_distance(passed, estimate)
    limits = far.groupBy(F.col("group").alias("h")).agg((LIMIT * scale).alias("limit")).checkpoint()
    judged = join_small(far, limits, F.col("group") == F.col("h")).withColumn("kept", F.col("square") <= F.col("limit"))
    columns = [*statistics.columns, "base_failed"]
    return judged.select(*columns, "kept").unionByName(rows.where("base_failed").select(*columns).withColumn("kept", F.lit(False)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdicts for all rows of ``docs`` (doc_id, text, lang, source).

    Null texts have no words and fail the fixed limits. Repeated rows are judged alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    state_root(docs.sparkSession)
    return with_verdicts(text_statistics(docs).checkpoint())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet")).drop("lang", "source")
