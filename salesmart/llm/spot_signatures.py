"""Document fingerprints from spot signatures.

Running text is full of common words; menus, headers and other frames are not. A signature is
a common word with the next content words behind it, so the set of a text's signatures stands
for its prose and hardly notices changes around it. Sets are compared by their Jaccard
likeness, which can't exceed the ratio of their sizes: pairs from size classes too far apart
for a wanted likeness are ruled out unseen.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "be", "by", "on", "are", "this", "it", "from", "at", "as", "a", "an",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "zu", "ein", "eine", "nicht", "auf", "für", "im", "dem", "des", "sich",
    "le", "la", "les", "et", "est", "un", "une", "dans", "que", "qui", "pour", "par", "sur", "pas", "avec", "du", "de", "au", "en",
    "el", "los", "las", "y", "es", "una", "por", "con", "no", "se", "su", "lo", "del", "al", "como", "más",
)
CHAIN = 2  # content words behind an anchor
BARE = 6  # after so many content words in a row, each further one is an anchor itself


def signatures(text: Column) -> Column:
    """The set of a text's signatures as sorted numbers; null counts as an empty text.

    Case and punctuation make no difference. A text without a full chain has its words as
    signatures instead, so that short texts and lists can be told apart too; without any
    word the set is empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _each(words, lambda w: _each(
        F.filter(F.transform(w, lambda _, i: i), lambda i: ~F.get(w, i).isin(*ANCHORS)),
        lambda content: _each(_chains(w, content), lambda found: F.array_sort(F.array_distinct(
            F.when(F.size(found) > 0, found).otherwise(F.transform(w, lambda x: _short(F.xxhash64(x)))))))))


def _each(value: Column, use) -> Column:
    """Names a value inside an expression, so that it is worked out once."""
    return F.transform(F.array(value), use)[0]


def _chains(words: Column, content: Column) -> Column:
    """Hashes of the chains; ``content`` has the places of the content words.

    A chain starts behind a common word. Tables and lists have none for long; there every
    word starts one, so that such parts of a text count as well."""
    begins = F.filter(F.transform(content, lambda at, k: F.struct(at.alias("at"), k.alias("k"))), lambda x: (
        (x["k"] + CHAIN <= F.size(content)) & (
            (x["at"] > F.when(x["k"] > 0, F.get(content, x["k"] - 1) + 1).otherwise(0))
            | F.when(x["k"] >= BARE, F.get(content, x["k"] - BARE) == x["at"] - BARE).otherwise(False))))
    return F.transform(begins, lambda x: _short(F.xxhash64(
        F.get(words, x["at"] - 1), *(F.get(words, F.get(content, x["k"] + n)) for n in range(CHAIN)))))


def _short(mark: Column) -> Column:
    return F.shiftrightunsigned(mark, 24)


def fingerprint(signs: Column) -> Column:
    """A set of signatures as text: hexadecimal numbers, ascending."""
    return F.array_join(F.transform(signs, lambda s: F.lower(F.hex(s))), " ")


def size_class(signs: Column, least: float = 0.8) -> Column:
    """Sets can only reach the likeness ``least`` within a class or between neighbours."""
    return F.floor(F.log(F.greatest(F.size(signs), F.lit(1)).cast("double")) / -log(least))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two sets of signatures, 0 to 1; two empty sets are alike.

    With ``least`` above 0, sets whose size classes rule out that likeness get 0 without
    being compared.
    """
    shared = F.size(F.array_intersect(a, b))
    exact = F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
    return exact if least <= 0 else F.when(F.abs(size_class(a, least) - size_class(b, least)) > 1, 0.0).otherwise(exact)


def compare_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints a text column and others of the same row, and compares them.

    Adds ``fingerprint``, and for each item (name, column) of ``others`` its fingerprint as
    ``<name>_fingerprint`` and its likeness to the text as ``near_<name>``. The compared
    columns are dropped, all rows and further columns stay; columns of the new names are replaced.
    """
    sets = [F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), signatures(F.col(text)).alias("own")]
    signed = rows.select(*sets, *(signatures(F.col(column)).alias(f"set{i}") for i, column in enumerate(others.values())))
    new = {"fingerprint": fingerprint(F.col("own"))}
    new |= {f"{name}_fingerprint": fingerprint(F.col(f"set{i}")) for i, name in enumerate(others)}
    new |= {f"near_{name}": likeness(F.col("own"), F.col(f"set{i}")).cast("double") for i, name in enumerate(others)}
    kept = [c for c in rows.columns if c not in (text, *others.values(), *new)]
    return signed.select(*(F.col(f"row.`{c}`") for c in kept), *(value.alias(name) for name, value in new.items()))
