"""Secrets in texts: candidate strings, cleared of false positives by a random forest.

Everything runs as DataFrame expressions and Spark's own decision trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.config import stored

#: At most so many labelled findings are used to fit the forest.
SAMPLE_FINDINGS = 20_000
#: Strings of fewer characters are candidates only where a word before them announces a secret.
LEAST_LENGTH = 8
#: So many of the corpus's most common words are the dictionary; what they cover is not random.
DICTIONARY_WORDS = 4_096
LEAST_WORD_LENGTH = 3

#: Words that announce a secret when they stand before it.
ANNOUNCING = "(?i)(key|token|secret|password|passwd|pwd|credential|auth|bearer|login)"
#: What ordinary words lack: digits, capitals after small letters, and signs of assignment or code.
UNUSUAL = r"\p{N}|\p{Ll}\p{Lu}|[=_$%^&*+~|\\<>{}]|" + ANNOUNCING + r":\p{L}"

FEATURES = (
    "length", "digits", "capitals", "class_changes", "dictionary", "path_marks", "quoted", "distinct_characters", "assigned", "announced_before", "announced_inside",
    "announced_after",
)


def _share(count: Column) -> Column:
    return count / F.length("candidate")


def _letter_groups(text: Column) -> Column:
    """The words inside a text, also those that only a capital or another sign sets apart."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+"), F.lit(0)), F.lower)


def common_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The words that most rows of ``docs`` (text) hold, ties in alphabetical order."""
    long_enough = F.filter(_letter_groups(F.col("text")), lambda word: F.length(word) >= LEAST_WORD_LENGTH)
    words = docs.select(F.explode(F.array_distinct(long_enough)).alias("word")).groupBy("word").count()
    return [row.word for row in words.orderBy(F.desc("count"), "word").limit(count).collect()]


def secret_candidates(docs: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Rows (doc_id, word, candidate, features...) for every string that may be a secret.

    Strings lie between white space. Those of 8 or more characters are candidates if they
    hold what ordinary words lack, such as a digit or a capital after a small letter. After
    an announcement like ``password:`` or ``token =`` every string is one. ``word`` is its
    place among the words of ``docs``' column ``text``, from 0. Null and empty texts have none.
    ``dictionary`` lists ordinary words in lower case, such as ``common_words``.
    """
    words = docs.select("doc_id", F.split("text", r"\s+").alias("words"))

    def with_neighbours(word: Column, place: Column) -> Column:
        def at(step: int) -> Column:
            return F.coalesce(F.get("words", place + step), F.lit(""))

        before = F.concat_ws(" ", at(-2), at(-1))
        announced = F.substring(before, -40, 40).rlike(ANNOUNCING + r"\S*\s?[=:]$") & word.rlike(r"[\p{L}\p{N}]")
        unusual = (F.length(word) >= LEAST_LENGTH) & word.rlike(UNUSUAL)
        return F.when(unusual | announced, F.struct(place.alias("word"), word.alias("candidate"), before.alias("before"), at(1).alias("after")))

    found = words.select("doc_id", F.explode(F.array_compact(F.transform("words", with_neighbours))).alias("found")).select("doc_id", "found.*")
    covered = F.aggregate(
        _letter_groups(F.col("candidate")), F.lit(0), lambda length, word: length + F.when(word.isin(list(dictionary)), F.length(word)).otherwise(0)
    )
    measures = {
        "length": F.length("candidate"),
        "digits": _share(F.regexp_count("candidate", F.lit("[0-9]"))),
        "capitals": _share(F.regexp_count("candidate", F.lit("[A-Z]"))),
        "class_changes": _share(F.regexp_count("candidate", F.lit("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"))),
        "dictionary": _share(covered),
        "path_marks": _share(F.regexp_count("candidate", F.lit("[/\\\\.@:#?&%$*]"))),
        "quoted": F.col("candidate").rlike("^[\"'`]"),
        "distinct_characters": _share(F.size(F.array_distinct(F.split("candidate", "")))),
        "assigned": F.concat("before", "candidate").rlike("[=:][\"' ]*") & ~F.col("candidate").contains("://"),
        "announced_before": F.col("before").rlike(ANNOUNCING),
        "announced_inside": F.col("candidate").rlike(ANNOUNCING),
        "announced_after": F.col("after").rlike(ANNOUNCING),
    }
    return found.select("doc_id", "word", "candidate", *[measures[name].cast("double").alias(name) for name in FEATURES])


def _assembled(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)


def findings_sample(findings: DataFrame) -> DataFrame:
    """A bounded sample of ``findings``, candidates with their features and ``label``, 1 for real secrets.

    It is spread by a hash of the candidates. Findings without a label are left out.
    """
    labelled = findings.where("label IS NOT NULL").select(*FEATURES, F.col("label").cast("double").alias("label"), "candidate")
    return stored(labelled.orderBy(F.xxhash64("candidate"), *FEATURES).limit(SAMPLE_FINDINGS), "findings")


def fit_secret_filter(sample: DataFrame) -> RandomForestClassificationModel:
    """Learn to tell secrets from a sample that holds findings of both kinds."""
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=7).fit(_assembled(sample))


def scan_secrets(docs: DataFrame, findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Rows (doc_id, word, candidate, score, secret) for every candidate in ``docs`` (doc_id, text).

    ``score`` is the forest's probability, learned from the labelled ``findings``, that the
    candidate is a secret; ``secret`` says whether it is 0.5 or more. ``dictionary`` is the one
    that the findings' features were measured with. Other columns of ``docs`` are ignored. Findings of one kind can't teach a difference: every candidate then
    scores 1 if all of them are secrets, and 0 if none is or there are no findings.
    """
    sample, candidates = findings_sample(findings), secret_candidates(docs, dictionary)
    least, most = sample.agg(F.min("label"), F.max("label")).first()
    if least == most:
        scored = candidates.withColumn("score", F.lit(least or 0.0))
    else:
        scored = fit_secret_filter(sample).transform(_assembled(candidates)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "word", "candidate", "score").withColumn("secret", F.col("score") >= 0.5)
