"""Rules for document quality, from each text and from how often a host repeats its lines.

Menus, notices and other boilerplate are lines that many documents of one host
share. Lines are normalised and hashed, documents are counted by host and line,
and lines above the host's limit are taken out. A document that loses most of its
words with them is rejected. Rules on the text alone come first: too few words, or
too many words in passages that the text itself repeats.

Everything is DataFrame expressions. Texts stay where they are read; only hashes
and counts are shuffled, and counted on the map side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.line_runs import _let

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
#: Words in a passage whose repetition within a text counts.
PASSAGE = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in passages of ``PASSAGE`` words that occur twice or more in ``words``."""

    def passages(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - PASSAGE + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, PASSAGE)))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at"))))

        def shared(rows: Column) -> Column:
            def has_equal(row: Column, i: Column) -> Column:
                before = (i > 0) & (F.get(rows, i - 1)["hash"] == row["hash"])
                return before | F.coalesce(F.get(rows, i + 1)["hash"] == row["hash"], F.lit(False))

            return F.array_sort(F.transform(F.filter(rows, has_equal), lambda row: row["at"]))

        def union(places: Column) -> Column:
            # Each passage adds what lies before the next one starts.
            steps = F.transform(places, lambda at, i: F.least(F.lit(PASSAGE), F.coalesce(F.get(places, i + 1) - at, F.lit(PASSAGE))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return _let(_let(ordered, shared), union)

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < PASSAGE, 0).otherwise(_let(_let(hashed, passages), counted)).cast("bigint")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add what the rules on single texts need; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words``.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, WHITE_SPACE, "") != "")
    return (
        docs.withColumn("__words", _words(text))
        .withColumn("__filled", filled)
        .withColumn("n_words", F.size("__words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("bigint"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("__filled") - F.size(F.array_distinct("__filled"))).cast("bigint"))
        .withColumn("n_repeat_words", repeated_words(F.col("__words")))
        .drop("__words", "__filled")
    )


def host_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``(doc_id, version, host, line, words)``: each distinct line of each text and its words there.

    Lines are compared in lower case, with digits as one and white space evened out;
    lines without a word are left out. Documents without a host share one.
    """
    evened = F.transform(
        F.split(F.lower("text"), "\n"), lambda line: F.trim(F.regexp_replace(F.regexp_replace(line, WHITE_SPACE, " "), r"\d+", "0"))
    )
    hashed = F.transform(
        F.filter(evened, lambda line: line != ""),
        lambda line: F.struct(F.xxhash64(line).alias("line"), (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words")),
    )
    return (
        docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.col(host), F.lit("")).alias("host"), F.explode(hashed).alias("__line"))
        .groupBy("doc_id", "version", "host", "__line.line")
        .agg(F.sum("__line.words").alias("words"))
    )


def common_line_words(docs: DataFrame, host: str = "source", share: float = 0.05, least: int = 20) -> DataFrame:
    """``(doc_id, version, n_common_words)``: words in lines that too many documents of the host have.

    That is more than ``share`` of the host's documents, and more than ``least``.
    """
    lines = host_lines(docs, host)
    sizes = docs.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(F.count(F.lit(1)).alias("__documents"))
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("__with_line")).filter(F.col("__with_line") > least)
    common = counts.join(sizes, "host").filter(F.col("__with_line") > share * F.col("__documents")).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("doc_id", "version").agg(F.sum("words").alias("n_common_words"))


def judge(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    share: float = 0.05,
    least: int = 20,
    min_left: float = 0.5,
) -> DataFrame:
    """One row for each document: its measures and whether it is kept.

    ``base_failed`` if the text has fewer than ``min_words`` words or more than
    ``max_repeated_percent`` of them in passages it repeats. ``n_common_words`` lie in lines
    that the host repeats across documents, see ``common_line_words``. ``kept`` if
    the base rules hold and without these lines at least ``min_words`` words and
    ``min_left`` of all words are left. Null texts count as empty. A row without
    ``doc_id`` is judged by its text alone; repeated rows are judged alike.
    """
    common = common_line_words(docs, host, share, least).withColumnRenamed("doc_id", "__doc").withColumnRenamed("version", "__version")
    measured = text_measures(docs.select("doc_id", "text", F.xxhash64("text").alias("__own"))).drop("text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (
        measured.join(common, (F.col("__doc") == F.col("doc_id")) & (F.col("__version") == F.col("__own")), "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_words) & (left >= min_left * F.col("n_words")))
        .drop("__own", "__doc", "__version")
    )
