"""Finding benchmark passages in a corpus by winnowing.

Of every seven neighbouring runs of seven words the one with the least hash is a text's fingerprint.
Two texts that share 13 words in a row therefore share a fingerprint there. The fingerprints of corpus
and benchmark are joined, and each hit is extended along its diagonal: the benchmark item is laid over
the document at that offset and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import DOCUMENT_KEY, join_documents, keyed, read_corpus_table, staged
from ledgerline.llm.text_arrays import with_run_hashes, with_sliding

WINDOW = 13  # words in a row that count as a shared passage
RUN = 7  # words of a fingerprint; WINDOW - RUN + 1 neighbouring runs share one
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
POSITION_BITS = 30
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: str = "text") -> Column:
    """A hash of each word of a text. Words are ASCII letters and digits and all other characters
    beyond ASCII; only A to Z are lower-cased. Null has no words."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), "")

    def hashed(word: Column) -> Column:
        ascii_only = F.length(word) == F.octet_length(word)
        return F.xxhash64(F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, CAPITALS, SMALL)))

    return F.transform(words, hashed)


def with_fingerprints(df: DataFrame, hashes: str, output: str) -> DataFrame:
    """``df`` with the winnowed fingerprints of ``hashes``: 34 bits of a run's hash, then its position.

    As the position is in the low bits, the leftmost of equal runs is chosen, in any text alike.
    """
    df = with_run_hashes(df, hashes, RUN, "_runs")
    df = df.withColumn(output, F.transform("_runs", lambda run, i: F.shiftleft(run, POSITION_BITS).bitwiseOR(i))).drop("_runs")
    df = with_sliding(df, output, WINDOW - RUN + 1, F.least, output)
    return df.withColumn(output, F.array_distinct(output))


def _exploded(df: DataFrame, fingerprints: str, position: str) -> DataFrame:
    # The outer form keeps the optimizer from copying the array's expression into a filter.
    return (df.withColumn("_value", F.explode_outer(fingerprints)).where("_value is not null").drop(fingerprints)
            .withColumns({"run": F.shiftright("_value", POSITION_BITS),
                          position: F.col("_value").bitwiseAND((1 << POSITION_BITS) - 1).cast("int")}).drop("_value"))


def _extended(docs: DataFrame, items: DataFrame, hits: DataFrame) -> DataFrame:
    """Document positions that an item covers with at least ``WINDOW`` equal words, for each diagonal."""
    hit_docs = join_documents(docs, hits.select(*DOCUMENT_KEY).distinct(), "left_semi").select(
        *DOCUMENT_KEY, "text").distinct().withColumn("hashes", word_hashes()).drop("text")
    laid = join_documents(hits, hit_docs, "inner").join(items.select("item_key", "item_hashes", "item_id"), "item_key")
    laid = laid.select(*DOCUMENT_KEY, "item_id", "diagonal", F.transform(
        "item_hashes", lambda word, i: F.coalesce(word == F.get("hashes", F.col("diagonal") + i), F.lit(False))).alias("equal"))
    laid = with_sliding(laid, "equal", WINDOW, lambda a, b: a & b, "full")
    starts = F.filter(F.transform("full", lambda whole, i: F.when(whole, F.col("diagonal") + i)), lambda i: i.isNotNull())
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + F.lit(WINDOW - 1)))))
    return laid.select(*DOCUMENT_KEY, "item_id", covered.alias("covered"))


def _short_items(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Document positions covered by whole items of ``length`` words, which is less than a window."""
    whole = with_run_hashes(items.where(F.size("item_hashes") == length), "item_hashes", length, "runs")
    whole = staged(whole.select("item_id", F.get("runs", F.lit(0)).alias("run")), "short-items")
    runs = with_run_hashes(docs.select(*DOCUMENT_KEY, word_hashes().alias("hashes")), "hashes", length, "runs")
    runs = runs.select(*DOCUMENT_KEY, F.posexplode_outer("runs").alias("position", "run")).where("run is not null")
    return runs.join(whole, "run").select(
        *DOCUMENT_KEY, "item_id", F.sequence("position", F.col("position") + F.lit(length - 1)).alias("covered"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``: its key, ``n_words``, ``n_hit`` and the ``items`` found in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. A word is
    hit if it lies in an occurrence of 13 consecutive words of an item, or of a whole item that is
    shorter. Texts that are null or empty have no words and no hits, items without words are passed
    over, and repeated rows are reported alike. ``items`` holds distinct ids as sorted strings.
    """
    docs = keyed(docs.select("doc_id", "text"))
    items = staged(benchmark.select("item_id", "text").distinct().select(
        "item_id", F.xxhash64("item_id", "text").alias("item_key"), word_hashes().alias("item_hashes")), "benchmark")
    hashed = docs.select(*DOCUMENT_KEY, word_hashes().alias("hashes"))
    prints = staged(with_fingerprints(hashed, "hashes", "prints").select(
        *DOCUMENT_KEY, F.size("hashes").cast("long").alias("n_words"), "prints"), "fingerprints")
    item_prints = staged(_exploded(with_fingerprints(items, "item_hashes", "prints").select("item_key", "prints"),
                                   "prints", "item_position"), "benchmark-fingerprints")
    hits = staged(_exploded(prints.select(*DOCUMENT_KEY, "prints"), "prints", "position").join(item_prints, "run").select(
        *DOCUMENT_KEY, "item_key", (F.col("position") - F.col("item_position")).alias("diagonal")).distinct(), "hits")
    found = _extended(docs, items, hits)
    short = items.select(F.size("item_hashes").alias("length")).where(F.col("length").between(1, WINDOW - 1)).distinct()
    for row in short.collect():  # at most twelve lengths
        found = found.unionByName(_short_items(docs, items, row["length"]))
    found = staged(found, "covered").where(F.size("covered") > 0)
    words = (found.select(*DOCUMENT_KEY, F.explode("covered").alias("position")).distinct()
             .groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("n_hit")))
    named = found.groupBy(*DOCUMENT_KEY).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    overlap = staged(join_documents(words, named, "inner"), "overlap")
    return join_documents(prints.drop("prints"), overlap, "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))})


def is_contaminated() -> Column:
    """A twentieth or more of the words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    found = staged(benchmark_overlap(docs, benchmark).where(is_contaminated()).select(*DOCUMENT_KEY).distinct(), "contaminated")
    return join_documents(keyed(docs), found, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    overlap = benchmark_overlap(read_corpus_table(spark, tables_dir, "documents"),
                                read_corpus_table(spark, tables_dir, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          is_contaminated().alias("contaminated"))
