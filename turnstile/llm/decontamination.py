"""Documents that hold passages of a benchmark, found with DataFrame functions only.

A passage counts when a window as long as the benchmark item holds
``SIMILARITY`` of the item's word shingles, weighted by their letters, in any
order. Such a window can't lack all of an item's rarest shingles that together
weigh more than the rest may be missing, so these lead to the places worth a
look. Around them, the windows that hold enough of the item's shingles are
fingerprinted with SimHash over their words. A fingerprint is cut into more
blocks than the Hamming radius, so two fingerprints within the radius agree in
at least one; windows that do are compared with the item's fingerprint, and exact
comparison of the shingles confirms them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.tables import stored
from turnstile.sources.parquet import read_table

SIMILARITY = 0.8
SHINGLE_WORDS = 5

# Fingerprints have BLOCKS x BLOCK_BITS bits. A window that lacks a fifth of an
# item's words differs in about 13 bits, with a standard deviation of 3, an
# unrelated one in about 31.
BLOCKS = 31
BLOCK_BITS = 2
RADIUS = 25


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(tokens: str, size: int) -> Column:
    """A hash per run of ``size`` words of the array column ``tokens``, in order."""
    run = ", ".join(f"{tokens}[i + {k}]" for k in range(size))
    return F.expr(f"if(size({tokens}) < {size}, array(), "
                  f"transform(sequence(0, size({tokens}) - {size}), i -> xxhash64({run})))")


def fingerprint(tokens: str) -> Column:
    """SimHash of the words of an array column: a bit is set where most word hashes have it."""
    return F.expr(f"""aggregate(transform(sequence(0, {BLOCKS * BLOCK_BITS - 1}), bit ->
        if(aggregate(transform({tokens}, word -> xxhash64(word)), 0,
                     (sum, hash) -> sum + 2 * cast(shiftright(hash, bit) & 1 as int) - 1) > 0,
           shiftleft(1L, bit), 0L)), 0L, (bits, one) -> bits | one)""")


def _blocks(bits: str) -> Column:
    """The numbered blocks of a fingerprint."""
    return F.expr(f"transform(sequence(0, {BLOCKS - 1}), k -> "
                  f"k * {1 << BLOCK_BITS} + cast(shiftright({bits}, k * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} as int))")


def _runs(tokens: str, size: str) -> str:
    """The runs of ``size`` words of an array, as strings in order."""
    return (f"if(size({tokens}) < {size}, array(), transform(sequence(0, size({tokens}) - {size}), "
            f"i -> array_join(slice({tokens}, i + 1, {size}), ' ')))")


def _weight(strings: str) -> str:
    return f"aggregate({strings}, 0, (sum, run) -> sum + length(run))"


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with at least one word: item (a number), item_id, n_words, shingle_words, runs (distinct
    shingles as text), weight (their letters) and fingerprint."""
    tokens = benchmark.select("item_id", words(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0).distinct()
    size = F.least(F.size("tokens"), F.lit(SHINGLE_WORDS)).alias("shingle_words")
    return (tokens.select("item_id", "tokens", F.size("tokens").alias("n_words"), size)
            .withColumn("runs", F.array_distinct(F.expr(_runs("tokens", "shingle_words"))))
            .select(F.monotonically_increasing_id().alias("item"), "item_id", "n_words", "shingle_words", "runs", "tokens",
                    F.expr(_weight("runs")).alias("weight"), fingerprint("tokens").alias("fingerprint")))


def _rare_shingles(items: DataFrame, sizes: list[int], similarity: float) -> DataFrame:
    """Each item's shingles that the fewest items have, until a passage can't lack them all: shingle, item, n_words, shingle_words."""
    parts = [items.filter(F.col("shingle_words") == size)
             .select("item", "n_words", "shingle_words", "weight", F.posexplode(shingles("tokens", size)).alias("at", "shingle"),
                     F.expr(f"length(array_join(slice(tokens, at + 1, {size}), ' '))").alias("own")) for size in sizes]
    every = reduce(DataFrame.unionByName, parts).drop("at").distinct()
    common = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    before = Window.partitionBy("item").orderBy("items", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    return (every.join(common, "shingle").withColumn("before", F.coalesce(F.sum("own").over(before), F.lit(0)))
            .filter(F.col("before") <= (1 - similarity) * F.col("weight") + 1e-6)
            .select("shingle", "item", "n_words", "shingle_words"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The benchmark passages that documents hold.

    Returns one row per document and item: doc_id, item_id, start_word and
    n_words of the most similar window, and similarity, the weighted share of
    the item's shingles found in it. An item with fewer words than a shingle
    is one shingle. NULL, empty and wordless texts and items match nothing;
    repeated rows are reported once. Columns other than doc_id, item_id and
    text are ignored.
    """
    items = stored(benchmark_items(benchmark), "benchmark-items")
    # At most SHINGLE_WORDS different numbers.
    sizes = sorted(r.shingle_words for r in items.select("shingle_words").distinct().collect()) or [SHINGLE_WORDS]
    rare = stored(_rare_shingles(items, sizes, similarity), "benchmark-shingles")

    tokens = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    runs = F.concat(*[F.transform(shingles("tokens", size), lambda shingle, at: F.struct(at.alias("at"), shingle.alias("shingle")))
                      for size in sizes]) if len(sizes) > 1 else None
    found = (tokens.select("doc_id", F.posexplode(shingles("tokens", sizes[0])).alias("at", "shingle")) if runs is None
             else tokens.select("doc_id", F.inline(runs)))
    # A window with the shingle starts here at the earliest, and ends within two items' length.
    start = F.greatest(F.col("at") - F.col("n_words") + F.col("shingle_words"), F.lit(0)).alias("start")
    upwards = Window.partitionBy("doc_id", "item").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(upwards) > F.col("n_words"), F.lit(True)).cast("int")
    places = (found.join(rare, "shingle").select("doc_id", start, "item", "n_words").withColumn("apart", apart)
              .withColumn("place", F.sum("apart").over(upwards)).groupBy("doc_id", "item", "n_words", "place")
              .agg(F.min("start").alias("start"), (F.max("start") - F.min("start") + 2 * F.col("n_words")).alias("size")))
    # Stored, so that Spark knows their size before it plans the join, and shuffles the texts only if they are many.
    grouped = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "item", "size")).alias("places")),
                     "benchmark-places")
    held = (docs.select("doc_id", "text").join(grouped, "doc_id")
            .select("doc_id", words(F.col("text")).alias("tokens"), "places"))
    near = held.select("doc_id", F.explode(F.expr(
        "transform(places, p -> struct(p.start as start, p.item as item, slice(tokens, p.start + 1, p.size) as near))"
    )).alias("p")).select("doc_id", "p.*")

    # A window can start at its first shingle of the item without losing any.
    own = near.join(items.drop("tokens"), "item").withColumn(
        "letters", F.expr(f"transform({_runs('near', 'shingle_words')}, run -> if(array_contains(runs, run), length(run), 0))"))
    enough = F.expr(f"""filter(sequence(0, greatest(size(letters), 1) - 1), i -> letters[i] > 0 and aggregate(
        slice(letters, i + 1, n_words - shingle_words + 1), 0, (sum, own) -> sum + own) >= {similarity} * weight)""")
    windows = (own.withColumn("i", F.explode(enough)).drop("letters")
               .select("*", (F.col("start") + F.col("i")).alias("first"), F.expr("slice(near, i + 1, n_words)").alias("held"))
               .drop("near", "start").withColumnRenamed("first", "start")
               # Exploded, since Spark would put a plain column's expression into each place that uses it.
               .withColumn("window_bits", F.explode(F.array(fingerprint("held")))))
    candidates = windows.filter(F.arrays_overlap(_blocks("window_bits"), _blocks("fingerprint"))
                                & (F.bit_count(F.col("window_bits").bitwiseXOR(F.col("fingerprint"))) <= RADIUS))
    shared = F.expr(f"{_weight('array_intersect(runs, ' + _runs('held', 'shingle_words') + ')')} / weight")
    weighed = candidates.withColumn("similarity", shared).filter(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words"))
    return (weighed.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).cast("long").alias("start_word"),
                    F.col("best.n_words").cast("long").alias("n_words"), "best.similarity"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """:func:`benchmark_passages` of the whole ``documents`` and ``benchmark`` tables of ``base``."""
    return benchmark_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
