"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a target number of words.  Entropy balancing
picks the document rates that meet the target and stay as close as possible
to taking every document once: rates are tilted exponentially in a document's
size, and flatten out at the most copies a document may have.  One multiplier
per source solves the convex dual, found by Newton steps that Spark computes
for all sources at once from a table of document sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.llm.storage import written
from loadsmith.session import read_table

#: Most times a document, and so a source, is taken.
MOST_COPIES = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Slices in which documents of one source and size are numbered.
SLICES = 256
#: A source is balanced when its rates meet its target to this share.
TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Share all words out to the sources: (source, source_size, target).

    ``sizes`` has (source, words).  Sources sorted by code point, null last,
    take the weights in turn.  No target exceeds ``most_copies`` times its
    source; what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").cast("long").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    cap = most_copies * F.col("source_size")
    # Sorted by the level at which a source is full: full sources come first, the rest share what they leave.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / rest
    levels = weighted.withColumn("level", F.when(level * F.col("weight") <= cap, level))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return levels.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def _rate(multiplier, size, most_copies: int):
    """Copies per document: 1 at multiplier 0, exponential in the size, at most ``most_copies``."""
    return most_copies / (1 + (most_copies - 1) * F.exp(-multiplier * size))


def balance(sizes: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Solve for the multiplier of each source: (source, multiplier, mean).

    ``sizes`` has (source, size, n).  A Newton step that leaves the interval
    known to hold the solution is replaced by its middle, so every source
    converges.  Full sources have an infinite multiplier.
    """
    mean = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    full = F.col("target") >= most_copies * F.col("source_size") * (1 - TOLERANCE)
    state = _match(targets, mean).select(
        "source", "target", "mean",
        F.when(full, F.lit(float("inf"))).otherwise(F.lit(0.0)).alias("multiplier"),
        F.lit(-64.0).alias("low"), F.lit(64.0).alias("high"), full.alias("done"),
    )
    state = written(state, "balance")
    while state.where(~F.col("done")).limit(1).count():
        x = F.col("size") / F.col("mean")
        rate = _rate(F.col("multiplier"), x, most_copies)
        words = F.col("size") * F.col("n")
        sums = _match(sizes, state.where(~F.col("done"))).groupBy("source").agg(
            F.sum(words * rate).alias("taken"), F.sum(words * x * rate * (1 - rate / most_copies)).alias("slope")
        )
        error = F.col("taken") - F.col("target")
        low = F.when(error < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(error, F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        met = (F.abs(error) <= TOLERANCE * F.col("target")) | (high - low < 1e-12)
        kept = F.col("done") | F.coalesce(met, F.lit(True))
        state = written(
            _match(state, sums, "left").select(
                "source", "target", "mean", F.when(kept, F.col("multiplier")).otherwise(step).alias("multiplier"),
                F.when(kept, F.col("low")).otherwise(low).alias("low"), F.when(kept, F.col("high")).otherwise(high).alias("high"), kept.alias("done"),
            ),
            "balance",
        )
    return state.select("source", "multiplier", "mean")


def _match(left: DataFrame, right: DataFrame, how: str = "inner", also: tuple[str, ...] = ()) -> DataFrame:
    """Join on source, where null equals null, and on further columns."""
    right = right.withColumnRenamed("source", "_source")
    for column in also:
        right = right.withColumnRenamed(column, f"_{column}")
    on = F.col("source").eqNullSafe(F.col("_source"))
    for column in also:
        on &= F.col(column) == F.col(f"_{column}")
    return left.join(right, on, how).drop("_source", *(f"_{column}" for column in also))


def copies_by_size(sizes: DataFrame, multipliers: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Round the rates: (source, size, n, rate, copies), copies for all n documents together.

    Copies are rounded on a running sum, from the largest size down.  The words
    that a source then misses are made up by one size from each class of sizes
    between two powers of two, so a source ends within a small document of its
    target, and no row holds more than a few dozen sizes.
    """
    rated = _match(sizes, multipliers).where("size > 0")
    rate = F.when(F.col("multiplier") == float("inf"), F.lit(float(most_copies))).otherwise(
        _rate(F.col("multiplier"), F.col("size") / F.col("mean"), most_copies)
    )
    down = Window.partitionBy("source").orderBy(F.col("size").desc())
    total = F.round(F.sum(F.col("n") * F.col("rate")).over(down)).cast("long")
    most = F.lit(most_copies) * F.col("n")
    summed = rated.select("source", "size", "n", rate.alias("rate")).withColumn("total", total)
    copies = F.greatest(F.least(F.col("total") - F.coalesce(F.lag("total").over(down), F.lit(0)), most), F.lit(0))
    rounded = summed.withColumn("copies", copies).drop("total")

    room = F.least("copies", most - F.col("copies"))
    classes = rounded.groupBy("source", F.floor(F.log2("size")).alias("class")).agg(
        F.sum(F.col("size") * (F.col("n") * F.col("rate") - F.col("copies"))).alias("missed"),
        F.max_by(F.struct("size", "n", "copies"), F.struct(room, "size")).alias("entry"),
    )
    listed = classes.groupBy("source").agg(F.sum("missed").alias("missed"), F.reverse(F.array_sort(F.collect_list("entry"))).alias("entries"))
    more = f"cast(least(greatest(round(state.missed / e.size), -e.copies), {most_copies} * e.n - e.copies) as bigint)"
    made_up = F.expr(f"""
        aggregate(entries, named_struct('missed', missed, 'more', cast(array() as array<struct<size: bigint, more: bigint>>)),
            (state, e) -> named_struct('missed', state.missed - e.size * {more},
                'more', concat(state.more, array(named_struct('size', e.size, 'more', {more})))),
            state -> state.more)""")
    extra = listed.select("source", F.inline(made_up))
    return _match(rounded, extra, "left", ("size",)).select("source", "size", "n", "rate", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, key_column: str | None = None) -> DataFrame:
    """How often to take each document so that sources meet their target words.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words
    between white space), ``source_size``, ``target``, ``rate`` (copies before
    rounding), ``copies`` and ``taken`` (copies times size), and with a
    ``key_column``, a whole number that tells rows apart, also ``row_key``.

    A null text has no words; documents without words are taken once, as they
    weigh nothing.  Null is a source of its own, sorted last.  Documents of
    one source and size are equals: the same ones get the extra copy in every
    run, chosen by a hash of their id, and repeated rows may get different
    copies.  Extra columns are ignored; an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    slice_ = F.pmod(F.xxhash64(F.col(id_column)), F.lit(SLICES)).cast("int")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), size.alias("size"), slice_.alias("slice"), *([F.col(key_column).alias("row_key")] if key_column else []))
    docs = written(docs, "document-sizes")
    slices = docs.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    sizes = written(slices.groupBy("source", "size").agg(F.sum("n").alias("n")), "source-sizes")
    targets = written(source_targets(sizes.select("source", (F.col("size") * F.col("n")).alias("words")), weights, most_copies), "source-targets")
    copies = copies_by_size(sizes, balance(sizes, targets, most_copies), most_copies)
    copies = _match(sizes.select("source", "size"), copies, "left", ("size",))
    copies = _match(copies, targets).withColumnsRenamed({"copies": "of_all", "n": "among"})

    before = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "size", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts = _match(starts, copies, "inner", ("size",))
    number = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("doc_id", *(["row_key"] if key_column else []))) - 1
    placed = _match(docs.withColumn("number", number), starts, "inner", ("size", "slice"))
    extra = (F.col("start") + F.col("number") < F.col("of_all") % F.col("among")).cast("long")
    taken = F.coalesce(F.floor(F.col("of_all") / F.col("among")) + extra, F.lit(1)).cast("long")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("rate", F.lit(1.0)).alias("rate"), taken.alias("copies"), (taken * F.col("size")).alias("taken"), *(["row_key"] if key_column else [])
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many words a mix with weighted sources takes from it."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")
