"""How the sources of a language differ in their words.

Spark's CountVectorizer turns every document into an exact sparse vector of
term counts.  Each term carries its language, so that one fit learns the
vocabulary of every language, and ``minDF`` counts documents of that language.
The vectors are summed per source, and only terms that occur are kept: what
absent terms add to the distance of two sources follows from their number.

The distance of two rates p and q is (p - q)^2 / (p + q), rounded down, with
rates in billionths.  All of it is integer arithmetic, so results don't depend
on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.llm.storage import written
from loadsmith.llm.word_hashes import ALPHANUMERIC, text_runs
from loadsmith.session import new_scratch, read_table

#: Documents of a language that a term has to occur in.
MIN_DOCS = 10
#: Terms listed for each source.
TOP = 10
#: Rates are whole numbers of this part of all terms; every count is raised by ``PRIOR``.
UNIT, PRIOR = 1_000_000_000, 2
#: The largest vocabulary that CountVectorizer can be asked for: no term is left out.
ALL_TERMS = 2**31 - 1
#: What each byte of a text becomes: terms are runs of letters A-Z, in lower case, and of characters beyond ASCII.
_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in a group, in parts of ``UNIT``; decimals hold counts of any table."""
    share = (count + PRIOR).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + _div(share, F.greatest(total + PRIOR * terms, F.lit(1)).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def _tagged_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each text, each followed by a space and the text's language."""
    for batch in batches:
        for a, b, data, offsets in text_runs(batch.column(0)):
            ends = pa.py_buffer((offsets - offsets[0]).astype(np.int32))
            letters = pa.StringArray.from_buffers(b - a, ends, pa.py_buffer(_LETTERS[data]))
            split = pc.ascii_split_whitespace(letters)
            of, words = pc.list_parent_indices(split), split.flatten()
            some = pc.not_equal(words, "")
            of, words = of.filter(some), words.filter(some)
            tagged = pc.binary_join_element_wise(words, batch.column(1).slice(a, b - a).take(of), " ")
            first = np.searchsorted(of.to_numpy(), np.arange(b - a + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(2).slice(a, b - a), pa.ListArray.from_arrays(pa.array(first), tagged)], ["source", "terms"])


def _term_counts(rows: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept term by source (source, term_no, n), and the terms (term_no, lang, term)."""
    terms = rows.select("text", "lang", "source").mapInArrow(_tagged_terms, "source string, terms array<string>")
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs, vocabSize=ALL_TERMS).fit(terms)
    path = new_scratch(rows.sparkSession, "term-vocabulary")
    model.save(path)
    tag = F.split("tagged", " ", 2)
    vocabulary = rows.sparkSession.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("term_no", "tagged"))
    vocabulary = written(vocabulary.select("term_no", tag[1].alias("lang"), tag[0].alias("term")), "terms")
    vectors = model.transform(terms).select("source", F.unwrap_udt("counts").alias("v"))
    counts = vectors.select("source", F.inline(F.arrays_zip(F.col("v.indices").alias("term_no"), F.col("v.values").cast("array<long>").alias("n"))))
    return counts.groupBy("source", "term_no").agg(F.sum("n").alias("n")), vocabulary


def _pair_values(groups: DataFrame, rates: DataFrame) -> DataFrame:
    """Distance of every two sources of a language over all its terms: (lang, a, b, value), a before b.

    It starts from two groups without any term.  Each group's own terms change
    that, against the other group's rate of absent terms; equal rates are
    evaluated once.  Terms that both groups hold are then set right.
    """
    near = groups.select("lang", F.col("source").alias("a"), F.col("absent").alias("p0"), "terms")
    far = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("q0"))
    p, q, p0, q0 = map(F.col, ("p", "q", "p0", "q0"))
    none = near.join(far, "lang").where("a < b").select("lang", "a", "b", (F.col("terms") * _gap(p0, q0)).alias("value"))

    alike = rates.groupBy("lang", F.col("source").alias("a"), "p", F.col("absent").alias("p0")).agg(F.count("*").alias("times"))
    own = alike.join(far, "lang").where("a != b")
    own = own.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("times") * (_gap(p, q0) - _gap(p0, q0))).alias("value"))

    one = rates.select("lang", "term_no", F.col("source").alias("a"), "p", F.col("absent").alias("p0"))
    other = rates.select("term_no", F.col("source").alias("b"), F.col("p").alias("q"), F.col("absent").alias("q0"))
    both = one.join(other, "term_no").where("a < b")
    both = both.select("lang", "a", "b", (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)).alias("value"))
    return none.union(own).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """Compare each source of a language with the others, and list the terms that mark it.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` has a row
    for each other source of the language, the most distant first; part
    ``term`` has the up to ``top`` terms that the source uses more than its
    language does, by their share of the distance.  Ties go by name.

    Null texts, languages and sources count as empty ones.  A source without
    terms is still compared; in a language without any kept term all distances
    are 0.  Repeated rows count as often as they occur, extra columns are
    ignored, and an empty table gives an empty result.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts, vocabulary = _term_counts(rows, min_docs)
    counts = written(counts.join(vocabulary.select("term_no", "lang"), "term_no"), "term-counts")

    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left")
    total, terms = F.coalesce("total", F.lit(0)), F.coalesce("terms", F.lit(0))
    groups = written(groups.select("lang", "source", total.alias("total"), terms.alias("terms"), _rate(F.lit(0), total, terms).alias("absent")), "sources")
    rates = counts.join(groups, ["lang", "source"]).select("lang", "source", "term_no", "n", "absent", _rate(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    rates = written(rates, "term-rates")

    pairs = _pair_values(groups, rates)
    sides = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", "value", F.inline(sides)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.max("terms").alias("terms"))
    overall = rates.groupBy("lang", "term_no").agg(F.sum("n").alias("lang_n")).join(langs, "lang")
    overall = overall.select("term_no", _rate(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    marked = rates.join(overall, "term_no").where("p > q").select("lang", "source", "term_no", _gap(F.col("p"), F.col("q")).alias("value"))
    # Ties are kept here, so that only the terms that may be listed need their names.
    leading = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    marked = marked.withColumn("place", leading).where(F.col("place") <= top).drop("place").join(vocabulary.select("term_no", "term"), "term_no")
    marked = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.union(marked).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language of the documents, and each source's marking terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
