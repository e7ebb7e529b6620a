"""How far the sources of a language differ in the words they use.

Term counts come from single-pass in-memory indexing.  Every task counts terms per
(language, source) in memory until its block is full, then writes the block out as a run
sorted by term and starts the next one.  Runs are dealt to shards by the hash of
(language, term).  Spark's sort merges a shard's runs with a heap, spilling to disk as
needed, and one pass over the merged rows adds up equal terms.

Sources of a language are compared pair by pair over all its kept terms.  Most terms are
absent from most sources, and two sources that both lack a term always differ by the same
amount.  That amount times the number of terms is the start value of a pair; one pass
over the counts then adds corrections for terms that a source has.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import settled, text_slices
from ledgerloom.llm.terms import WORDS, split_terms
from ledgerloom.operators.sizing import MAX_BROADCAST_ROWS, proven_small, spread

# Terms in fewer documents of their language than this are left out.
MIN_DOCUMENTS = 30

# Most overused terms listed per source.
TOP_TERMS = 50

# Shares are in parts of this number; every kept term's count grows by PRIOR first.
SCALE = 1_000_000_000
PRIOR = 5

# Counters a task holds before it writes them out as a run, and rows passed on at a time.
BLOCK_COUNTERS = 400_000
RUN_ROWS = 50_000

# Cells of the tables in which a task sums up corrections.
PAIR_CELLS = 4_000_000

_RUN = "lang string, term string, source string, uses long, documents long"
_TERM = "lang string, term string, uses long, sources array<struct<source:string,uses:long>>"


def term_runs(docs: DataFrame) -> DataFrame:
    """Runs of (lang, term, source, uses, documents), each sorted by language and term."""

    def run(uses: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        parts = []
        for (lang, source), counts in uses.items():
            n = len(counts)
            seen = documents[lang, source]
            parts.append(pa.table({
                "lang": pa.repeat(pa.scalar(lang, pa.string()), n),
                "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                "source": pa.repeat(pa.scalar(source, pa.string()), n),
                "uses": pa.array(list(counts.values()), pa.int64()),
                "documents": pa.array([seen[t] for t in counts], pa.int64())}))
        if parts:
            whole = pa.concat_tables(parts)
            yield from whole.sort_by([("lang", "ascending"), ("term", "ascending")]) \
                .combine_chunks().to_batches(RUN_ROWS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                groups = zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist())
                for group, a, b in zip(groups, offsets, offsets[1:]):
                    terms = split_terms(data[a:b].tobytes(), WORDS)
                    uses[group].update(terms)
                    documents[group].update(set(terms))
                if sum(map(len, uses.values())) >= BLOCK_COUNTERS:
                    yield from run(uses, documents)
                    uses, documents = defaultdict(Counter), defaultdict(Counter)
        yield from run(uses, documents)

    return docs.mapInArrow(index, _RUN)


def merge_runs(runs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Merge runs into (lang, term, uses, sources): every term in enough documents once.

    ``uses`` counts the term in the whole language, ``sources`` in each source that has it.
    """

    def starts(columns: list[pa.Array]) -> np.ndarray:
        """Rows at which any of the columns changes."""
        n = len(columns[0])
        new = np.ones(n, bool)
        if n > 1:
            new[1:] = np.any([np.asarray(pc.not_equal(c.slice(1), c.slice(0, n - 1)))
                              for c in columns], axis=0)
        return np.flatnonzero(new)

    def summed(rows: pa.Table) -> pa.Table:
        """Equal neighbours of (lang, term, source) added up."""
        rows = rows.combine_chunks()
        at = starts([rows[c].combine_chunks() for c in ("lang", "term", "source")])
        picked = rows.select(["lang", "term", "source"]).take(pa.array(at))
        for c in ("uses", "documents"):
            picked = picked.append_column(c, pa.array(np.add.reduceat(rows[c].to_numpy(), at)))
        return picked

    def terms(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        at = starts([rows[c].combine_chunks() for c in ("lang", "term")])
        ends = np.append(at, len(rows)).astype(np.int32)
        sources = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [rows["source"].combine_chunks(), rows["uses"].combine_chunks()], ["source", "uses"]))
        enough = np.add.reduceat(rows["documents"].to_numpy(), at) >= min_documents
        return pa.RecordBatch.from_arrays(
            [rows["lang"].combine_chunks().take(pa.array(at)), rows["term"].combine_chunks().take(pa.array(at)),
             pa.array(np.add.reduceat(rows["uses"].to_numpy(), at)), sources],
            ["lang", "term", "uses", "sources"]).filter(pa.array(enough))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_term = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = summed(rows if open_term is None else pa.concat_tables([open_term, rows]))
            last = int(starts([rows[c].combine_chunks() for c in ("lang", "term")])[-1])
            if last:
                yield terms(rows.slice(0, last))
            open_term = rows.slice(last)  # its other rows may follow in the next batch
        if open_term is not None:
            yield terms(open_term)

    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(merge, _TERM)


def _share(uses: str, total: str) -> str:
    """SQL for a term's smoothed share of all kept terms, in whole parts of ``SCALE``."""
    return f"1 + ({SCALE} * cast({uses} + {PRIOR} as decimal(27, 0))) div {total}"


def _pair_corrections(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): what kept terms add to a pair's start value.

    ``groups`` has (lang, source, total, absent), ``absent`` being the share of a term that
    the source lacks.  A term that both sources have is counted for one order of the pair
    only, any other for the source that has it.
    """
    by_lang = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():
        by_lang[row["lang"]].append((row["source"], int(row["total"]), row["absent"]))
    shared = terms.sparkSession.sparkContext.broadcast(dict(by_lang))

    def flush(lang: str, sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        names = np.array([source for source, _, _ in shared.value[lang]], object)
        for a, row in sums.items():
            b = np.flatnonzero(row)
            if len(b):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(b), pa.string()), pa.array([names[a]] * len(b), pa.string()),
                     pa.array(names[b], pa.string()), pa.array(row[b])],
                    ["lang", "source", "item", "value"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, dict[int, np.ndarray]] = defaultdict(dict)
        for batch in batches:
            languages = batch.column("lang")
            for lang in languages.unique().to_pylist():
                numbers = {source: i for i, (source, _, _) in enumerate(shared.value[lang])}
                absent = np.array([p for _, _, p in shared.value[lang]], np.int64)
                rows = batch.column("sources").filter(pc.equal(languages, lang))
                step = max(PAIR_CELLS // len(absent), 1)
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    term = np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy())
                    flat = part.flatten()
                    source = np.array([numbers[s] for s in flat.field("source").to_pylist()], np.int64)
                    share = np.tile(absent, (len(part), 1))
                    share[term, source] = flat.field("share").to_numpy()
                    has = np.zeros(share.shape, bool)
                    has[term, source] = True
                    for a in np.unique(source).tolist():
                        mine = has[:, a]
                        change = np.abs(share[mine, a, None] - share[mine]) - np.abs(absent[a] - absent)
                        change[:, :a][has[mine, :a]] = 0
                        total = change.sum(axis=0)
                        sums[lang][a] = sums[lang].get(a, 0) + total
                    if len(sums[lang]) * len(absent) > PAIR_CELLS:
                        yield from flush(lang, sums.pop(lang))
        for lang, rows in sums.items():
            yield from flush(lang, rows)

    return terms.select("lang", "sources").mapInArrow(
        correct, "lang string, source string, item string, value long")


def compare_sources(docs: DataFrame) -> DataFrame:
    """Return (lang, source, part, item, value, rank): how each source differs from others.

    Part ``pair`` compares a source with each other source of its language: ``value`` adds up
    how far their shares of every kept term lie apart.  Part ``term`` lists the terms whose
    share in the source exceeds that in the whole language most, at most ``TOP_TERMS``.
    Equal values rank by ``item``.

    Null text, lang and source read as empty.  Repeated rows count as often as they occur; a
    source without kept terms is compared like any other; other columns are ignored.  The
    result has a row per pair of sources of a language, so their number is bounded:
    more than 200,000 (language, source) groups raise an error.
    """
    empty = F.lit("")
    docs = docs.select(*(F.coalesce(F.col(c), empty).alias(c) for c in ("lang", "source", "text")))
    counts = settled(merge_runs(term_runs(spread(docs))))

    languages = counts.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("uses"))
    used = (counts.select("lang", F.explode("sources").alias("s"))
            .groupBy("lang", F.col("s.source").alias("source")).agg(F.sum("s.uses").alias("uses")))
    total = f"cast(uses + {PRIOR} * terms as decimal(20, 0))"
    groups = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
              .join(languages.select("lang", "terms"), "lang", "left")
              .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                      F.coalesce("uses", F.lit(0)).alias("uses"))
              .withColumn("total", F.expr(total))
              .withColumn("absent", F.when(F.col("terms") > 0, F.expr(_share("0", "total"))).otherwise(0)))
    groups = settled(groups)
    if not proven_small(groups, MAX_BROADCAST_ROWS):
        raise ValueError(f"more than {MAX_BROADCAST_ROWS} sources to compare with each other")
    groups = F.broadcast(groups)

    whole = F.broadcast(languages.select("lang", F.expr(total).alias("lang_total")))
    shares = (counts.join(whole, "lang").withColumn("usual", F.expr(_share("uses", "lang_total")))
              .select("lang", "term", "usual", F.explode("sources").alias("s"))
              .select("lang", "term", "usual", F.col("s.source").alias("source"),
                      F.col("s.uses").alias("uses"))
              .join(groups.select("lang", "source", "total"), ["lang", "source"])
              .select("lang", "source", "term", "usual", F.expr(_share("uses", "total")).alias("share")))
    overused = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("usual")).alias("value"))

    totals = groups.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "total"))).alias("totals"))
    with_shares = counts.join(F.broadcast(totals), "lang").withColumn("sources", F.expr(
        f"transform(sources, s -> named_struct('source', s.source, 'share', "
        f"{_share('s.uses', 'totals[s.source]')}))"))
    corrections = _pair_corrections(with_shares, groups)
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    start = groups.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", (F.col("terms") * F.abs(F.col("absent") - F.col("other_absent"))).alias("value"))
    mirrored = corrections.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = (start.unionByName(corrections).unionByName(mirrored).where("source <> item")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order).cast("int"))

    return ranked(pairs).unionByName(ranked(overused).where(F.col("rank") <= TOP_TERMS))
