"""How far the sources of a language differ in the words they use.

Each source's smoothed share of a term depends only on how often it has the term, its count level. So the distance of two
sources needs no more than their joint table: how many terms have one level here and another there. Blocks of terms
are written as 0/1 matrices with a column for each source and level; such a matrix, transposed, times itself holds the joint
tables of all pairs of sources at once. Each cell is priced by the two shares and the prices are added up.

Shares are whole billionths and products count terms, so all sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.shared import materialise, sorted_groups, whole_groups
from leadflow.llm.words import words

_COUNTS = "lang string, source string, term string, n long, docs long"
#: A task hands its sums on once it holds so many.
_HELD_TERMS = 1 << 19
_PRICES = "lang string, source string, item string, price long"


@dataclass(frozen=True)
class AuditRule:
    """Which terms count, and how many are reported."""

    # A term counts in a language that has it in so many documents.
    least_docs: int = 10
    top_terms: int = 10
    # Terms that one matrix holds on average; its width is this times the number of sources at most.
    block_terms: int = 64


DEFAULT_RULE = AuditRule()


def _sums(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct rows of the keys with the sums of their values."""
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    starts = np.flatnonzero(new)
    return [k[starts] for k in keys], [np.add.reduceat(v[order], starts) if len(starts) else v for v in values]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The uses and documents of every term by language and source, summed as far as memory allows; and a row without a term for each language and source."""
    names = [f.split()[0] for f in _COUNTS.split(", ")]
    for batch in batches:
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        groups, group = np.unique(lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy(), return_inverse=True)
        lang, source = (column.dictionary.take(pa.array(at)) for column, at in zip((lang, source), np.divmod(groups, len(source.dictionary)), strict=True))
        yield pa.RecordBatch.from_arrays([lang, source, pa.nulls(len(groups), pa.string()), *[pa.array(np.zeros(len(groups), np.int64))] * 2], names=names)

        keys: list[tuple] = []
        values: list[list] = []
        spelled: dict[int, bytes] = {}

        def summed(keys=keys, values=values, spelled=spelled, lang=lang, source=source) -> pa.RecordBatch:
            (hashes, own), (uses, docs) = _sums([np.concatenate(k) for k in zip(*keys, strict=True)], [np.concatenate(v) for v in zip(*values, strict=True)])
            distinct, at = np.unique(hashes, return_inverse=True)
            terms = pa.array([spelled[h].lower() for h in distinct.tolist()], pa.binary()).cast(pa.string())
            for held in (keys, values, spelled):
                held.clear()
            return pa.RecordBatch.from_arrays([lang.take(pa.array(own)), source.take(pa.array(own)), terms.take(pa.array(at)), pa.array(uses), pa.array(docs)], names=names)

        for found in words(batch.column("text"), lower=True, letters=True):
            hashes, first, term = np.unique(found.hashes, return_index=True, return_inverse=True)
            if not len(hashes):
                continue
            # Uses by document, then uses and documents by group.
            pair, uses = np.unique(found.row_of_word() * len(hashes) + term, return_counts=True)
            row, term = np.divmod(pair, len(hashes))
            own, sums = _sums([term, group[found.row + row]], [uses, np.ones(len(uses), np.int64)])
            keys.append((hashes[own[0]], own[1]))
            values.append(sums)
            raw = found.data.tobytes()
            for h, a, b in zip(hashes.tolist(), found.starts[first].tolist(), found.ends[first].tolist(), strict=True):
                if h not in spelled:
                    spelled[h] = raw[a:b]
            if sum(len(k[0]) for k in keys) >= _HELD_TERMS:
                yield summed()
        if keys:
            yield summed()


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // np.maximum(p + q, 1)


def joint_prices(shares: np.ndarray) -> np.ndarray:
    """For each two columns the sum of their rows' prices, from the joint tables of their levels."""
    terms, sources = shares.shape
    columns, levels, owners = [], [], []
    for source in range(sources):
        own, level = np.unique(shares[:, source], return_inverse=True)
        columns.append(len(levels) + level)
        levels.extend(own.tolist())
        owners.extend([source] * len(own))
    is_at = np.zeros((terms, len(levels)), dtype=np.float32)
    is_at[np.arange(terms), np.array(columns).reshape(sources, terms)] = 1
    levels, owners, out = np.array(levels, np.int64), np.array(owners, np.int64), np.zeros(sources * sources, np.int64)
    # A strip of the product at a time; its cells are counts of terms below 2^24, which 32 bits hold exactly.
    for at in range(0, len(levels), 4096):
        joint = is_at[:, at : at + 4096].T @ is_at
        a, b = np.nonzero(joint)
        np.add.at(out, owners[at + a] * sources + owners[b], joint[a, b].astype(np.int64) * _price(levels[at + a], levels[b]))
    return out.reshape(sources, sources)


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prices of all pairs of sources, block by block of terms. A row without a term has the share of terms that its source lacks."""
    for table, bounds in whole_groups(batches, ["lang", "class", "number"], rows=1):
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            block = table.slice(start, end - start)
            terms, sources = (block.column(c).combine_chunks().dictionary_encode() for c in ("term", "source"))
            share, source = block.column("share").to_numpy(), sources.indices.to_numpy()
            some = np.asarray(terms.is_valid())
            absent = np.zeros(len(sources.dictionary), np.int64)
            absent[source[~some]] = share[~some]
            shares = np.tile(absent, (len(terms.dictionary), 1))
            shares[terms.indices.fill_null(0).to_numpy()[some], source[some]] = share[some]
            prices, n = joint_prices(shares), len(absent)
            a, b = (x.ravel() for x in np.indices((n, n)))
            other = a != b
            names = sources.dictionary
            lang = pa.array([block.column("lang")[0].as_py()] * int(other.sum()), pa.string())
            yield pa.RecordBatch.from_arrays([lang, names.take(pa.array(a[other])), names.take(pa.array(b[other])), pa.array(prices.ravel()[other])], names=[f.split()[0] for f in _PRICES.split(", ")])


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share in billionths, from 1; decimals keep large corpora exact. Without any terms it is 0."""
    above = F.lit(1_000_000_000).cast("decimal(10, 0)") * (n + 2).cast("decimal(19, 0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, (total + 2 * terms).cast("decimal(19, 0)"))).otherwise(0)


def audit_sources(docs: DataFrame, rule: AuditRule = DEFAULT_RULE) -> DataFrame:
    """How far every source is from the others of its language, and the terms that it uses most above the language's share.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as empty, and other columns are ignored. Terms are runs of letters and of all
    characters beyond ASCII, with A-Z in lower case. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by
    descending value and then item): of part ``pair`` a row for each other source, of part ``term`` at most ``rule.top_terms`` terms.
    Every row of ``docs`` counts, also a repeated one. A source without terms is compared as one that uses none of them; an empty table gives no rows.
    """
    named = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    counts = named.mapInArrow(_counted, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = materialise(counts, "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    # Terms of similar frequency share levels, so blocks of them make narrow matrices.
    terms = materialise(terms.where(F.col("docs") >= rule.least_docs).select("lang", "term", "lang_n", F.floor(F.log2("lang_n")).cast("int").alias("class")), "terms")
    kept = materialise(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialise(groups.select("lang", "source", zero("total"), zero("terms"), zero("lang_total")), "sources")
    classes = terms.groupBy("lang", "class").agg(F.ceil(F.count("*") / rule.block_terms).cast("int").alias("blocks"))

    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    block = lambda number: F.struct("class", number.alias("number")).alias("block")
    present = shares.join(classes, ["lang", "class"]).select("lang", block(F.pmod(F.xxhash64("term"), "blocks").cast("int")), "source", "term", "share")
    # A language without terms has one block, in which all its sources are equal.
    absent = groups.join(classes, "lang", "left").withColumns({"class": zero("class"), "blocks": F.coalesce("blocks", F.lit(1))})
    absent = absent.withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    absent = absent.select("lang", block(F.col("number")), "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    blocks = present.union(absent).select("lang", "block.*", "source", "term", "share")
    prices = sorted_groups(blocks, "lang", "class", "number").mapInArrow(_priced, _PRICES)
    pairs = prices.groupBy("lang", "source", "item").agg(F.sum("price").alias("value"))

    above = shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("share > q")
    above = above.select("lang", "source", F.col("term").alias("item"), F.expr("(share - q) * (share - q) div (share + q)").alias("value"))

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked("pair", pairs).union(ranked("term", above).where(F.col("rank") <= rule.top_terms))
