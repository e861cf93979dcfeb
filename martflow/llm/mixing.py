"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import materialize
from martflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
DRAWS = 64
WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: list[float], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by weight with no share above ``max_epochs`` times its size.

    Shares above their cap are set to it and the excess is reshared by weight,
    until none is above.  If all sources are at their caps, the rest of ``total``
    stays unused.
    """
    targets: dict[int, float] = {}
    while len(targets) < len(sizes):
        rest = total - sum(targets.values())
        open_ = [i for i in range(len(sizes)) if i not in targets]
        unit = rest / (sum(weights[i] for i in open_) or 1.0)
        over = [i for i in open_ if unit * weights[i] > max_epochs * sizes[i]]
        targets |= {i: max_epochs * sizes[i] for i in over} if over else {i: unit * weights[i] for i in open_}
    return [targets[i] for i in range(len(sizes))]


def plan_mix(docs: DataFrame, weights=WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often a mix of the sources takes each document.

    Sources in ascending order, null last, get ``weights`` in turn and share the
    corpus's total words; see :func:`water_fill`.  A source read 2.3 times takes
    every document twice and three in ten a third time.  Those are drawn by a hash
    of doc_id and a seed.  Of ``DRAWS`` seeds from ``seed`` on, each source takes the
    one that comes nearest its target, so even small sources with a few long texts
    stay close.  The same input gives the same mix.

    Returns doc_id, size (words), source_size, target, copies.  Empty and null
    texts have size 0.  Rows that repeat a doc_id are one document, taken with the
    first source and size.  Only the table of sources, one row each, is collected.
    """
    sized = materialize(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
                    .alias("size"))
        .groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("d")).select("doc_id", "d.*"))
    rows = sorted(sized.groupBy("source").agg(F.sum("size")).collect(),
                  key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes, total = [r[1] for r in rows], sum(r[1] for r in rows)
    targets = water_fill(sizes, [w for w, _ in zip(cycle(weights), rows)], total, max_epochs)
    epochs = [target / size if size else 0.0 for target, size in zip(targets, sizes)]

    def drawn(draw) -> Column:
        return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed) + draw), 11) / 2.0 ** 53 < F.col("part")

    def sources(schema: str, *columns) -> DataFrame:
        return docs.sparkSession.createDataFrame([(r[0], *row) for r, row in zip(rows, zip(*columns))], schema)

    parts = sources("of string, part double", [e % 1 for e in epochs])
    same = F.col("source").eqNullSafe(F.col("of"))
    sums = [F.sum(F.when(drawn(F.lit(i)), F.col("size")).otherwise(0)) for i in range(DRAWS)]
    tried = {r[0]: r[1] for r in sized.join(parts, same).groupBy("of").agg(F.array(*sums)).collect()}
    rest = [target - int(e) * size for target, e, size in zip(targets, epochs, sizes)]
    draws = [min(range(DRAWS), key=lambda i: abs(tried[r[0]][i] - miss)) for r, miss in zip(rows, rest)]
    plan = sources("of string, source_size bigint, target double, whole int, part double, draw int",
                   sizes, [float(t) for t in targets], [int(e) for e in epochs], [e % 1 for e in epochs], draws)
    return sized.join(plan, same).select("doc_id", "size", "source_size", "target",
                                         (F.col("whole") + drawn(F.col("draw")).cast("int")).alias("copies"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The documents of the mix planned by :func:`plan_mix`, each as often as it is taken.

    All columns are kept, whatever their names.  Rows that repeat a doc_id are each
    taken as often as their document; rows without a doc_id are one document.
    """
    plan = plan_mix(docs, weights, max_epochs, seed).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return (rows.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words a mix of all sources takes from every document."""
    plan = plan_mix(read_table(spark, base_dir, "documents"))
    return plan.withColumn("taken", F.col("copies") * F.col("size"))
