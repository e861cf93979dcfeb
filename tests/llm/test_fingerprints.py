"""Fingerprints of many texts at once: the memory that drawing their words takes."""

from __future__ import annotations

import numpy as np

from martflow.llm.fingerprints import SAMPLES, fingerprints


def _peaks(plan):
    """The peak memory of every operator of an executed plan that keeps it, summed over its tasks."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _peaks(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _peaks(plan.plan())
    metric, children = plan.metrics().get("peakMemory"), plan.children()
    own = [metric.get().value()] if metric.isDefined() else []
    return own + [x for i in range(children.size()) for x in _peaks(children.apply(i))]


def test_memory_is_bounded_however_many_texts_come_together(spark):
    # Made-up texts: 16 MB of numbered words.
    rng = np.random.default_rng(3)
    texts = [(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 1000) % 50_000)) for i in range(4500)]
    prints = fingerprints(spark.createDataFrame(texts, "doc_id long, text string"), ["text"])
    drawn = prints.collect()
    assert len(drawn) == len(texts) and len(drawn[0].text) == SAMPLES
    peaks = _peaks(prints._jdf.queryExecution().executedPlan())
    assert peaks and max(peaks) < 200 << 20
