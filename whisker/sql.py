"""Reference SQL kept beside the queries it states, gathered by name.

Each constant is standard SQL over the input tables registered as views
under their own names; tests compare the DataFrame jobs with it."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from whisker.operators import boxes, corpus
    from whisker.sources import corpus as corpus_src
    from whisker.sources import examples, labels, landmarks, models

    found = {}
    for module in (corpus_src, labels, landmarks, examples, models, corpus, boxes):
        found.update(getattr(module, "REFERENCE_SQL", {}))
    return found
