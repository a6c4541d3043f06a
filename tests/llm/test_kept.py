"""What Python workers keep between tasks."""

from __future__ import annotations

import weakref
from collections import Counter

import pyarrow as pa

from tradelens.llm import batches, kept


def test_a_worker_gives_back_its_vocabulary_when_it_goes_on_to_another_step():
    made = kept.kept(Counter, "words")
    assert kept.kept(Counter, "words") is made
    gone = weakref.ref(made)
    del made
    list(batches.slices(iter([pa.record_batch({"text": ["made up"]})])))
    assert gone() is None
