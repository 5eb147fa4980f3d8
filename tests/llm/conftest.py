from __future__ import annotations

import pytest

from reelkin import limits
from reelkin.llm import corpus, decontamination, jaccard_join, repeated_spans
from tests import support
from tests.llm import corpora

# Limits low enough that a small corpus exercises the batching, partitioning and skew-handling code paths.
TIGHT_LLM_LIMITS = {
    **support.TIGHT_LIMITS,
    limits.MAX_TASK_VALUES.key: 8_000,
    corpus.MAX_PARTITION_BYTES.key: 40_000,
    repeated_spans.HOT_ANCHOR_THRESHOLD.key: 48,
    jaccard_join.CROWD_SETS.key: 3,
    decontamination.MAX_BENCHMARK_BYTES.key: 600,
}


@pytest.fixture(scope="session")
def cramped(spark):
    return support.create_session_with_conf(spark, TIGHT_LLM_LIMITS)


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over the default limits and low limits that force the large-corpus code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents():
    return corpora.generate_edge_case_documents()
