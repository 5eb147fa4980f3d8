"""Test benchmark decontamination against a brute-force search for every window at every word offset."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reelkin.llm import queries
from reelkin.llm.decontamination import (
    OverlapParams,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    to_multiset,
    make_near_duplicate,
    create_documents_df,
    generate_text,
    runs,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_shingles(words, n):
    return [words[start : start + n] for start in range(len(words) - n + 1)]


def brute_force(documents, items, overlap=OverlapParams()):
    item_ids_by_window = defaultdict(set)
    shingle_index = defaultdict(list)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for window in (
            make_shingles(words, min(len(words), overlap.window_words)) if words else []
        ):
            item_ids_by_window[window].add(item_id)
    for window in item_ids_by_window:
        for offset, shingle in enumerate(
            make_shingles(window, min(len(window), overlap.shingle_words))
        ):
            shingle_index[shingle].append((window, offset))

    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in documents):
        shingles = (
            entry
            for n in range(1, overlap.shingle_words + 1)
            for entry in enumerate(make_shingles(words, n))
        )
        match_counts = Counter(
            (window, position - offset)
            for position, shingle in shingles
            for window, offset in shingle_index.get(shingle, [])
        )
        is_hit, item_ids = [False] * len(words), set()
        for (window, start), n in match_counts.items():
            min_matches = math.ceil(
                overlap.containment * max(len(window) - overlap.shingle_words + 1, 1)
            )
            if n >= min_matches and 0 <= start <= len(words) - len(window):
                is_hit[start : start + len(window)] = [True] * len(window)
                item_ids |= item_ids_by_window[window] - {None}
        yield doc_id, len(words), sum(is_hit), runs(is_hit), sorted(item_ids)


@pytest.fixture(scope="module")
def case(documents):
    rng = random.Random(5)
    question = generate_text(rng, 25)
    other_question = generate_text(rng, 40)
    head = " ".join(question.split()[:9])
    tail = " ".join(question.split()[9:16])
    items = [
        (10, question),
        (9, question),
        (9, question),
        (9, other_question),
        (None, documents[0][1]),
        (1, None),
        (2, "?!"),
    ]
    items += [
        (3, "One, two"),
        (4, "É"),
        (5, "of " * 12),
        (6, documents[50][1]),
        (7, generate_text(rng, 7)),
        (8, ""),
    ]
    injected_texts = [
        head,
        tail,
        f"{head} {tail}",
        question.replace(" ", ",\n").title(),
        f"x {other_question} y {question}{other_question}",
    ]
    injected_texts += [
        make_near_duplicate(rng, other_question, 4) for _ in range(6)
    ] + [f"x {items[-2][1]}", f"x{items[-2][1]}"]
    return [*documents, *enumerate(injected_texts, 5_000)], items


def benchmark(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapParams(),
        OverlapParams(window_words=9, shingle_words=2, containment=0.625),
    ],
)
def test_edge_case_documents_match_brute_force(session, case, overlap):
    documents, items = case
    contamination_df = find_contamination(
        create_documents_df(session, documents), benchmark(session, items), overlap
    )
    assert to_multiset(contamination_df) == to_multiset(
        brute_force(documents, items, overlap)
    )


@pytest.mark.runs_alone
def test_large_benchmark_is_not_collected_to_driver(cramped, case, monkeypatch):
    documents, items = case
    docs_df = create_documents_df(cramped, documents)
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    items = [*items, *((item_id, items[0][1]) for item_id in range(100, 200))]
    contamination_df = find_contamination(docs_df, benchmark(cramped, items))
    assert not any(table.num_rows for table in collected_tables)
    assert to_multiset(contamination_df) == to_multiset(brute_force(documents, items))


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark, case):
    documents, items = case
    clean_rows = [
        row
        for row, result in zip(documents, brute_force(documents, items))
        if not result[2]
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, documents), benchmark(spark, items)
    )
    assert 0 < len(clean_rows) < len(documents) and to_multiset(
        clean_df
    ) == to_multiset(create_documents_df(spark, clean_rows))
    assert "Exchange" not in get_physical_plan(clean_df)


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a b")]), ([(1, "a b"), (2, None)], []), ([], [])]
)
def test_empty_tables(spark, documents, items):
    contamination_df = find_contamination(
        create_documents_df(spark, documents), benchmark(spark, items)
    )
    assert to_multiset(contamination_df) == to_multiset(brute_force(documents, items))


def test_query_digests_match_brute_force(spark, medium_dir):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    tables = read_table_rows(
        medium_dir, "documents", "doc_id", "text"
    ), read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), hash_item_ids(item_ids), n_hit > 0)
        for doc_id, n_words, n_hit, _, item_ids in brute_force(*tables)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, medium_dir)) == to_multiset(
        expected
    )
