"""Brute-force reference versions of the corpus operators. They share no code with the library."""

import base64
import math
import os
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def groups(items: Sequence, is_match: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_match(items[a], items[b]):
            new_label, old_label = sorted((labels[a], labels[b]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def shingles(text: str | None, n: int) -> set[str]:
    tokens = words(text, lower=True)
    return {
        " ".join(tokens[i : i + n])
        for i in range(max(len(tokens) - n + 1, 1))
        if tokens
    }


def jaccard_groups(rows: Sequence[tuple], n: int, threshold_pct: int) -> list[tuple]:
    """Return (id, shingle count, smallest id in the cluster, cluster size) for each row."""

    def is_match(a: set, b: set) -> bool:
        is_candidate = (
            a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        )
        return is_candidate and (100 + threshold_pct) * len(a & b) >= threshold_pct * (
            len(a) + len(b)
        )

    shingle_sets = [shingles(text, n) for _, text in rows]
    labels = groups(shingle_sets, is_match)
    members = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        members[label].append(doc_id)
    return [
        (
            doc_id,
            len(ngrams),
            min(set(members[label]) - {None}, default=None),
            len(members[label]),
        )
        for (doc_id, _), ngrams, label in zip(rows, shingle_sets, labels, strict=True)
    ]


def remove_repeated_spans(rows: Sequence[tuple], window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for i in range(len(tokens) - window + 1):
            if (ngram := " ".join(tokens[i : i + window])) in seen:
                removed_positions.update(range(i, i + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return deduplicated


def edit_distance(a: str, b: str) -> int:
    b_chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def find_top_k_matches(
    vectors: dict[int, Sequence], queries: Sequence[int], k: int
) -> list[tuple]:
    """Return (query id, rank, vector id, inner product) for each query's top ``k`` matches."""
    rows = []
    for query in sorted(queries):
        scored = sorted(
            (-math.sumprod(vectors[query], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query and len(vector) == len(vectors[query])
        )
        rows += [
            (query, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def compute_laplace_scores(rows: Sequence[tuple], is_held_out: Callable) -> list[tuple]:
    """Score each document with a Laplace-smoothed unigram model.

    Each result holds the id, held-out flag, token count, in-vocabulary token count, total
    training token count and log10 probability.
    """
    tokenized_docs = [[*words(text, lower=True), None] for _, text in rows]
    counts = Counter()
    for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True):
        counts.update([] if is_held_out(doc_id) else tokens)
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs, strict=True)
    ]


def allocate_budget(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    capped = {}
    total_budget = budget * sum(sizes.values())
    while uncapped_weights := {
        name: weights[name] for name in sizes if name not in capped
    }:
        per_weight = (total_budget - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        shares = {
            name: weight * per_weight for name, weight in uncapped_weights.items()
        }
        over_cap = [
            name for name, share in shares.items() if share > max_epochs * sizes[name]
        ]
        if not over_cap:
            return {**capped, **shares}
        capped.update({name: float(max_epochs * sizes[name]) for name in over_cap})
    return capped


def load_reference_encoder(
    name: str = "byte_bpe_multi_50k.tiktoken",
) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return tiktoken.Encoding(
        name,
        pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
        mergeable_ranks={
            base64.b64decode(tok): int(rank) for tok, rank in map(bytes.split, lines)
        },
        special_tokens={},
    )
