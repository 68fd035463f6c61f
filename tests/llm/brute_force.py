"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import tiktoken

from tabulark.llm.pieces import SPLIT_PATTERN

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def remove_repeated_ngrams(texts, ngram_size):
    """Return each text's word count and the words not covered by any repeated n-gram."""
    documents = [WHITESPACE_TOKEN_PATTERN.findall(text or "") for text in texts]
    counts = Counter(
        ngram for words in documents for ngram in ngrams(words, ngram_size)
    )
    results = []
    for words in documents:
        duplicate_positions = set()
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if counts[ngram] > 1:
                duplicate_positions.update(range(start, start + ngram_size))
        results.append(
            (
                len(words),
                [word for i, word in enumerate(words) if i not in duplicate_positions],
            )
        )
    return results


def benchmark_hits(texts, items, ngram_size):
    """Return each text's word count, contaminated word positions and matching item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall(ascii_lower(text))
        for ngram in ngrams(words, min(ngram_size, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for text in texts:
        words = WORD_PATTERN.findall(ascii_lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (len(words), hit_positions, sorted(map(str, matched_ids - {None})))
        )
    return results


def common_runs(item, text):
    """Yield (length, item start, text start) for every shared run of consecutive words."""
    item_words, text_words = (
        WORD_PATTERN.findall(ascii_lower(value)) for value in (item, text)
    )
    for item_start in range(len(item_words)):
        for text_start in range(len(text_words)):
            pairs = [*zip(item_words[item_start:], text_words[text_start:]), (0, 1)]
            if length := next(
                i for i, (left, right) in enumerate(pairs) if left != right
            ):
                yield length, item_start, text_start


def shingles(text, shingle_size):
    words = WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text))
    return set(ngrams(words, min(shingle_size, len(words)))) if words else set()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def duplicate_groups(rows, shingle_size, threshold_percent=80):
    """Return (ID, shingle count, group, is kept) per document from all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in shingle_sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), overlap in overlap_counts.items()
        if 100 * overlap
        >= threshold_percent
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    groups = components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


def build_tiktoken_encoding(ranks):
    if not isinstance(ranks, dict):
        lines = map(bytes.split, ranks.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
