"""Brute-force reference implementations of the corpus jobs, operating on (doc_id, text) pairs."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SECRET_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words, size):
    return [
        " ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def covered_positions(words, size, predicate):
    return {
        start + n
        for start, ngram in enumerate(windows(words, size))
        if predicate(ngram)
        for n in range(size)
    }


def components(num_nodes, edges):
    """Label each node with the smallest index in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return list(map(find_root, range(num_nodes)))


def substring_dedup(docs, size=35):
    ngram_counts = Counter(
        ngram for _, text in docs for ngram in windows(split_on_whitespace(text), size)
    )
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        removed = covered_positions(words, size, lambda ngram: ngram_counts[ngram] > 1)
        yield doc_id, len(words), len(removed), sha256(
            " ".join(w for n, w in enumerate(words) if n not in removed)
        )


def secret_scan(docs):
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern) in enumerate(SECRET_PATTERNS.items())
            for match in re.finditer(pattern, text or "")
            if len(match[2 if kind == "assign" else 0]) >= (6, 20, 24)[rank]
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        yield doc_id, *(counts[kind] for kind in SECRET_PATTERNS), sha256(
            serialised_spans
        )


def quality_rules(docs):
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        repeated_ngrams = {
            ngram for ngram, count in Counter(windows(words, 8)).items() if count > 1
        }
        n_repeated = len(covered_positions(words, 8, repeated_ngrams.__contains__))
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def license_scan(docs):
    for doc_id, text in docs:
        words = normalised_words(text)
        matches = [
            (start, label)
            for phrase, label in LICENSES.items()
            for start, ngram in enumerate(windows(words, len(phrase.split())))
            if ngram == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), ",".join(labels)


def near_dedup(docs):
    tokenized_docs = [
        split_on_whitespace((text or "").translate(_LOWER)) for _, text in docs
    ]
    sets = [
        set(windows(words, min(5, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    # Prefix filtering: sets with Jaccard similarity >= 0.75 share a shingle from the rarest quarter of each.
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    inverted_index = defaultdict(list)
    for doc_idx, shingles in enumerate(sets):
        for shingle in sorted(
            shingles, key=lambda shingle: (doc_freq[shingle], shingle)
        )[: len(shingles) // 4 + 1]:
            inverted_index[shingle].append(doc_idx)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    roots = components(len(docs), edges)
    ids_by_root = defaultdict(set)
    for root, (doc_id, _) in zip(roots, docs):
        ids_by_root[root] |= {doc_id} - {None}
    for root, shingles, (doc_id, _) in zip(roots, sets, docs):
        yield doc_id, len(shingles), min(ids_by_root[root], default=None)


def decontamination(docs, benchmark_items):
    index_by_size = defaultdict(lambda: defaultdict(set))
    for item_id, text in benchmark_items:
        if words := normalised_words(text):
            for ngram in windows(words, min(10, len(words))):
                index_by_size[min(10, len(words))][ngram].add(item_id)
    for doc_id, text in docs:
        words, matched_positions, matched_ids = normalised_words(text), set(), set()
        for size, ngram_index in index_by_size.items():
            matched_positions |= covered_positions(
                words, size, ngram_index.__contains__
            )
            matched_ids.update(
                *(ngram_index.get(ngram, ()) for ngram in windows(words, size))
            )
        ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(matched_positions), len(ids), sha256(
            ",".join(ids)
        ), bool(matched_positions)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_word != target_word),
                )
            )
    return row[-1]
