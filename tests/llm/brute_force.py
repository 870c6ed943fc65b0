"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import math
import re

import xxhash


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int = 4
) -> list[set[int]]:
    groups = []
    for value in fingerprints:
        linked = [
            group
            for group in groups
            if any(hamming_distance(value, member) <= max_distance for member in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            {value}.union(*linked)
        ]
    return groups


def find_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints, min_doc_ids = [
        (doc_id, fingerprint(text)) for doc_id, text in rows
    ], {}
    for group in cluster_fingerprints({value for _, value in fingerprints}):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [(doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints]


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def leaks(rows: list[tuple], items: list[tuple], window_size: int = 10) -> list[tuple]:
    """Return each document's ``doc_id``, word count, contaminated word positions and matched benchmark item IDs."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_window, result = {}, []
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                words[start : start + window_size], set()
            ).add(item_id)
    sizes = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[words[start : start + size]]
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def remove_repeated_spans(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Return each document's ``doc_id``, word count, removed word count and deduplicated text."""
    tokenized_docs = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in rows
    ]
    min_doc_ids, result = {}, []
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - length + 1):
            min_doc_ids.setdefault(words[start : start + length], doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - length + 1) if doc_id is not None else ()
        removed = {
            i + offset
            for i in starts
            if min_doc_ids[words[i : i + length]] < doc_id
            for offset in range(length)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result.append((doc_id, len(words), len(removed), deduplicated_text))
    return result


def archive_records(pages: list[tuple]) -> list[tuple]:
    result = []
    for page_id, html in pages:
        payload = (html or "").encode()
        earlier_ids = [
            i
            for i, other_html in pages
            if other_html == html and None not in (i, page_id) and i < page_id
        ]
        refers_to = min(earlier_ids, default=None) if len(payload) >= 100 else None
        record_type = "response" if refers_to is None else "revisit"
        result.append((page_id, len(payload), sha256(payload), record_type, refers_to))
    return result


def quantize_embeddings(rows: list[tuple]) -> dict[int, list[int]]:
    valid_rows = (
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    return {
        vec_id: [math.floor(64 * x) for x in embedding]
        for vec_id, embedding in valid_rows
    }


def find_nearest_neighbours(queries: dict, candidates: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return result
