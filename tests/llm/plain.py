"""Naive reference implementations of the corpus operators, written directly from their definitions."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens, length):
    return (
        {tuple(tokens[i : i + length]) for i in range(max(len(tokens) - length + 1, 1))}
        if tokens
        else set()
    )


def connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while changed := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in changed:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_groups(texts, length=5):
    sets = {
        doc_id: shingles(words((text or "").translate(ASCII_LOWER_TABLE)), length)
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return connected_components(sets, edges)


class KneserNey:
    """Dictionary-backed n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, vocabulary, order):
        self.vocabulary, self.order = vocabulary, order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate_discounts(counts)
            for length, counts in self.counts.items()
        }
        self.followers = defaultdict(list)
        for ngram, count in (
            entry for counts in self.counts.values() for entry in counts.items()
        ):
            self.followers[ngram[:-1]].append(count)

    @staticmethod
    def estimate_discounts(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        mapped = [word if word in self.vocabulary else "<unk>" for word in words(text)]
        masked = [
            "<unk>" if i > 1 and mapped[i - 2 : i] == [word] * 2 else word
            for i, word in enumerate(mapped)
        ]
        tokens = ["<s>"] * (self.order - 1) + masked + ["</s>"]
        return [tuple(tokens[i : i + self.order]) for i in range(len(masked) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        successor_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not successor_counts:
            return self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        backoff_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(successor_counts)

    def perplexity(self, text, n_unknown_words):
        ngrams = self.ngrams(text)
        probs = [
            self.probability(ngram) / (n_unknown_words if ngram[-1] == "<unk>" else 1)
            for ngram in ngrams
        ]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


def ppm_code_length(training_texts, text, order):
    """Return the code length in bits under PPM escape method C with exclusion."""
    successors = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for length in range(min(order, i) + 1):
                successors[data[i - length : i]][byte] += 1
    bits, data = 0.0, text.encode()
    for i, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, i), -1, -1):
            if counts := successors[data[i - length : i]]:
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def segmentations(data, pieces):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in pieces:
            yield from (
                [data[:length], *rest] for rest in segmentations(data[length:], pieces)
            )


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pii_spans(text):
    """Return (kind, start, end) spans for emails, IP addresses, card numbers and phone numbers using simple regexes."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
