"""Plain single-machine statements of what the corpus operators return."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import permutations
from math import floor

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def leaks(docs, items, window=10):
    """Per document: number of words, of hit words, and the ids of the items found."""
    phrases = {}
    for name, text in items:
        words = FOLDED.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(tuple(words[i : i + window]), set()).add(name)
    sizes = {len(p) for p in phrases}
    result = []
    for doc, text in docs:
        words, hit, found = FOLDED.findall((text or "").translate(LOWER)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in phrases:
                    hit.update(range(i, i + n))
                    found |= phrases[tuple(words[i : i + n])]
        result.append((doc, len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return result


def without_repeats(docs, width):
    """Per document: number of words and the words that are left."""
    first = {}
    for doc, text in sorted(docs):
        words = WORD.findall(text or "")
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i : i + width]), (doc, i))
    result = []
    for doc, text in docs:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] != (doc, i):
                gone.update(range(i, i + width))
        result.append((doc, len(words), [w for i, w in enumerate(words) if i not in gone]))
    return result


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def near_duplicate_groups(docs, width, percent):
    """Per document: size of its shingle set and the smallest id reachable over links."""
    sets = {doc: shingles(text, width) for doc, text in docs}
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    # Only documents that share one of the shingles left out by the smallest possible overlap can be linked.
    by_shingle = {}
    count = Counter(s for x in sets.values() for s in x)
    for doc, own in sets.items():
        rare = sorted(own, key=lambda s: (count[s], s))[: len(own) - -(-len(own) * percent // 100) + 1]
        for s in rare:
            by_shingle.setdefault(s, []).append(doc)
    for members in by_shingle.values():
        for i, a in enumerate(members):
            for b in members[i + 1 :]:
                if root(a) != root(b):
                    shared = len(sets[a] & sets[b])
                    if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                        low, high = sorted((root(a), root(b)))
                        group[high] = low
    return [(doc, len(sets[doc]), root(doc)) for doc, _ in docs]


def base_secrets(text):
    """Kind, start and end of secrets by the fixed patterns."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def quality_counts(text):
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def filter_steps(docs, filters, good, toxic):
    """Per part, order and step: kept, removed, redundant, unique failures, good and toxic ones lost, and removals over all orders.

    ``docs`` holds (doc_id, text, part); documents are removed one filter after another.
    """
    seen, fails = {}, {}
    for doc, text, _ in docs:
        seen[text or ""] = min(seen.get(text or "", doc), doc)
    for doc, text, part in docs:
        text = text or ""
        words = WORD.findall(text)
        fails[doc] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": seen[text] < doc,
        }
    result, total = {}, Counter()
    for part in {p or "" for _, _, p in docs}:
        members = [d for d, _, p in docs if (p or "") == part]
        for order in map("".join, permutations(filters)):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if fails[d][f]}
                redundant = sum(fails[d][f] for d in members) - len(gone)
                unique = sum(fails[d][f] and sum(fails[d].values()) == 1 for d in members)
                left -= gone
                total[part, f] += len(gone)
                result[part, order, step] = (len(left), len(gone), redundant, unique, len(gone & good), len(gone & toxic))
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def base_personal_data(text):
    """Kind, start and end of personal data by the fixed patterns."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x.lstrip("0")[:9] or 0) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(("email", "ip", "card", "phone")[k], a, b) for a, k, b in sorted(found)]


def vector_codes(rows, parts, entries, rounds):
    """Codes and error of each (id, vector), and the codebooks, by plain whole-number arithmetic."""
    vectors = [[floor(1024 * x) for x in v] for _, v in rows]
    width = len(vectors[0]) // parts
    books = []
    pieces = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), i) for i, entry in enumerate(book))

    for part in pieces:
        book = part[:entries]
        for _ in range(rounds):
            codes = [nearest(x, book)[1] for x in part]
            for i in range(len(book)):
                own = [x for x, c in zip(part, codes) if c == i]
                if own:
                    book = [*book[:i], [sum(column) // len(own) for column in zip(*own)], *book[i + 1 :]]
        books.append(book)
    found = [[nearest(part[r], book) for part, book in zip(pieces, books)] for r in range(len(rows))]
    return [([c for _, c in x], sum(d for d, _ in x)) for x in found], books


def word_order_scores(texts, below, cuts):
    """Log-probability of each text from sets of three-word runs, leaving out the run that is judged."""
    split = [[None, None, *t.split()] for t in texts]
    runs = {tuple(words[i - 2 : i + 1]) for words in split for i in range(2, len(words))}
    pairs = Counter(run[1:] for run in runs)
    followers = {}
    for (context, _), n in pairs.items():
        followers.setdefault(context, []).append(n)
    scores = []
    for words in split:
        total = 0.0
        for context, word in zip(words[1:], words[2:]):
            n, counts = pairs[context, word], followers[context]
            others = sum(counts) - 1
            base = math.exp(below(word))
            if others:
                rest = sum(cuts[min(c, 3)] for c in counts) - cuts[min(n, 3)] + cuts[min(n - 1, 3)]
                base = (n - 1 - cuts[min(n - 1, 3)] + rest * base) / others
            total += math.log(base)
        scores.append(total)
    return scores
