"""Plain restatements of the operators for single texts, to compare results with."""

import hashlib
import re
from collections import Counter
from itertools import accumulate
from zlib import crc32

from xxhash import xxh64_intdigest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile("[^\x20\x09-\x0d]+")
NAMED_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def fingerprint(text, size=3):
    words = WORDS.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, bits=2):
    """Least id reachable per row of (id, fingerprint)."""
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= bits and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min((rows[j][0] for j in range(len(rows)) if label[j] == x and rows[j][0] is not None), default=None) for x in label]


def rule_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def contamination(text, items, size=10):
    """(words, words hit, ids of items found) by looking at every window."""
    words = NAMED_WORDS.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for name, item in items:
        own = NAMED_WORDS.findall((item or "").translate(LOWER))
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def base_secrets(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def piece_checksum(ids):
    return crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def runs(words):
    """(start, length, period) of every run, from all lags of all positions."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(12, 2 * lag):
                found.setdefault((start, end + lag - start), lag)
            start = max(end, start + 1)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def collapse(words, found):
    """The words that no run holds after its first period."""
    return " ".join(w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in found))


def alignments(texts, tokens_a, tokens_b):
    """Per text its totals, frequent links, sum of link counts and groups as text; the tokens come as (id, bytes)."""
    spelled = lambda text, tokens: text and b"".join(t for _, t in tokens) == (" " + text).encode()
    spans = lambda tokens: [(k, at - len(t), at) for (k, t), at in zip(tokens, accumulate(len(t) for _, t in tokens))]
    links, groups, sides = [], [], []
    for text in texts:
        a, b = tokens_a(text or ""), tokens_b(text or "")
        a, b = (spans(a), spans(b)) if spelled(text, a) and spelled(text, b) else ([], [])
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        inside = lambda tokens, low, high: ",".join(str(k) for k, s, e in tokens if low <= s and e <= high)
        groups.append([f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts)])
        sides.append((len(a), len(b)))
    met = Counter(pair for each in links for pair in each)
    top = {b: max(n for (_, y), n in met.items() if y == b) for _, b in met}
    return [(*side, len(g), len(each), sum(met[p] == top[p[1]] for p in each), sum(met[p] for p in each), ";".join(g)) for side, g, each in zip(sides, groups, links)]
