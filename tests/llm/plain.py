"""Plain Python versions of what the corpus operators compute, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g), min(g)[1] == doc_id, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, doc_id in g}


def signals(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def targets(sizes):
    """sizes: source -> words; None sorts last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        rest = total - sum(3 * sizes[s] for s in capped)
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return {s: float(3 * sizes[s]) if s in capped else share[s] for s in order}
        capped |= over


def secrets(text):
    text = text or ""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    kinds = ("assign", "access", "hex")
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)), Counter(k for _, k, _ in found)


def shingle_sets(rows):
    """Distinct word sequences -> (doc_ids, five-word shingles)."""
    texts = defaultdict(list)
    for doc_id, text in rows:
        texts[tuple(WORD.findall(text or ""))].append(doc_id)
    return {w: (ids, {w[i:i + 5] for i in range(max(1, len(w) - 4))}) for w, ids in texts.items()}


def similar(rows, threshold=0.8):
    """doc_id -> (class_id, n_links, n_copies) from all pairs of distinct texts."""
    sets = shingle_sets(rows)
    holders, common = defaultdict(list), Counter()
    for words, (_, shingles) in sets.items():
        for s in shingles:
            holders[s].append(words)
    for together in holders.values():
        common.update((a, b) for i, a in enumerate(together) for b in together[i + 1:])
    root, links = {w: w for w in sets}, Counter()

    def find(w):
        while root[w] != w:
            w = root[w]
        return w

    for (a, b), n in common.items():
        if n >= threshold * (len(sets[a][1]) + len(sets[b][1]) - n):
            links[a] += 1
            links[b] += 1
            root[find(a)] = find(b)
    class_id = {}
    for w, (ids, _) in sets.items():
        class_id[find(w)] = min(class_id.get(find(w), min(ids)), *ids)
    return {i: (class_id[find(w)], links[w], len(ids)) for w, (ids, _) in sets.items() for i in ids}
