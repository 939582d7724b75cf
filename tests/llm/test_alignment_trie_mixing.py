"""Token alignment, the prefix trie and source mixes against brute-force versions, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import mixing, token_alignment
from stockflow.llm.common import stored
from stockflow.llm.packing import byte_characters
from stockflow.llm.prefix_trie import prefix_trie

# Made up: odd spacing, a character that one tokenizer uses for a space, and the strings of special tokens.
TEXTS = [
    (1, "The quick brown fox jumps over thé lazy dog 12345"), (2, "The quick brown cat"), (3, None), (4, ""), (5, "a▁b"), (6, "  two  spaces \n\n"),
    (7, "<|endoftext|> </s> The fox"), (8, "日本語 🙂 ========== \x00"), (2, "The quick brown cat"), (None, "fox"), (9, "word " * 20_000),
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_spans(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[list[tuple[int, int, int]]]:
    """(id, start, end) of the tokens of both; none where a tokenizer changes the text."""
    if not text:
        return [[], []]
    byte_of, wanted, out = byte_characters(), (" " + text).encode(), []
    spelled_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    spelled_b = [
        (i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)
    ]
    for spelled in (spelled_a, spelled_b):
        if b"".join(s for _, s in spelled) != wanted:
            return [[], []]
        at, spans = 0, []
        for i, s in spelled:
            spans.append((i, at, at + len(s)))
            at += len(s)
        out.append(spans)
    return out


def test_large_rows_are_read_back_a_few_at_a_time(spark):
    rows = stored(spark.range(100).coalesce(1), "large-rows", rows_at_once=8)
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in rows.inputFiles()]
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 8
    assert rows.count() == 100


def test_group_links_are_entries_of_the_product(monkeypatch):
    a, b = np.array([0, 0, 1, 2, 2, 2, 3]), np.array([0, 1, 1, 2, 2, 2, 3, 3])
    expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if a[i] == b[j]]
    made = []
    multiply = token_alignment.product
    monkeypatch.setattr(token_alignment, "product", lambda *m: made.append(multiply(*m)) or made[-1])
    for slab in (1 << 20, 5, 1):
        monkeypatch.setattr(token_alignment, "SLAB", slab)
        made.clear()
        assert token_alignment.links_in_groups(a, b, 4).tolist() == [1, 1, 2, 3, 3, 3, 2]
        assert sum(len(rows) for rows, *_ in made) == sum(n for n in (2, 2, 9, 2) if n <= slab)
        parts = list(token_alignment.group_links(a, b, 4))
        assert [(int(i), int(j)) for x, y in parts for i, j in zip(x, y)] == expected


def test_token_alignment_matches_spans(spark, files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    linked, figures, held = [], [], Counter()
    for doc_id, text in TEXTS:
        left, right = token_spans(text, a, b)
        shared = sorted({e for *_, e in left} & {e for *_, e in right})
        pairs, start = [], 0
        for i, s, e in left:
            while start < len(right) and right[start][2] <= s:
                start += 1
            k = start
            while k < len(right) and right[k][1] < e:
                pairs.append((i, right[k][0]))
                k += 1
        groups = defaultdict(lambda: ([], []))
        for side, spans in enumerate((left, right)):
            at = 0
            for i, _, e in spans:
                at += e > shared[at]
                groups[at][side].append(str(i))
        named = ";".join("|".join(map(",".join, groups[g])) for g in sorted(groups))
        digest = hashlib.sha256(named.encode()).hexdigest() if left else ""
        figures.append([doc_id, len(left), len(right), len(shared), len(pairs), digest, sum(len(x) * len(y) for x, y in groups.values())])
        linked.append(pairs)
        held.update(set(pairs))
    highest = Counter()
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    expected = Counter(
        (*f[:5], sum(held[p] == highest[p[0]] for p in pairs), sum(held[p] for p in pairs), *f[5:]) for f, pairs in zip(figures, linked)
    )
    documents = spark.createDataFrame([(*t, 0, "x") for t in TEXTS], "doc_id long, text string, block int, pairs string").repartition(3)
    assert Counter(map(tuple, token_alignment.align_tokens(documents, *files).collect())) == expected
    assert token_alignment.align_tokens(documents.limit(0), *files).count() == 0
    short = documents.filter("doc_id < 9")
    assert token_alignment.token_links(short, *files).count() == sum(len(p) for (i, _), p in zip(TEXTS, linked) if i and i < 9)
    in_groups = token_alignment.token_links(short, *files, shared_groups=True)
    assert in_groups.count() == sum(f[-1] for f in figures if f[0] and f[0] < 9)


@pytest.mark.parametrize("block_rows", [6, 1000])
def test_prefix_trie_matches_all_prefixes(spark, block_rows):
    """Made-up chats; small blocks make intervals cross their edges on several levels."""
    rng, rows = random.Random(3), []
    for conv in range(40):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn or None, rng.choice(["user", None]), rng.choice(["hi there", "hi there", "", None, "one two three"]), "x"))
    rows += [(conv, turn, "user", f"word {turn}", "x") for conv in range(50, 65) for turn in range(12)] + [(None, 1, "user", "lost", "x")]
    rows.append(rows[0])
    chats = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats[conv].append((turn or -1, role or "", text or ""))
    chats = {c: [t[1:] for t in sorted(ts)] for c, ts in chats.items()} | {90: [], 91: []}
    members, below = defaultdict(list), defaultdict(set)
    for conv in sorted(chats):
        path = tuple(chats[conv])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                below[path[:d - 1]].add(path[:d])
    leaves, saved, expected = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        inside = members[path]
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + ((len(inside) - 1) * len(path[-1][1].split()) if path else 0)
        ends = hashlib.sha256(",".join(str(c) for c in inside if len(chats[c]) == len(path)).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        expected.add((min(inside), len(path), parent, len(inside), len(below[path]), leaves[path], saved[path], ends))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(4)
    ids = spark.createDataFrame([(90,), (91,), (1,), (None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids, block_rows).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_empty_trie(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_mix_meets_its_targets(spark, monkeypatch):
    rng, rows = random.Random(5), []
    for source, count in (("a", 400), ("b", 150), ("c", 90), ("d", 3), (None, 60)):
        rows += [(len(rows) + i, source, "w " * rng.randint(1, 40), 7) for i in range(count)]
    rows += [(2000, "b", "w " * 3000, 7), (2001, "c", None, 7), (2001, "c", None, 7), (2002, "e", "", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    # Small groups need several levels of pairing.
    monkeypatch.setattr(mixing, "GROUP", 8)
    mix = mixing.mix_copies(documents.repartition(5))
    found = mix.collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[t] for t in order if t not in full) for s in order if s not in full}
        more = {s for s in share if share[s] >= 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in order:
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else share[s])
        assert abs(taken[s] - targets[s]) <= 40
    again = mixing.mix_copies(documents.repartition(2, "size"))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    mixed = mixing.mixed_documents(documents, mix)
    assert mixed.columns == documents.columns
    assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == sum(taken.values())
    assert mixing.mix_copies(documents.limit(0)).count() == 0
