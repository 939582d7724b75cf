"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer gives a sparse matrix of tokens by bytes. The product of one
with the transpose of the other holds, for every pair of tokens, the number of
bytes that they share: the overlap links. Bytes at which tokens of both end
cut the text into groups, and the product of the matrices of tokens by groups
links all tokens of a group. Products are computed row by row: a row is the
sum of the right-hand rows that its entries select.

Corpus-wide counts of linked id pairs never see single links: texts are
gathered into blocks, a block counts its distinct pairs, and only those are
shuffled, summed and given back to the blocks that hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm.common import read, stored, tokenizer_folder
from stockflow.llm.packing import encoding

# Bytes of text whose matrices are multiplied at once, and bytes of text in a block.
SLAB, BLOCK = 1 << 20, 1 << 20
# Blocks that a task unpacks at once when it reads them back.
BLOCKS_READ = 8


class Csr(NamedTuple):
    """A sparse matrix of ones: row i has entries in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def counting(stop: int) -> np.ndarray:
    return np.arange(stop, dtype=np.int32)


def transposed(matrix: Csr, width: int) -> Csr:
    """The transpose of a matrix with ``width`` columns."""
    rows = np.repeat(counting(len(matrix.starts) - 1), np.diff(matrix.starts))
    starts = np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=width))).astype(np.int32)
    if np.any(matrix.columns[1:] < matrix.columns[:-1]):
        rows = rows[np.argsort(matrix.columns, kind="stable")]
    return Csr(starts, rows)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``left`` times ``right``, row by row: their rows, columns and values."""
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    chosen = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + sizes, sizes)
    columns = right.columns[chosen]
    rows = np.repeat(np.repeat(counting(len(left.starts) - 1), np.diff(left.starts)), sizes)
    if np.any((rows[1:] == rows[:-1]) & (columns[1:] < columns[:-1])):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))[:len(rows)])
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of tokens that share bytes: their numbers in A and B, and how many bytes.

    ``ends_*`` are the byte offsets at which tokens end, ``shared`` those at
    which both do. No token crosses a shared one, so texts are cut there and
    the matrices stay small.
    """
    start = 0
    while start < (ends_a[-1] if len(ends_a) else 0):
        stop = shared[max(np.searchsorted(shared, start + SLAB, side="right") - 1, np.searchsorted(shared, start, side="right"))]
        matrices, firsts = [], []
        for ends in (ends_a, ends_b):
            first, last = np.searchsorted(ends, [start, stop], side="right")
            matrices.append(Csr(np.append(0, ends[first:last] - start).astype(np.int32), counting(stop - start)))
            firsts.append(first)
        a, b, size = product(matrices[0], transposed(matrices[1], stop - start))
        yield a + firsts[0], b + firsts[1], size
        start = stop


def group_links(groups_a: np.ndarray, groups_b: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of tokens in one group, given the group of each token. Rows of the product are made some at a time."""
    right = transposed(Csr(counting(len(groups_b) + 1), groups_b), count)
    ends, start = np.cumsum(np.diff(right.starts)[groups_a]), 0
    while start < len(groups_a):
        stop = max(start + 1, np.searchsorted(ends, (ends[start - 1] if start else 0) + SLAB, side="right"))
        a, b, _ = product(Csr(counting(stop - start + 1), groups_a[start:stop]), right)
        yield a + start, b
        start = stop


def links_in_groups(groups_a: np.ndarray, groups_b: np.ndarray, count: int) -> np.ndarray:
    """For each token of A, its pairs with tokens of B in the same group.

    They are the entries of its row in the product. A group with more than
    ``SLAB`` pairs, as in a long run of one letter, is a block of ones whose
    sides give its entries, so it isn't written out.
    """
    size_a, size_b = (np.bincount(g, minlength=count) for g in (groups_a, groups_b))
    large = size_a * size_b > SLAB
    found = np.where(large, size_b, 0)[groups_a]
    rows = np.flatnonzero(~large[groups_a])
    for a, _ in group_links(groups_a[rows], groups_b[~large[groups_b]], count):
        found[rows[a[0]:a[-1] + 1]] += np.bincount(a - a[0])
    return found


class Tokens(NamedTuple):
    """The tokens of several texts on end: ids, byte offsets of their ends, and tokens of each text."""

    ids: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


class Vocabulary(NamedTuple):
    """The bytes of all tokens on end, and where those of each id start."""

    spelling: np.ndarray
    starts: np.ndarray


def vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens])))


def encoded(per_text: list[np.ndarray], wanted: list[bytes], known: Vocabulary) -> tuple[Tokens, np.ndarray]:
    """Tokens of texts, and which texts they spell byte for byte."""
    ids = np.concatenate([*per_text, np.zeros(0, np.int64)]).astype(np.int64)
    counts = np.array([len(i) for i in per_text], np.int64)
    sizes = known.starts[ids + 1] - known.starts[ids]
    ends = np.cumsum(sizes)
    stops = np.append(0, ends)[np.cumsum(counts)]
    same = np.diff(np.append(0, stops)) == [len(w) for w in wanted]
    if same.all():
        spelled = known.spelling[np.arange(stops[-1]) + np.repeat(known.starts[ids] - ends + sizes, sizes)]
        wrong = np.flatnonzero(spelled != np.frombuffer(b"".join(wanted), np.uint8))
        same[np.searchsorted(stops, wrong, side="right")] = False
    return Tokens(ids, ends, counts), same


def encoders(described: str, pieces: bytes) -> Callable[[list[str | None]], tuple[Tokens, Tokens]]:
    """A function that encodes texts with both tokenizers, each text after one space.

    A text gets no tokens if it is null or empty, or if the tokens of either
    tokenizer don't spell it byte for byte.
    """
    fast, model = encoding(described), SentencePieceProcessor(model_proto=pieces)
    known_a = vocabulary([fast.decode_single_token_bytes(i) for i in range(fast.n_vocab)])
    known_b = vocabulary([
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ])

    @cache
    def library() -> Tokenizer:
        slow = Tokenizer.from_str(described)
        slow.encode_special_tokens = True
        return slow

    def encode_a(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The fast encoder gives up on runs of about a million white-space characters.
            return np.array(library().encode(text, add_special_tokens=False).ids)

    def encode(texts: list[str | None]) -> tuple[Tokens, Tokens]:
        wanted = [b" " + t.encode() if t else b"" for t in texts]
        ids_a = [encode_a(" " + t) if t else np.zeros(0, np.int64) for t in texts]
        ids_b = [np.array(model.encode(t) if t else [], np.int64) for t in texts]
        while True:
            (a, same_a), (b, same_b) = encoded(ids_a, wanted, known_a), encoded(ids_b, wanted, known_b)
            if (same_a & same_b).all():
                return a, b
            for i in np.flatnonzero(~(same_a & same_b)):
                ids_a[i], ids_b[i], wanted[i] = ids_a[i][:0], ids_b[i][:0], b""

    return encode


def group_texts(a: Tokens, b: Tokens, groups_a: np.ndarray, groups_b: np.ndarray) -> list[str]:
    """The ids of each text by group: ``a1,a2|b1;a3|b2,b3``."""
    count = int(groups_a[-1]) + 1 if len(groups_a) else 0
    sizes_a, sizes_b = np.bincount(groups_a, minlength=count), np.bincount(groups_b, minlength=count)
    words = np.empty(len(a.ids) + len(b.ids), object)
    for tokens, groups, before, last in (
        (a, groups_a, np.cumsum(sizes_b) - sizes_b, "|"), (b, groups_b, np.cumsum(sizes_a), ";"),
    ):
        ends_group = np.append(groups[1:] != groups[:-1], True)[:len(groups)]
        named = np.array([f"{i}{end}" for i in range(tokens.ids.max(initial=-1) + 1) for end in (",", last)], object)
        words[np.arange(len(groups)) + before[groups]] = named[tokens.ids * 2 + ends_group]
    bounds = np.append(0, np.cumsum(a.per_text + b.per_text)).tolist()
    words = words.tolist()
    return ["".join(words[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]


def grouped(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets at which tokens of both end, and the group of each token of A and of B."""
    shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
    return shared, np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)


def token_blocks(documents: DataFrame, vocabulary_file: str, piece_file: str) -> DataFrame:
    """Aligned texts in blocks: a row holds the figures of its documents, its distinct id pairs and its links.

    ``pairs`` holds ids of A times 2^32 plus ids of B, ``holders`` the number
    of documents with each, and ``links`` the place in ``pairs`` of every link.
    """
    context = documents.sparkSession.sparkContext
    shared_files = context.broadcast((Path(vocabulary_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]

    def block(number: int, ids: list[pa.Array], texts: list[str | None], encode) -> pa.RecordBatch:
        a, b = encode(texts)
        ends, groups_a, groups_b = grouped(a, b)
        text_of_a = np.repeat(np.arange(len(texts)), a.per_text)
        parts = [(x, y) for x, y, _ in overlap_links(a.ends, b.ends, ends)]
        link_a, link_b = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in (0, 1))
        pair, text = (a.ids[link_a] << 32) + b.ids[link_b], text_of_a[link_a]
        links, pairs = pd.factorize(pair)
        holders = pd.unique(text * len(pairs) + links) % max(len(pairs), 1)
        text_of_group = text_of_a[np.searchsorted(groups_a, np.arange(len(ends)))]
        in_group = links_in_groups(groups_a, groups_b, len(ends))
        count = lambda of, weights=None: np.bincount(of, weights, minlength=len(texts)).astype(np.int64)
        measured = [a.per_text, b.per_text, count(text_of_group), count(text), count(text_of_a, in_group)]
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in group_texts(a, b, groups_a, groups_b)]
        columns = [
            pa.concat_arrays(ids), *map(pa.array, measured), pa.array(digests, pa.string()),
            pa.array(pairs), pa.array(np.bincount(holders, minlength=len(pairs))), pa.array(links.astype(np.int32)),
        ]
        as_row = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *as_row], names)

    names = ["block", "doc_id", *figures, "groups_sha256", "pairs", "holders", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoders(*shared_files.value)
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            start = 0
            for row, text in enumerate(batch["text"]):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK:
                    yield block(number, [*ids, batch["doc_id"][start:row + 1]], texts, encode)
                    number, ids, texts, size, start = number + 1, [], [], 0, row + 1
            ids.append(batch["doc_id"][start:])
        if texts:
            yield block(number, ids, texts, encode)

    kind = documents.schema["doc_id"].dataType.simpleString()
    lists = "".join(f", {f} array<long>" for f in figures)
    schema = f"block long, doc_id array<{kind}>{lists}, groups_sha256 array<string>, pairs array<long>, holders array<long>, links array<int>"
    return documents.select("doc_id", "text").mapInArrow(align, schema)


def align_tokens(documents: DataFrame, vocabulary_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how common its links are in the corpus.

    A is the byte-level BPE tokenizer of ``vocabulary_file``, B the
    sentencepiece model of ``piece_file``. Returns one row per document, and
    no other columns of it: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens that share bytes), ``n_best``
    (links whose id pair is held by the most documents among those of its A
    id), ``count_sum`` (documents that hold a link's id pair, summed over
    links), ``n_group_links`` (pairs of tokens in one group) and
    ``groups_sha256``. A null or empty text, or one that a tokenizer doesn't
    keep byte for byte, has zeros and an empty digest. Repeated rows count as
    documents of their own.
    """
    blocks = stored(token_blocks(documents, vocabulary_file, piece_file), "token-alignment", rows_at_once=BLOCKS_READ)
    held = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    counts = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("n"))
    top = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "n", (F.col("n") == top).alias("best"))
    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    given = places.join(counts, "pair").select(F.col("block").alias("given_to"), "place", "n", "best")
    per_text = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_group_links"]

    def summed(block: pa.Table, counts: pa.Table) -> pa.Table:
        texts = {c: pc.list_flatten(block[c]) for c in per_text}
        links, place, sizes = pc.list_flatten(block["links"]).to_numpy(), counts["place"].to_numpy(), texts["n_links"].to_numpy()
        ends = np.cumsum(sizes)
        for name, source in (("n_best", "best"), ("count_sum", "n")):
            value = np.empty(len(place), np.int64)
            value[place] = counts[source].to_numpy()
            # Whole numbers stay exact in running sums; weighted bin counts are floats.
            running = np.append(0, np.cumsum(value[links]))
            texts[name] = running[ends] - running[ends - sizes]
        return pa.table({c: texts[c] for c in names})

    names = [*per_text[:5], "n_best", "count_sum", *per_text[5:]]
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(f"{c} {({'doc_id': kind, 'groups_sha256': 'string'}).get(c, 'long')}" for c in names)
    # Grouping hands one block at a time to Python, however many a task has.
    full = blocks.select("block", "links", *per_text).groupBy("block").cogroup(given.groupBy("given_to"))
    return full.applyInArrow(summed, schema)


def token_links(documents: DataFrame, vocabulary_file: str, piece_file: str, shared_groups: bool = False) -> DataFrame:
    """The links themselves: token numbers ``a`` and ``b`` within each text, and their ids ``a_id`` and ``b_id``.

    Links join tokens that share bytes or, with ``shared_groups``, all tokens
    of a group; a text whose tokens never end together is one large group.
    """
    context = documents.sparkSession.sparkContext
    shared_files = context.broadcast((Path(vocabulary_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoders(*shared_files.value)
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                a, b = encode([text.as_py()])
                ends, groups_a, groups_b = grouped(a, b)
                parts = group_links(groups_a, groups_b, len(ends)) if shared_groups else overlap_links(a.ends, b.ends, ends)
                for x, y, *_ in parts:
                    doc_id = batch["doc_id"].take(pa.array(np.full(len(x), row)))
                    yield pa.RecordBatch.from_arrays([doc_id, *(pa.array(v, pa.int64()) for v in (x, y, a.ids[x], b.ids[y]))], ["doc_id", "a", "b", "a_id", "b_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(link, f"doc_id {kind}, a long, b long, a_id long, b_id long")


def token_alignment_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer over all documents of ``folder``."""
    files = tokenizer_folder(tokenizers)
    return align_tokens(read(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
